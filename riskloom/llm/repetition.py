"""Repetition quality rules, based on the share of a text in repeated word n-grams and lines."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from riskloom.llm.batches import (
    Words,
    sizes_to_offsets,
    select_id_and_text,
    splitmix64,
    slice_batches,
)

# Maximum allowed value of each repetition metric (Rae et al. 2021).
LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Short n-grams repeat in any prose, so only the most frequent one of each size is measured.
_MAX_SHORT_NGRAM_SIZE = 4
_MAX_NGRAM_SIZE = 10
_REPEAT_WINDOW = 8

_HASH_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 19


def apply_repetition_rules(
    docs: DataFrame,
    limits: Mapping[str, float] = LIMITS,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Run :func:`measure_repetition` and flag whether each row passes the rules.

    ``base_failed`` marks texts with fewer than ``min_words`` words, including null and empty ones,
    or with more than ``max_repeat_percent`` of their words in ``n_repeat_words``. ``exceeded``
    lists the metrics above their ``limits``; a value exactly at its limit passes. A text is
    ``kept`` if it passes both checks.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    limit_checks = [when(col(name) > limit, name) for name, limit in limits.items()]
    exceeded = array_compact(array(*limit_checks).cast("array<string>"))
    return measure_repetition(docs).select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (size(exceeded) == 0)).alias("kept"),
        exceeded.alias("exceeded"),
        *LIMITS,
    )


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Compute metrics over the full text of every row, including duplicates, without a shuffle.

    * ``n_words`` and ``word_chars``: the number of words and of code points in those words
    * ``n_symbols``: characters among ``#*$%&|<>``
    * ``n_dup_lines``: non-blank lines that equal an earlier line; ``dup_line_share`` is their
      share of all non-blank lines, and ``dup_line_char_share`` their share of ``word_chars``
    * ``n_repeat_words``: words inside any 8-word window that occurs twice or more
    * ``dup_Ngram_char_share``: the share of ``word_chars`` inside N-grams that occur twice or more
    * ``top_Ngram_char_share``: the same for the most frequent repeated N-gram (earliest on a tie)

    A word covered by several repeated N-grams counts once. All metrics are zero for a text without
    words. N-grams are compared by 64-bit rolling hashes.
    """

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            columns = {"doc_id": batch["doc_id"], **_compute_metrics(batch["text"])}
            yield pa.record_batch(columns).select(["doc_id", *_COUNT_COLUMNS, *LIMITS])

    fields = [f"{name} LONG" for name in ("doc_id", *_COUNT_COLUMNS)]
    fields += [f"{name} DOUBLE" for name in LIMITS]
    return select_id_and_text(docs).mapInArrow(measure_batches, ", ".join(fields))


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_by_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    line_text_idx, dup_text_idx, dup_chars = _find_duplicate_lines(texts)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": sum_by_text(dup_text_idx),
        "dup_line_share": sum_by_text(dup_text_idx)
        / np.maximum(sum_by_text(line_text_idx), 1),
        "dup_line_char_share": sum_by_text(dup_text_idx, dup_chars)
        / np.maximum(word_chars, 1),
    }
    for length, starts, hashes, freqs in _find_repeated_ngrams(words):
        prefix = "top" if length <= _MAX_SHORT_NGRAM_SIZE else "dup"
        if prefix == "top":
            starts = starts[_is_most_frequent(words.owners[starts], hashes, freqs)]
        # Clip each window at the start of the next so that overlapping words count once.
        stops = np.minimum(starts + length, np.append(starts, len(words.codes))[1:])
        covered_chars = sum_by_text(
            words.owners[starts], char_offsets[stops] - char_offsets[starts]
        )
        metrics[f"{prefix}_{length}gram_char_share"] = covered_chars / np.maximum(
            word_chars, 1
        )
        if length == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                words.owners[starts], stops - starts
            )
    return metrics


def _find_repeated_ngrams(
    words: Words,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions, hashes and frequencies of its repeated n-grams.

    Word hashes include the text index, so n-grams never match across texts. An n-gram can only
    repeat if its prefix does, so each pass extends only the repeated n-grams of the previous pass.
    """
    word_hashes = splitmix64((words.owners << 32) + words.codes)
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    remaining_words = words.bounds[words.owners + 1] - starts
    for length in range(2, _MAX_NGRAM_SIZE + 1):
        in_bounds = remaining_words[starts] >= length
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * np.uint64(_HASH_BASE) + word_hashes[starts + length - 1]
        )
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        freqs = counts[ngram_ids]
        starts = starts[freqs > 1]
        hashes = hashes[freqs > 1]
        freqs = freqs[freqs > 1]
        yield length, starts, hashes, freqs


def _is_most_frequent(
    text_idx: np.ndarray, hashes: np.ndarray, freqs: np.ndarray
) -> np.ndarray:
    order = np.lexsort((-freqs, text_idx))
    return hashes == hashes[order[np.searchsorted(text_idx, text_idx)]]


def _find_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find non-blank lines that duplicate an earlier line of the same text.

    Returns the text index of every non-blank line, the text index of every duplicate, and the
    number of non-whitespace characters in each duplicate.
    """
    split_lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(split_lines.flatten()), "")
    lines = split_lines.flatten().filter(has_word)
    text_idx = pc.list_parent_indices(split_lines).filter(has_word).to_numpy()
    keys = (text_idx << 32) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    duplicates = lines.filter(is_duplicate)
    char_counts = pc.subtract(
        pc.utf8_length(duplicates),
        pc.count_substring_regex(duplicates, _WHITESPACE_PATTERN),
    )
    return text_idx, text_idx[is_duplicate], char_counts.to_numpy()
