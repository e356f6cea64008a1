"""Naive Bayes model over hashed byte trigrams that scores a text's likelihood in each language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, pmod, xxhash64

from riskloom.functions.columns import constant_array
from riskloom.llm.batches import sizes_to_offsets, slice_batches, text_or_empty

# The ISO 639 code for an undetermined language. Its trigram distribution is uniform, so it
# scores highest when a text resembles none of the trained languages.
UNDETERMINED = "und"

SLICE_BYTES = 1 << 18

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 512

# Probability mass each language reserves for trigrams not seen in training.
_UNSEEN_SHARE = 0.01

# Each byte appears in three trigrams, which naive Bayes would count as independent evidence.
_OVERLAP = 3

# Map non-letter ASCII bytes to spaces, since they carry little language signal.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities, one row per language. The last language is ``UNDETERMINED``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls, labelled_docs: DataFrame, docs_per_language: int = 2000
    ) -> "LanguageModel":
        """Train on the full ``text`` of about ``docs_per_language`` rows per ``lang``.

        Rows are sampled deterministically by a hash of ``doc_id``. Unlabelled rows are ignored; if
        no rows are labelled, every text is classified as undetermined. The model uses 256 KB per
        language. Raises ``ValueError`` for more than 512 languages.
        """
        valid_docs = labelled_docs.filter(col("lang") != UNDETERMINED)
        doc_counts = dict(
            valid_docs.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > _MAX_LANGUAGES:
            raise ValueError(f"There are more than {_MAX_LANGUAGES} languages")
        language_idx = (
            array_position(constant_array(doc_counts, "STRING"), col("lang")) - 1
        )
        doc_count = get(
            constant_array(doc_counts.values(), "LONG"), language_idx.cast("int")
        )
        sample = valid_docs.filter(
            pmod(xxhash64("doc_id"), doc_count) < docs_per_language
        )
        sparse_counts = (
            sample.select(language_idx.alias("language"), text_or_empty().alias("text"))
            .mapInArrow(_count_trigrams, "cell LONG, count LONG")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(doc_counts) + 1, _NUM_BUCKETS))
        counts.ravel()[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
        counts[-1] = 1
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _NUM_BUCKETS
        return cls((*doc_counts, UNDETERMINED), np.log(smoothed).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log likelihoods, shifted to a maximum of 0, and its trigram count."""
        buckets, offsets = _hash_trigrams(texts)
        has_trigrams = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for language_idx, log_probs in enumerate(self.log_probabilities):
            sums = np.add.reduceat(
                log_probs.take(buckets), offsets[:-1][has_trigrams], dtype=np.float64
            )
            scores[has_trigrams, language_idx] = sums / _OVERLAP
        return scores - scores.max(axis=1, keepdims=True), np.diff(offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 8 * SLICE_BYTES):
        buckets, offsets = _hash_trigrams(batch["text"])
        language_idx = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
        flat_idx, counts = np.unique(
            language_idx * _NUM_BUCKETS + buckets, return_counts=True
        )
        yield pa.record_batch({"cell": flat_idx, "count": counts})


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    text_bytes = np.frombuffer(
        b" ".join([b"", *lowercased, b""]).translate(_BYTE_NORMALIZATION_TABLE),
        np.uint8,
    )
    bytes_u32 = text_bytes.astype(np.uint32)
    hashes = (bytes_u32[:-2] << 16 | bytes_u32[1:-1] << 8 | bytes_u32[2:]) * np.uint32(
        0x9E3779B1
    )
    letter_idx = np.flatnonzero(text_bytes[1:-1] != 32)
    text_offsets = sizes_to_offsets([len(text) + 1 for text in lowercased])
    return (hashes[letter_idx] >> 32 - _BUCKET_BITS).astype(np.intp), np.searchsorted(
        letter_idx, text_offsets
    )
