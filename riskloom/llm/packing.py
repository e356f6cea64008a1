"""Pack documents into training sequences using shortest-pack-first (Krell et al. 2021).

Packing is solved on the histogram of piece lengths, whose size depends on the sequence length
rather than the corpus. Each piece is then assigned a slot by its rank among pieces of equal length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from riskloom.functions.columns import private_name, row_hash
from riskloom.llm.batches import to_binary_array, select_id_and_text, segment_indices
from riskloom.llm.prefix_sums import with_prefix_sum
from riskloom.llm.tokens import ID_TYPE, Vocabulary
from riskloom.operators.frames import create_small_df
from riskloom.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

_RUN_SCHEMA = "length LONG, first_rank LONG, end_rank LONG, first_sequence LONG, repeats LONG, offset LONG"


class PackingPattern(NamedTuple):
    """The layout of ``packs`` sequences of ``tokens`` tokens, as (piece length, repeats) runs."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    packs: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize the documents, split them into pieces and assign each piece to a sequence.

    See :func:`split_into_pieces` and :func:`assign_pieces_to_sequences` for the output columns, and
    :func:`build_sequences` to aggregate the result into one row per sequence.
    """
    return assign_pieces_to_sequences(
        split_into_pieces(docs, vocabulary, capacity), capacity
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document's token ids into pieces of ``capacity`` tokens plus a remainder.

    Documents that fit in one sequence are never split. Each piece has a ``doc_id``, a ``start``
    offset within the document's ``doc_tokens`` tokens, a ``length``, and ``ids`` as little-endian
    32-bit integers. A null or empty text yields one piece containing the end token. Every row is
    treated as a document, even if its ``doc_id`` is duplicated or null.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in vocabulary.encode(batches):
            doc_tokens = np.diff(doc_offsets)
            doc_indices, piece_indices = segment_indices(-(-doc_tokens // capacity))
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    schema = "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY"
    return select_id_and_text(docs).mapInArrow(split_batches, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    Pieces of the same ``length`` fill that length's slots ordered by ``doc_id`` and then by content
    hash, so the result is deterministic and identical pieces get adjacent slots. Other columns are
    preserved, except that the two new ones overwrite any of the same name.
    """
    hash_col, rank_col, run_col = map(private_name, ("content", "rank", "run"))
    pieces = materialize(pieces.withColumn(hash_col, row_hash(pieces)))
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = create_small_df(
        pieces.sparkSession,
        _assign_runs(pack_histogram(histogram, capacity)),
        _RUN_SCHEMA,
    )

    rank, run = col(rank_col), col(run_col)
    ranked = with_prefix_sum(
        pieces, rank_col, lit(1), col("length"), ["doc_id", hash_col]
    )
    join_condition = [
        col("length") == run.length,
        rank >= run.first_rank,
        rank < run.end_rank,
    ]
    rank_in_run = rank - run.first_rank
    return (
        ranked.join(broadcast(runs.select(struct("*").alias(run_col))), join_condition)
        .withColumn(
            "sequence_id",
            run.first_sequence + call_function("div", rank_in_run, run.repeats),
        )
        .withColumn("offset", run.offset + rank_in_run % run.repeats * run.length)
        .drop(hash_col, rank_col, run_col)
    )


def build_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence, with its ``ids`` padded to ``capacity``.

    ``doc_ids`` and ``lengths`` describe its pieces in order, for building attention masks.
    """
    pieces = array_sort(collect_list(struct("offset", "length", "doc_id", "ids")))
    padding = np.array([pad_id], ID_TYPE).tobytes()
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * len(padding), lit(padding)).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Add pieces, longest first, to the shortest pack, opening a new pack if none has room.

    Identical packs are stored as one pattern with a count, so the work doesn't grow with the
    counts. Each length splits at most one pattern and creates at most two. This bounds the
    broadcast to ``3 * capacity`` patterns of fewer than ``sqrt(2 * capacity)`` runs each.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    min_heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and min_heap and min_heap[0].tokens + length <= capacity:
            pattern = heapq.heappop(min_heap)
            if pattern.packs > remaining:
                heapq.heappush(
                    min_heap, pattern._replace(packs=pattern.packs - remaining)
                )
            runs = dict(pattern.runs)
            runs[length] = runs.get(length, 0) + 1
            extended = PackingPattern(
                pattern.tokens + length,
                tuple(runs.items()),
                min(pattern.packs, remaining),
            )
            heapq.heappush(min_heap, extended)
            remaining -= extended.packs
        # A new pack is the only one with room, so it takes all the pieces that fit.
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, packs in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and packs:
                new_pattern = PackingPattern(
                    length * repeats, ((length, repeats),), packs
                )
                heapq.heappush(min_heap, new_pattern)
    return sorted(min_heap, reverse=True)


def _assign_runs(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Assign sequence ids to each pattern, and a range of per-length ranks to each of its runs."""
    first_sequence, next_rank = 0, {}
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.packs
            yield length, first_rank, next_rank[length], first_sequence, repeats, offset
            offset += length * repeats
        first_sequence += pattern.packs
