"""Executor-side helpers for size-bounded Arrow batches, word tokenization and integer hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

# Estimated per-row overhead, so that batches of empty texts are also bounded.
_ROW_BYTES = 512
_BATCH_BYTES = 1 << 22

_ARROW_TYPES = {
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "LONG": pa.int64(),
    "STRING": pa.string(),
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to prune other columns and avoid name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, for file formats that are read or written one record at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def records_to_batches(
    records: Iterable[tuple], schema: str
) -> Iterator[pa.RecordBatch]:
    """Group records into size-bounded batches. ``schema`` is a DDL string of primitive types."""
    fields = [field.split() for field in schema.split(",")]

    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(fields, zip(*rows), strict=True)
        return pa.record_batch(
            {
                name: pa.array(values, _ARROW_TYPES[dtype])
                for (name, dtype), values in columns
            }
        )

    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += _ROW_BYTES + sum(
            len(value) for value in record if isinstance(value, (bytes, str))
        )
        if size >= _BATCH_BYTES:
            yield build_batch(rows)
            rows, size = [], 0
    if rows:
        yield build_batch(rows)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in their original order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Text ``t`` spans word
    indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(encoded.dictionary, codes[is_word], text_indices, offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijective pseudorandom mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed
