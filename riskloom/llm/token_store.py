"""Compressed on-disk storage of token ids, with random access by document.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on token id arrays. A store is a directory containing:

* ``tokens-NNNNNN.zst``: the frames, sorted by ascending ``doc_id`` within and across files
* ``dictionary``: the shared dictionary, so ``zstd -d -D dictionary`` can also read the token files
* ``index``: a Parquet table of ``doc_id``, ``start``, ``n_tokens``, ``file_no``, ``offset`` and
  ``frame_bytes``
* ``manifest.json``: the token id dtype and the SHA-256 of the dictionary and tokenizer. It is
  written last, so its presence marks the store as complete.
"""

import hashlib
import io
import json
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from riskloom.functions.columns import constant_array
from riskloom.llm.batches import (
    records_to_batches,
    select_id_and_text,
    batches_to_records,
)
from riskloom.llm.prefix_sums import Ranges
from riskloom.llm.shared_files import (
    create_output_dir,
    create_file,
    qualify_path,
    open_file,
)
from riskloom.llm.tokens import ID_TYPE, Vocabulary
from riskloom.sources.scratch import materialize

_INDEX_SCHEMA = (
    "doc_id LONG, start LONG, n_tokens LONG, file_no INT, offset LONG, frame_bytes LONG"
)
_DOCUMENT_SCHEMA = (
    "doc_id LONG, start LONG, n_tokens LONG, frame_bytes LONG, ids BINARY"
)


@dataclass(frozen=True)
class CompressionConfig:
    """Frame compression settings and limits on the dictionary training sample.

    The sample has at most ``sample_docs`` documents of at most ``sample_doc_bytes`` bytes of text,
    as short documents benefit most from a dictionary. It affects file sizes but never token ids.
    """

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_docs: int = 2048
    sample_doc_bytes: int = 8192


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    vocabulary: Vocabulary,
    compression: CompressionConfig = CompressionConfig(),
    files: int | None = None,
) -> DataFrame:
    """Tokenize each text in full, write a store to a new directory, and return its index.

    ``start`` is the document's global token offset. A null or empty text yields only the end id.
    Every row is stored: null ``doc_id`` values sort first, and duplicates are ordered by frame hash.
    Empty input produces no token files. Texts are tokenized before the shuffle, so only compressed
    frames are shuffled, to ``files`` tasks (by default one per shuffle partition).
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    store_uri = create_output_dir(spark, store_dir)
    id_type = "<u2" if vocabulary.largest_id() < 2**16 else ID_TYPE
    dictionary = _train_dictionary(docs, vocabulary, id_type, compression)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression.level, zstd_dict, write_checksum=True
        )
        for batch, ids, offsets in vocabulary.encode(batches):
            frames = [
                compressor.compress(payload)
                for payload in _serialize_ids(ids, offsets, id_type)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "frame": frames,
                }
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return records_to_batches(
            _write_files(batches_to_records(batches), store_uri), _INDEX_SCHEMA
        )

    ranges = Ranges.of(docs, "doc_id", files)
    index_df = materialize(
        docs.mapInArrow(compress_batches, "doc_id LONG, n_tokens LONG, frame BINARY")
        .withColumn("lot", xxhash64("frame"))
        .withColumn("file_no", ranges.number("lot"))
        .repartitionById(ranges.count, "file_no")
        .sortWithinPartitions("doc_id", "lot", "frame")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )
    (token_offsets,) = ranges.offsets(index_df, col("file_no"), col("n_tokens"))
    global_start = col("start") + constant_array(token_offsets, "LONG")[col("file_no")]
    index_df.withColumn("start", global_start).write.parquet(f"{store_dir}/index")

    manifest = {
        "id_type": id_type,
        "end_id": vocabulary.end_id,
        "tokens": token_offsets[-1],
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(vocabulary.definition.encode()).hexdigest(),
    }
    with create_file(f"{store_uri}/dictionary") as stream:
        stream.write(dictionary)
    with create_file(f"{store_uri}/manifest.json") as stream:
        stream.write(json.dumps(manifest, indent=2).encode())
    return _read_index(spark, store_dir)


def read_token_store(
    spark: SparkSession, store_dir: str, where: Column | str = "true"
) -> DataFrame:
    """Read the documents whose index rows match ``where``, skipping all other frames.

    Returns ``doc_id``, ``start``, ``n_tokens``, ``frame_bytes`` and ``ids`` (little-endian 32-bit
    integers). Raises if the dictionary hash does not match the manifest or a frame is corrupt.
    """
    store_uri = qualify_path(spark, store_dir)
    with open_file(f"{store_uri}/manifest.json") as stream:
        manifest = json.loads(stream.read())
    with open_file(f"{store_uri}/dictionary") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {store_dir} is not the one that made its frames"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _read_frames(
            batches_to_records(batches), store_uri, dictionary, manifest["id_type"]
        )
        return records_to_batches(documents, _DOCUMENT_SCHEMA)

    index_df = _read_index(spark, store_dir).filter(where)
    num_files = (index_df.agg(F.max("file_no")).first()[0] or 0) + 1
    partitioned_df = index_df.repartitionById(
        num_files, "file_no"
    ).sortWithinPartitions("offset")
    return partitioned_df.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _train_dictionary(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_type: str,
    compression: CompressionConfig,
) -> bytes:
    """Train the compression dictionary, or return empty bytes if the sample is too small."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, ids, offsets in vocabulary.encode(batches):
            yield pa.record_batch({"ids": _serialize_ids(ids, offsets, id_type)})

    id_hash = xxhash64("doc_id")
    is_sampled = pmod(id_hash, lit(max(1, docs.count()))) < 2 * compression.sample_docs
    short_docs = docs.filter(
        is_sampled & (octet_length("text") <= compression.sample_doc_bytes)
    )
    sample_df = short_docs.orderBy(id_hash, "text").limit(compression.sample_docs)
    samples = [
        bytes(row.ids)
        for row in sample_df.mapInArrow(serialize_batches, "ids BINARY").collect()
    ]
    with suppress(zstandard.ZstdError):
        size = compression.dictionary_bytes
        level = compression.level
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    return b""


def _serialize_ids(ids: np.ndarray, offsets: np.ndarray, id_type: str) -> list[bytes]:
    cast_ids = ids.astype(id_type)
    return [cast_ids[start:stop].tobytes() for start, stop in pairwise(offsets)]


def _write_files(documents: Iterable[dict], store_uri: str) -> Iterator[tuple]:
    """Write frames to their token files, and yield index rows with a file-relative ``start``."""
    for file_no, file_docs in groupby(documents, itemgetter("file_no")):
        start = offset = 0
        with create_file(_token_file_path(store_uri, file_no)) as stream:
            for doc in file_docs:
                size = stream.write(doc["frame"])
                yield doc["doc_id"], start, doc["n_tokens"], file_no, offset, size
                start, offset = start + doc["n_tokens"], offset + size


def _read_frames(
    entries: Iterable[dict], store_uri: str, dictionary: bytes, id_type: str
) -> Iterator[tuple]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for file_no, file_entries in groupby(entries, itemgetter("file_no")):
        with open_file(_token_file_path(store_uri, file_no)) as file:
            stream = io.BufferedReader(file, 1 << 20)
            for entry in file_entries:
                stream.seek(entry["offset"])
                frame = stream.read(entry["frame_bytes"])
                ids = np.frombuffer(decompressor.decompress(frame), id_type).astype(
                    ID_TYPE
                )
                yield entry["doc_id"], entry["start"], len(ids), len(
                    frame
                ), ids.tobytes()


def _read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")


def _token_file_path(store_uri: str, file_no: int) -> str:
    return f"{store_uri}/tokens-{file_no:06d}.zst"
