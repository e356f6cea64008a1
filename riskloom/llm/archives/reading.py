"""Read WARC files into a DataFrame."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    first,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
)

from riskloom.llm.archives.streams import sha1_digest, open_archive, split_http
from riskloom.llm.archives.warc import parse_records
from riskloom.llm.batches import records_to_batches, batches_to_records
from riskloom.llm.shared_files import list_files
from riskloom.operators.joins import salted_lookup_join
from riskloom.sources.scratch import materialize

# Maps output columns to the WARC header fields they are read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip": "warc-ip-address",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_SCHEMA = (
    f"{', '.join(f'{name} STRING' for name in ('warc_file', *_FIELDS))},"
    " http_head STRING, payload_bytes LONG, payload_digest STRING, payload BINARY"
)


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Stream a directory's ``.warc`` and ``.warc.gz`` files, returning one row per record.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the stored payload.
    Both are null for revisit records, which have no payload; see :func:`resolve_revisits`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in batches_to_records(batches):
            yield from records_to_batches(
                _read_warc_rows(file["path"], with_payloads), _SCHEMA
            )

    df = list_files(spark, input_dir, "*.{warc,warc.gz}").mapInArrow(
        read_partition, _SCHEMA
    )
    df = df.withColumn("date", col("date").try_cast("timestamp"))
    return df if with_payloads else df.drop("payload")


def resolve_revisits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the referenced record, or null if none."""
    df = materialize(df)
    originals = df.dropna(subset="record_id").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = originals.agg(first(struct(*columns)).alias("original"))
    revisits_df = salted_lookup_join(
        df.dropna(subset="refers_to"), originals, ["refers_to"], "record_id"
    )
    return df.filter(isnull("refers_to")).unionByName(
        revisits_df, allowMissingColumns=True
    )


def http_header(name: str) -> Column:
    """Extract a header value from ``http_head``, or null if it is missing or empty."""
    value = regexp_extract("http_head", rf"(?im)^\Q{name}\E:[ \t]*(.*?)[ \t]*$", 1)
    return nullif(value, lit(""))


def _read_warc_rows(path: str, with_payloads: bool) -> Iterator[tuple]:
    with open_archive(path) as stream:
        for fields, block in parse_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            payload_values = (
                len(payload),
                sha1_digest(payload),
                payload if with_payloads else None,
            )
            if fields.get("warc-type") == "revisit":
                payload_values = None, None, None
            yield path, *map(fields.get, _FIELDS.values()), http_head.decode(
                "latin-1"
            ), *payload_values
