"""Convert a directory of ARC files to WARC, deduplicating payloads.

Files are streamed twice, one record at a time. The first pass collects payload digests, Spark
selects the original record for each payload, and the second pass rewrites each file with its
duplicates as revisit records. Payloads are never shuffled.
"""

import gzip
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, isnull, min_by, struct

from riskloom.llm.archives.arc import ArcReader, ArcRecord
from riskloom.llm.archives.streams import sha1_digest, open_archive, split_http
from riskloom.llm.archives.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    format_record,
)
from riskloom.llm.batches import records_to_batches, batches_to_records
from riskloom.llm.shared_files import create_output_dir, create_file, list_files
from riskloom.operators.joins import salted_lookup_join
from riskloom.session import shuffle_partitions
from riskloom.sources.scratch import materialize

_CAPTURE_SCHEMA = (
    "path STRING, number LONG, digest STRING, payload_bytes LONG, serial LONG,"
    " date STRING, record_id STRING, uri STRING"
)
_REPORT_SCHEMA = (
    "arc_file STRING, warc_file STRING, records LONG, revisits LONG, truncated LONG,"
    " skipped_bytes LONG"
)


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    serial_header: str | None = None,
) -> DataFrame:
    """Convert each ``.arc`` and ``.arc.gz`` file to WARC in a new directory and return a report.

    A file description becomes a ``warcinfo`` record, an HTTP capture a ``response`` and anything
    else a ``resource``. Record ids are derived from the file name, record index and content, so
    reruns produce byte-identical output.

    Responses with identical payloads of at least ``min_revisit_bytes``, including empty payloads,
    are deduplicated: the original keeps the payload and the rest become ``revisit`` records that
    refer to it. The original has the highest value in the HTTP header ``serial_header``, if set,
    with ties broken by earliest capture and then smallest record id. Truncated records are never
    deduplicated.

    The report counts each file's ``records``, ``revisits``, ``truncated`` records and
    ``skipped_bytes`` outside any record. It is empty if the input directory has no archives.
    """
    output_dir = create_output_dir(spark, warc_folder)
    files_df = list_files(spark, arc_folder, "*.{arc,arc.gz}")

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in batches_to_records(batches):
            yield from records_to_batches(
                _read_captures(file["path"], serial_header), _CAPTURE_SCHEMA
            )

    def convert_group(group: pa.Table) -> pa.Table:
        originals = dict(
            zip(group["number"].to_pylist(), group["original"].to_pylist())
        )
        report = _convert_file(group["path"][0].as_py(), output_dir, originals)
        return pa.Table.from_batches(records_to_batches([report], _REPORT_SCHEMA))

    captures_df = files_df.mapInArrow(list_captures, _CAPTURE_SCHEMA)
    revisits_df = _find_revisits(
        materialize(captures_df.filter(col("payload_bytes") >= min_revisit_bytes))
    )
    combined_df = files_df.unionByName(revisits_df, allowMissingColumns=True)
    grouped_by_file = combined_df.repartition(
        shuffle_partitions(spark), "path"
    ).groupBy("path")
    return materialize(grouped_by_file.applyInArrow(convert_group, _REPORT_SCHEMA))


@dataclass(frozen=True)
class _Converted:
    """An ARC record with the metadata needed to serialize it as WARC."""

    record: ArcRecord
    kind: str
    record_id: str
    head: bytes
    digest: str

    @classmethod
    def of(cls, record: ArcRecord, path: str, index: int) -> "_Converted":
        http_head, payload = split_http(record.content)
        warc_type = (
            "warcinfo"
            if record.describes_file
            else "response" if http_head else "resource"
        )
        digest = sha1_digest(payload)
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{_file_name(path)}#{index}#{digest}"
        )
        return cls(record, warc_type, f"<{record_uuid.urn}>", http_head, digest)

    @property
    def date(self) -> str:
        return f"{self.record.captured.isoformat()}Z"

    @property
    def uri(self) -> str:
        return quote(self.record.url, safe=string.punctuation)

    def to_warc(self, file_name: str, original: dict | None) -> bytes:
        record = self.record
        fields = {
            "WARC-Type": self.kind,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
        }
        if record.describes_file:
            warcinfo_fields = {"WARC-Filename": file_name, "Content-Type": "text/plain"}
            return format_record(fields | warcinfo_fields, record.content)
        fields |= {
            "WARC-Target-URI": self.uri,
            "WARC-IP-Address": None if record.ip == "0.0.0.0" else record.ip,
            "WARC-Payload-Digest": f"sha1:{self.digest}",
            "WARC-Truncated": "unspecified" if record.is_truncated else None,
            "Content-Type": (
                HTTP_RESPONSE_CONTENT_TYPE if self.head else record.content_type
            ),
            **{f"ARC-{name.title()}": value for name, value in record.extras.items()},
        }
        if original is None:
            return format_record(fields, record.content)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["uri"],
            "WARC-Refers-To-Date": original["date"],
        }
        return format_record(fields, self.head)


def _read_captures(path: str, serial_header: str | None) -> Iterator[tuple]:
    """Yield a metadata row for each non-truncated HTTP response in the file."""
    pattern = rf"^{re.escape(serial_header or '')}: *(-?\d{{1,19}})\s*$"
    serial_regex = re.compile(pattern.encode(), re.IGNORECASE | re.MULTILINE)
    with open_archive(path) as stream:
        for index, record in enumerate(ArcReader(stream)):
            capture = _Converted.of(record, path, index)
            if capture.kind == "response" and not record.is_truncated:
                match = serial_regex.search(capture.head) if serial_header else None
                serial = (
                    int(match[1])
                    if match and -(2**63) <= int(match[1]) < 2**63
                    else None
                )
                size = len(record.content) - len(capture.head)
                yield path, index, capture.digest, size, serial, capture.date, capture.record_id, capture.uri


def _find_revisits(captures_df: DataFrame) -> DataFrame:
    """Return the duplicate captures, each with the ``original`` record that stores its payload."""
    sort_key = struct(isnull("serial"), bitwise_not("serial"), "date", "record_id")
    original = min_by(struct("record_id", "uri", "date"), sort_key).alias("original")
    payloads_df = captures_df.groupBy("digest").agg(
        original, count("*").alias("copies")
    )
    locations_df = captures_df.select("digest", "path", "number", "record_id")
    duplicates_df = salted_lookup_join(
        locations_df, payloads_df.filter("copies > 1"), ["digest"], "record_id", "inner"
    )
    return duplicates_df.filter("record_id != original.record_id").select(
        "path", "number", "original"
    )


def _convert_file(path: str, output_dir: str, originals: dict[int, dict]) -> tuple:
    warc_name = re.sub(r"\.arc(?=(\.gz)?$)", ".warc", _file_name(path))
    n_records = n_revisits = n_truncated = 0
    with open_archive(path) as stream, create_file(
        f"{output_dir}/{warc_name}"
    ) as output:
        reader = ArcReader(stream)
        for index, record in enumerate(reader):
            data = _Converted.of(record, path, index).to_warc(
                warc_name, originals.get(index)
            )
            # Write each record as a separate gzip member to allow random access by offset.
            output.write(
                gzip.compress(data, 3, mtime=0) if warc_name.endswith(".gz") else data
            )
            n_records += 1
            n_revisits += index in originals
            n_truncated += record.is_truncated
    return (
        path,
        f"{output_dir}/{warc_name}",
        n_records,
        n_revisits,
        n_truncated,
        reader.skipped_bytes,
    )


def _file_name(path: str) -> str:
    return path.rpartition("/")[2]
