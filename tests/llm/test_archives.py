"""All archives, addresses and pages in these tests are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from riskloom.llm.archives import (
    convert_archives,
    http_header,
    read_archives,
    resolve_revisits,
)
from riskloom.llm.archives.arc import ArcReader
from riskloom.llm.archives.warc import format_record, parse_records

ADVERSARIAL_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nhttp://fake.example/ 192.0.2.9 20010101000000 text/html 5\n\xff\0"


def arc_record(
    version, url, content, date="20010203040506", content_type="text/html"
) -> bytes:
    v2_fields = " 200 abc123 - 77 crawl.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n"
    return header.encode() + content + b"\n"


def arc_file(version, *records) -> bytes:
    version_block = (
        "filedesc://crawl.arc",
        f"{version} 0 Example\nURL and so on\n".encode(),
    )
    return b"".join(
        arc_record(version, *record) for record in (version_block, *records)
    )


def http_response(payload: bytes, serial: int = 0) -> bytes:
    return f"HTTP/1.0 200 OK\r\nX-Serial: {serial}\r\n\r\n".encode() + payload


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def arc_folder(tmp_path):
    input_dir = tmp_path / "old crawl"
    input_dir.mkdir()
    v1_archive = arc_file(
        1,
        ("http://a.example/1", http_response(b"same", 1), "19990101000000"),
        ("http://a.example/two wörds", http_response(ADVERSARIAL_PAYLOAD)),
        ("http://a.example/empty", http_response(b"", 2)),
        ("dns:a.example", b"same", "200102030405", "text/dns"),
        ("http://a.example/large", http_response(b"0123456789" * 500_000)),
    )
    v2_archive = arc_file(
        2,
        ("http://b.example/9", http_response(b"same", 9)),
        *[("http://b.example/twice", http_response(b"same", 3))] * 2,
        ("http://b.example/empty", http_response(b"", -4)),
    )
    (input_dir / "first.arc").write_bytes(v1_archive)
    (input_dir / "second one.arc.gz").write_bytes(gzip.compress(v2_archive))
    (input_dir / "notes.txt").write_text("not an archive")
    return input_dir


def test_arc_reader_detects_version_of_each_concatenated_file():
    record = (
        "http://a.example/a b",
        ADVERSARIAL_PAYLOAD,
        "20010203040506789",
        "text/html; charset=x",
    )
    reader = ArcReader(io.BytesIO(arc_file(2, record) + arc_file(1, record)))
    _, v2_record, _, v1_record = reader
    assert v2_record.extras == {"status": "200", "checksum": "abc123"}
    assert v2_record._replace(extras={}) == v1_record
    assert (v1_record.url.decode(), v1_record.content, v1_record.content_type) == (
        *record[:2],
        record[3],
    )
    assert (v1_record.captured.isoformat(), reader.skipped_bytes) == (
        "2001-02-03T04:05:06",
        0,
    )


def test_arc_reader_reports_corruption_and_continues():
    # Deliberately corrupt input: an invalid month (13) and a truncated final record.
    records = [("http://a/", b"lost", "20011301000000"), ("http://b/", b"ok")]
    records.append(("http://c/", b"cut off"))
    reader = ArcReader(io.BytesIO(arc_file(1, *records)[:-5]))
    assert [(r.content, r.is_truncated) for r in reader][1:] == [
        (b"ok", False),
        (b"cut", True),
    ]
    assert reader.skipped_bytes > len(b"lost")

    truncated_gzip = gzip.compress(
        arc_file(1, ("http://a/", bytes(range(256)) * 9)), 0
    )[:-1000]
    assert [
        r.is_truncated for r in ArcReader(gzip.open(io.BytesIO(truncated_gzip)))
    ] == [False, True]


def test_warc_records_follow_spec_and_are_validated_on_read():
    serialized = format_record(
        {"WARC-Type": "resource", "WARC-Truncated": None}, b"abc"
    )
    assert serialized == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:%b\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n" % sha1(b"abc").encode()
    )
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(io.BytesIO(serialized.replace(b"abc", b"abd"))))


def test_conversion_preserves_payloads_and_deduplicates_by_highest_serial(
    spark, arc_folder, tmp_path
):
    output_dir = str(tmp_path / "new crawl")
    report = convert_archives(
        spark, str(arc_folder), output_dir, serial_header="x-serial"
    )
    assert sorted(row[2:] for row in report.collect()) == [(5, 3, 0, 0), (6, 1, 0, 0)]
    records = read_archives(spark, output_dir).withColumn(
        "serial", http_header("X-Serial")
    )
    actual = resolve_revisits(records, ["url", "payload"]).collect()
    assert len({row.record_id for row in actual}) == len(actual) == 11
    originals = {
        row.url: (row.record_type, row.payload) for row in actual if not row.refers_to
    }
    assert originals.pop(None)[0] == "warcinfo"
    assert originals == {
        "http://a.example/two%20w%C3%B6rds": ("response", ADVERSARIAL_PAYLOAD),
        "http://a.example/empty": ("response", b""),
        "dns:a.example": ("resource", b"same"),
        "http://a.example/large": ("response", b"0123456789" * 500_000),
        "http://b.example/9": ("response", b"same"),
    }
    assert all(
        row.payload_digest == sha1(row.payload) for row in actual if not row.refers_to
    )
    assert sorted(
        (row.serial, *row.original) for row in actual if row.record_type == "revisit"
    ) == [
        ("-4", "http://a.example/empty", b""),
        *[(serial, "http://b.example/9", b"same") for serial in "133"],
    ]


def test_conversion_is_deterministic_and_keeps_earliest_capture_by_default(
    spark, arc_folder, tmp_path
):
    def convert(dir_name: str) -> dict:
        convert_archives(
            spark, str(arc_folder), str(tmp_path / dir_name), min_revisit_bytes=1
        )
        return {
            file.name: file.read_bytes() for file in (tmp_path / dir_name).iterdir()
        }

    files = convert("once")
    assert files == convert("again")
    records = parse_records(gzip.open(io.BytesIO(files["second one.warc.gz"])))
    revisits = [fields for fields, _ in records if fields["warc-type"] == "revisit"]
    assert [fields["warc-refers-to-target-uri"] for fields in revisits] == [
        "http://a.example/1"
    ] * 3
    assert revisits[0]["warc-refers-to-date"] == "1999-01-01T00:00:00Z"
    assert revisits[0]["warc-payload-digest"] == f"sha1:{sha1(b'same')}"


def test_empty_input(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    assert read_archives(spark, str(tmp_path / "out")).count() == 0
