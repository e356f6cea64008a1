"""Read and write WARC records (ISO 28500)."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

from riskloom.llm.archives.streams import sha1_digest, read_up_to

# Standard identifiers for HTTP response blocks and identical-payload revisit records.
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block's length and digest."""
    derived = {
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": str(len(block)),
    }
    headers = {name: value for name, value in fields.items() if value} | derived
    lines = [f"{name}: {' '.join(value.split())}" for name, value in headers.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``ValueError`` if a block is truncated or does not match its SHA-1 digest.
    """
    for line in iter(stream.readline, b""):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields = _parse_fields(stream)
        block = read_up_to(stream, int(fields["content-length"]))
        algorithm, _, digest = fields.get("warc-block-digest", "").partition(":")
        digest_mismatch = (
            algorithm == "sha1" and len(digest) == 32 and digest != sha1_digest(block)
        )
        if digest_mismatch or len(block) < int(fields["content-length"]):
            raise ValueError(f"Record {fields.get('warc-record-id')} is damaged")
        yield fields, block


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields
