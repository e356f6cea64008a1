"""Reader for ARC files, versions 1 and 2.

Each record starts with a header line of space-separated fields, the last of which is the content
length. The first record is the file description (``filedesc``). Its content starts with the format
version, which determines the fields in subsequent headers.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime
from typing import BinaryIO, NamedTuple

from riskloom.llm.archives.streams import read_up_to

# Legacy crawlers left spaces in URLs and content types, so the other fields anchor the match.
_COMMON_FIELDS_PATTERN = rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{12,17}) (?P<content_type>.*?)"
_V2_FIELDS_PATTERN = (
    rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?P<filename>\S+)"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}

_FILEDESC_PREFIX = b"filedesc:"
_MAX_LINE_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """A parsed ARC record. ``extras`` holds the populated version 2 fields."""

    url: bytes
    ip: str | None
    captured: datetime
    content_type: str
    extras: dict[str, str]
    content: bytes
    is_truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this is the ``filedesc`` record that starts an ARC file."""
        return self.url.startswith(_FILEDESC_PREFIX)


class ArcReader:
    """Iterate over the records in a stream of one or more concatenated ARC files.

    Lines that are not valid headers (e.g. after an incorrect length) are skipped and counted in
    ``skipped_bytes``. A truncated record is yielded with its partial content.
    """

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version = 1
        while line := self._next_line():
            # A filedesc header is read before the version is known, and matches the v1 pattern.
            pattern = _HEADER_PATTERNS[
                1 if line.startswith(_FILEDESC_PREFIX) else version
            ]
            header = pattern.fullmatch(line.rstrip())
            if not header or not (captured_at := _parse_timestamp(header["date"])):
                self.skipped_bytes += len(line.strip())
                continue
            record = self._record(header, captured_at)
            if record.describes_file:
                version = 2 if record.content.split()[:1] == [b"2"] else 1
            yield record

    def _next_line(self) -> bytes:
        with suppress(EOFError):
            return self.stream.readline(_MAX_LINE_BYTES)
        return b""

    def _record(self, header: re.Match, captured_at: datetime) -> ArcRecord:
        fields = {
            name: value.decode("latin-1") for name, value in header.groupdict().items()
        }
        present = {name: value for name, value in fields.items() if value != "-"}
        content = read_up_to(self.stream, int(fields["length"]))
        return ArcRecord(
            header["url"],
            present.get("ip"),
            captured_at,
            fields["content_type"],
            {
                name: present[name]
                for name in ("status", "checksum", "location")
                if name in present
            },
            content,
            len(content) < int(fields["length"]),
        )


def _parse_timestamp(digits: bytes) -> datetime | None:
    """Parse a UTC ``YYYYMMDDhhmmss`` timestamp; some writers omit seconds or add fractions."""
    normalized = digits.decode()[:14].ljust(14, "0")
    with suppress(ValueError):
        return datetime.fromisoformat(f"{normalized[:8]}T{normalized[8:]}")
    return None
