"""Streaming I/O and HTTP parsing helpers shared by the ARC and WARC formats."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

from riskloom.llm.shared_files import open_file

_CHUNK_BYTES = 1 << 20
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


@contextmanager
def open_archive(address: str) -> Iterator[BinaryIO]:
    """Open an archive as a stream, decompressing it if its name ends in ``.gz``."""
    with open_file(address) as file:
        stream = io.BufferedReader(file, _CHUNK_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if address.endswith(".gz")
            else stream
        )


def read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so an untrusted size cannot force a large allocation."""
    chunks = []
    with suppress(EOFError):
        while size and (chunk := stream.read1(min(size, _CHUNK_BYTES))):
            chunks.append(chunk)
            size -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP head (with the blank line; empty if not HTTP) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def sha1_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
