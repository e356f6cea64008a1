"""Convert legacy ARC web archives to WARC and read WARC files into DataFrames."""

from riskloom.llm.archives.conversion import convert_archives
from riskloom.llm.archives.reading import http_header, read_archives, resolve_revisits

__all__ = ["convert_archives", "http_header", "read_archives", "resolve_revisits"]
