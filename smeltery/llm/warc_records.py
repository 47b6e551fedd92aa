"""Low-level parsing of WARC records (ISO 28500), stored uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem

LINE_END = "\r\n"
RECORD_END = 2 * LINE_END

# A record whose header is longer than this is not recognised.
MAX_HEADER_BYTES = 1 << 20

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = RECORD_END.encode()
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)++\r\n")
_FIELD = re.compile(r"^([\w.-]+):(.*)", re.MULTILINE)
_FOLD = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")


def open_archive(uri: str) -> pa.NativeFile:
    """Open a URI from Spark's file listing for random-access reads."""
    parts = urlsplit(uri)
    fs, root = _get_file_system(parts.scheme, parts.netloc)
    return fs.open_input_file(root.rstrip("/") + unquote(parts.path))


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name. Repeated fields keep the last value."""
    unfolded = _FOLD.sub(" ", header.decode(errors="replace"))
    return {
        name.lower(): value.strip(" \t\r") for name, value in _FIELD.findall(unfolded)
    }


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Split a record into its WARC header fields, HTTP header fields (if any) and payload."""
    header, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    fields = parse_header_fields(header)
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return fields, parse_header_fields(http_header), payload


class Section:
    """An in-memory byte range of an archive. A record that starts in it may extend arbitrarily far past its end."""

    def __init__(self, archive: pa.NativeFile, start: int, stop: int):
        self._archive = archive
        self._start = start
        self._size = archive.size()
        self.stop = min(stop, self._size)
        self._content = archive.read_at(
            min(stop + MAX_HEADER_BYTES, self._size) - start, start
        )
        self._zipped = archive.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def _bytes(self, start: int, stop: int) -> bytes:
        stop = min(stop, self._size)
        if stop - self._start <= len(self._content):
            return self._content[start - self._start : stop - self._start]
        return self._archive.read_at(stop - start, start)

    def _plain_end(self, offset: int) -> int | None:
        header = _HEADER.match(
            self._content, offset - self._start, offset - self._start + MAX_HEADER_BYTES
        )
        if not (length_match := header and _CONTENT_LENGTH.search(header[0])):
            return None
        end = offset + len(header[0]) + int(length_match[1]) + len(_BLANK_LINE)
        return (
            end
            if end <= self._size
            and self._bytes(end - len(_BLANK_LINE), end) == _BLANK_LINE
            else None
        )

    def _inflated(self, offset: int) -> tuple[bytes, int | None]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        chunks = []
        try:
            while not decompressor.eof and (
                compressed := self._bytes(offset, offset + (1 << 14))
            ):
                chunks.append(decompressor.decompress(compressed))
                offset += len(compressed)
        except zlib.error:
            return b"", None
        record = b"".join(chunks)
        return record, (
            offset - len(decompressor.unused_data)
            if decompressor.eof and _is_one_record(record)
            else None
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, next offset) for every candidate record, including those embedded in another record."""
        for magic in re.finditer(
            re.escape(_GZIP_MAGIC if self._zipped else _PLAIN_MAGIC), self._content
        ):
            offset = self._start + magic.start()
            if offset >= self.stop:
                break
            if next_offset := (
                self._inflated(offset)[1] if self._zipped else self._plain_end(offset)
            ):
                yield offset, next_offset

    def record_at(self, offset: int) -> tuple[bytes, int | None]:
        """Return the record at ``offset`` and the next offset, which is None if the record is invalid or incomplete."""
        if self._zipped:
            return self._inflated(offset)
        next_offset = self._plain_end(offset)
        return self._bytes(offset, next_offset or offset), next_offset


def _is_one_record(content: bytes) -> bool:
    header = _HEADER.match(content)
    length_match = header and _CONTENT_LENGTH.search(header[0])
    return (
        bool(length_match)
        and content[len(header[0]) + int(length_match[1]) :] == _BLANK_LINE
    )
