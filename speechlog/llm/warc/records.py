"""Serialise and parse WARC records, reading headers eagerly and content blocks lazily.

A compressed archive has one gzip member per record. Like GNU Wget, this module stores each member's
length in the ``sl`` extra field of the gzip header, so a reader can skip a block without
decompressing it. Members without that field are skipped by decompressing and discarding chunks.

Members also make archives splittable: each reader handles those that start in its byte range.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_CHUNK_BYTES = 1 << 16
_HEADER_CHUNK_BYTES = 1 << 10
_MAX_LINE_BYTES = 1 << 20

# A gzip header with one extra field: magic, method and flags; mtime, level and OS; total length of
# the extra fields; and the field's id, its length, the member size and the record size.
_MEMBER_HEADER_FORMAT = "<4s6xH2sHII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_MAGIC_WITH_EXTRA = _GZIP_MAGIC + b"\x04"

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535

_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting null headers and percent-encoding line breaks in the others."""
    lines = [
        f"{name}: {str(value).translate(_LINE_BREAK_ESCAPES)}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length in the header."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    body = compressed + struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEADER_BYTES + len(body)
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT,
            _GZIP_MAGIC_WITH_EXTRA,
            12,
            b"sl",
            8,
            size,
            len(record),
        )
        + body
    )


class Record:
    """A WARC record with ``headers`` keyed by lowercase name.

    The content block is only readable until the scan advances to the next record.
    """

    def __init__(self, stream: BinaryIO, offset: int, headers: dict[str, str]) -> None:
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"the record at byte {offset} has no length")
        self.offset = offset
        self.headers = headers
        self._stream = stream
        self._unread = int(headers["content-length"])
        self._http: dict[str, str] | None = None

    def http_headers(self) -> dict[str, str]:
        """Read only the block's HTTP headers, if any. Responses also get a ``status`` key."""
        if self._http is None:
            is_http = self.headers.get("content-type", "").startswith(
                "application/http"
            )
            start_line = (
                self._line().decode(errors="replace").split() if is_http else []
            )
            self._http = _headers(self._line) if start_line else {}
            if len(start_line) > 1 and start_line[0].startswith("HTTP/"):
                self._http["status"] = start_line[1]
        return self._http

    def payload(self) -> bytes:
        """Read the block. For an HTTP message, return only the raw, undecoded body."""
        self.http_headers()
        return self._take(self._unread)

    def skip(self) -> None:
        """Skip the unread remainder of the block."""
        if self._stream.seekable() and self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._take(min(self._unread, _CHUNK_BYTES))

    def _line(self) -> bytes:
        line = self._stream.readline(self._unread)
        self._unread -= len(line)
        return line

    def _take(self, size: int) -> bytes:
        if len(content := self._stream.read(size)) < size:
            raise CorruptArchiveError(f"the record at byte {self.offset} breaks off")
        self._unread -= size
        return content


def scan_records(file: io.BufferedReader, start: int, stop: int) -> Iterator[Record]:
    """Yield the records of gzip members that start in a byte range, each with its seek offset.

    An uncompressed archive is treated as a single member. Each split verifies that the next one
    resumes where it ended, so corruption near a split boundary fails the read instead of silently
    dropping records.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    if not file.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        if start == 0:
            yield from _iter_records(file)
        return
    if (first_offset := _find_next_member(file, start, stop) if start else 0) is None:
        return
    file.seek(first_offset)
    while (offset := file.tell()) < stop:
        member_size = _read_member_size(file)
        records = _iter_records(
            io.BufferedReader(_GzipMemberReader(file), _HEADER_CHUNK_BYTES), offset
        )
        if member_size is None:
            yield from records
        elif (
            offset + member_size > file_size or (record := next(records, None)) is None
        ):
            raise CorruptArchiveError(f"the record at byte {offset} breaks off")
        else:
            yield record
            file.seek(offset + member_size)
    if _find_next_member(file, stop, offset + 1) != (
        offset if offset < file_size else None
    ):
        raise CorruptArchiveError(
            f"the records after byte {stop} do not follow from those before"
        )


def _find_next_member(file: io.BufferedReader, start: int, stop: int) -> int | None:
    """Return the offset of the first gzip member that starts in a byte range, or None."""
    for base in range(start, stop, _CHUNK_BYTES):
        file.seek(base)
        chunk = file.read(min(_CHUNK_BYTES, stop - base) + len(_GZIP_MAGIC) - 1)
        match_pos = -1
        while (match_pos := chunk.find(_GZIP_MAGIC, match_pos + 1)) >= 0:
            if _is_member_boundary(file, base + match_pos):
                return base + match_pos
    return None


def _is_member_boundary(file: io.BufferedReader, offset: int) -> bool:
    """Return whether valid members run from ``offset`` to EOF or past the stored block size limit.

    This rules out false matches on a gzip file embedded in a payload.
    """
    file.seek(offset)
    try:
        while file.tell() - offset <= _MAX_STORED_BLOCK_BYTES and file.peek(1):
            member = _GzipMemberReader(file)
            while member.read(_CHUNK_BYTES):
                pass
    except CorruptArchiveError:
        return False
    return True


def _read_member_size(file: BinaryIO) -> int | None:
    header = file.read(_MEMBER_HEADER_BYTES)
    file.seek(-len(header), io.SEEK_CUR)
    magic, _, field, _, size, _ = struct.unpack(
        _MEMBER_HEADER_FORMAT, header.ljust(_MEMBER_HEADER_BYTES)
    )
    return (
        size
        if (magic, field) == (_GZIP_MAGIC_WITH_EXTRA, b"sl") and size > len(header)
        else None
    )


def _iter_records(
    stream: BinaryIO, member_offset: int | None = None
) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            offset = (
                stream.tell() - len(line) if member_offset is None else member_offset
            )
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"no record begins at byte {offset}")
            record = Record(stream, offset, _headers(stream.readline))
            yield record
            record.skip()


def _headers(read_line: Callable[[], bytes]) -> dict[str, str]:
    """Parse headers up to a blank line, joining folded lines and keeping each name's last value."""
    headers, name = {}, None
    while (line := read_line().decode(errors="replace")).strip("\r\n"):
        if line[0] in " \t" and name is not None:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t\r\n")
    return headers


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member, leaving the file at the next member once exhausted."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            read_size = min(max(len(buffer), _HEADER_CHUNK_BYTES), _CHUNK_BYTES)
            compressed = self._inflater.unconsumed_tail or self._file.read(read_size)
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"bad compression before byte {self._file.tell()}"
                ) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise CorruptArchiveError("the last record breaks off")
        buffer[: len(content)] = content
        return len(content)
