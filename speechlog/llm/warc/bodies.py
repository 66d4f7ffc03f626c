"""Decode the transfer and content encodings of a captured HTTP message (RFC 9110 and 9112).

Crawlers archive responses in wire format, which is usually compressed and often chunked.
"""

import io
import re
import zlib
from collections.abc import Mapping

import pyarrow as pa

# Maps HTTP encoding names to PyArrow codec names.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")
_READ_BYTES = 1 << 18


def decode_body(
    payload: bytes, headers: Mapping[str, str], max_bytes: int
) -> bytes | None:
    """Decode a payload according to its HTTP ``headers``, which are keyed by lowercase name.

    Never returns a partial body. Returns None if an encoding is unsupported, the payload is corrupt
    or truncated, or it decompresses to more than ``max_bytes`` (e.g. a decompression bomb). An
    empty payload, such as a revisit record's, is returned unchanged regardless of its headers.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    body = payload
    for encoding in reversed([name.strip() for name in encodings.lower().split(",")]):
        if not body or encoding in ("", "identity"):
            continue
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding == "deflate":
            body = _inflate(body, max_bytes)
        else:
            body = (
                _decompress(body, _CODECS[encoding], max_bytes)
                if encoding in _CODECS
                else None
            )
    return body


def _decode_chunked(chunked: bytes) -> bytes | None:
    stream, body = io.BytesIO(chunked), bytearray()
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        if not (size := int(size_match[1], 16)):
            return bytes(body)
        body += stream.read(size)
        if stream.readline() not in (b"\r\n", b"\n"):
            break
    return None


def _inflate(compressed: bytes, max_bytes: int) -> bytes | None:
    """Decompress zlib or raw deflate data, since many servers omit the required zlib wrapper."""
    for window_bits in (zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            body = decompressor.decompress(compressed, max_bytes + 1)
        except zlib.error:
            continue
        if decompressor.eof and len(body) <= max_bytes:
            return body
    return None


def _decompress(compressed: bytes, codec: str, max_bytes: int) -> bytes | None:
    body = bytearray()
    try:
        with pa.CompressedInputStream(pa.BufferReader(compressed), codec) as stream:
            while len(body) <= max_bytes and (chunk := stream.read(_READ_BYTES)):
                body += chunk
    except OSError:
        return None
    return bytes(body) if len(body) <= max_bytes else None
