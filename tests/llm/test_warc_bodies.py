"""Tests for HTTP body decoding, using valid and corrupted synthetic responses in each encoding."""

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from speechlog.llm.warc.bodies import decode_body
from speechlog.llm.warc.records import format_record, gzip_member
from speechlog.llm.warc.source import read_warc
from tests.llm.made_up import generate_text
from tests.support import rows

PAGE = f"<p>{generate_text(1, 400)}\r\n0\r\n\r\né</p>".encode()


def encode_chunked(body: bytes) -> bytes:
    chunks = [body[offset : offset + 300] for offset in range(0, len(body), 300)]
    return (
        b"".join(b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


ENCODED_RESPONSES = {
    "chunked": ({"transfer-encoding": "Chunked"}, encode_chunked(PAGE)),
    "gzip": ({"content-encoding": "identity, gzip"}, gzip.compress(PAGE)),
    "deflate": ({"content-encoding": "deflate"}, zlib.compress(PAGE)),
    "bare deflate": (
        {"content-encoding": "deflate"},
        zlib.compress(PAGE, wbits=-zlib.MAX_WBITS),
    ),
    "brotli": ({"content-encoding": "br"}, pa.compress(PAGE, "brotli", asbytes=True)),
    "zstd": ({"content-encoding": "zstd"}, pa.compress(PAGE, "zstd", asbytes=True)),
    "gzip in chunks": (
        {"content-encoding": "gzip", "transfer-encoding": "chunked"},
        encode_chunked(gzip.compress(PAGE)),
    ),
}


@pytest.mark.parametrize(
    ("headers", "payload"), ENCODED_RESPONSES.values(), ids=ENCODED_RESPONSES
)
def test_decode_body_returns_complete_body_or_none(headers, payload):
    assert decode_body(payload, headers, len(PAGE)) == PAGE
    assert decode_body(payload[: len(payload) // 2], headers, len(PAGE)) is None
    assert decode_body(b"", headers, len(PAGE)) == b""
    if "content-encoding" in headers:
        assert decode_body(payload, headers, len(PAGE) - 1) is None


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.binary(),
    st.sampled_from(["chunked", "gzip", "deflate", "br", "zstd", "unheard-of"]),
)
def test_decode_body_does_not_raise_on_arbitrary_payloads(payload, encoding):
    assert isinstance(
        decode_body(payload, {"transfer-encoding": encoding}, 1_000), bytes | None
    )


def test_body_column_is_read_alongside_payload_and_supports_filters(spark, tmp_path):
    responses = [
        *ENCODED_RESPONSES.values(),
        ({}, PAGE),
        ({"content-encoding": "unheard-of"}, PAGE),
    ]
    with (tmp_path / "a.warc.gz").open("wb") as archive:
        for page_id, (headers, payload) in enumerate(responses):
            header_lines = "".join(
                f"{name}: {value}\r\n" for name, value in headers.items()
            )
            block = f"HTTP/1.1 200 OK\r\n{header_lines}\r\n".encode() + payload
            record = format_record(
                {"Content-Type": "application/http", "Page-Id": page_id}, block
            )
            archive.write(gzip_member(record, 6))

    actual = rows(
        read_warc(spark, str(tmp_path), "page_id long, payload binary, body binary")
    )
    assert [payload for _, payload, _ in actual] == [
        payload for _, payload in responses
    ]
    assert [body for *_, body in actual] == [PAGE] * (len(responses) - 1) + [None]
    undecoded_df = read_warc(
        spark, str(tmp_path), "page_id long, body binary", "body IS NULL"
    )
    assert rows(undecoded_df) == [(len(responses) - 1, None)]
