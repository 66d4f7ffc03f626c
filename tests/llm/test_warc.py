"""Tests for WARC round trips, compatibility with other writers, and filter pushdown."""

import base64
import gzip
import hashlib
import io
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest
from pyspark.sql.datasource import EqualTo, IsNotNull
from pyspark.sql.types import StructType

from speechlog.llm import queries
from speechlog.llm.warc.pages import archive_pages, read_archived_pages
from speechlog.llm.warc.records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    scan_records,
)
from speechlog.llm.warc.source import SCHEMA, WarcReader, read_warc, write_warc
from tests.llm.made_up import table, generate_text
from tests.support import read_records, rows

LISTING_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def get_payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_without_spark(archive_dir, *filters, schema: str = SCHEMA) -> list[dict]:
    reader = WarcReader(str(archive_dir), StructType.fromDDL(schema), 1 << 20, 1)
    assert not list(reader.pushFilters(list(filters)))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_round_trips_edge_case_rows(spark, tmp_path, least_bytes):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_text(1, 300_000)
    pages = [
        (1, "u\r\nWARC-Type: x", warc_like_text),
        (7, None, warc_like_text),
        (7, None, warc_like_text),
        (2, "u", None),
    ]
    pages += [(3, "u", ""), (-4, "u", long_text), (None, "u", warc_like_text)]
    archive_pages(table(spark, "pages", pages), tmp_path.as_uri(), least_bytes)
    assert rows(read_archived_pages(spark, tmp_path.as_uri()), *LISTING_COLUMNS) == [
        (-4, *get_payload_size_and_digest(long_text), "response", None),
        (1, *get_payload_size_and_digest(warc_like_text), "revisit", 7),
        (
            2,
            *get_payload_size_and_digest(""),
            *(("response", None) if least_bytes else ("revisit", 3)),
        ),
        (3, *get_payload_size_and_digest(""), "response", None),
        *[(7, *get_payload_size_and_digest(warc_like_text), "response", None)] * 2,
        (None, *get_payload_size_and_digest(warc_like_text), "revisit", 7),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: re")
        and decompressed.count(warc_like_text.encode()) == 2
    )


def test_archives_empty_input_from_another_thread(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            archive_pages, table(spark, "pages", []), str(tmp_path / "none")
        ).result()
    assert rows(read_archived_pages(spark, str(tmp_path / "none"))) == []


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    records_df = spark.range(0, 60, 1, 2).selectExpr(
        "elt(cast(id % 3 + 1 AS int), 'resource', 'request', 'metadata') AS record_type",
        "if(id % 7 = 0, NULL, concat('http://', id, '.example')) AS target_uri",
        "nullif(id, 5) AS page_id",
        "cast(repeat('x', cast(id AS int)) AS binary) AS block",
    )
    write_warc(records_df, str(tmp_path), file_bytes=1_000)
    schema = "record_type string, target_uri string, page_id long, payload binary"
    assert (
        read_warc(
            spark, str(tmp_path), schema, partition_bytes=1
        ).rdd.getNumPartitions()
        > 4
    )
    for condition in (
        "record_type IN ('resource', 'metadata') AND page_id >= 9 AND length(payload) < 40",
        "target_uri NOT LIKE 'http://1%' AND NOT (page_id <=> 3) AND page_id NOT IN (2, 4)",
        "target_uri IS NULL AND (page_id < 10 OR record_type = 'request')",
    ):
        filtered_df = read_warc(spark, str(tmp_path), schema, condition)
        assert rows(filtered_df) == rows(
            records_df.withColumnRenamed("block", "payload").filter(condition)
        )
        assert (
            "PushedFilters: []"
            not in filtered_df._jdf.queryExecution().executedPlan().toString()
        )

    shared_df = read_warc(spark, str(tmp_path), schema)
    assert (
        shared_df.filter("page_id < 3").union(shared_df.filter("page_id > 55")).count()
        == 7
    )
    assert shared_df.count() == 60


def test_skipped_blocks_are_not_decompressed(tmp_path):
    # Corrupt the middle of the first record so that any attempt to decompress it fails.
    corrupt_member = bytearray(
        gzip_member(
            format_record({"WARC-Type": "request"}, generate_text(1, 9_000).encode()), 6
        )
    )
    corrupt_member[10_000:-8] = b"\xff" * len(corrupt_member[10_000:-8])
    valid_member = gzip_member(format_record({"WARC-Type": "resource"}, b"wanted"), 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + valid_member)

    [record] = read_without_spark(tmp_path, EqualTo(("record_type",), "resource"))
    assert (record["payload"], record["offset"]) == (b"wanted", len(corrupt_member))
    assert len(read_without_spark(tmp_path, schema="record_type string")) == 2
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_without_spark(tmp_path)


@pytest.mark.parametrize(
    ("name", "pack"),
    [
        ("plain.warc", b"".join),
        ("members.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
        ("whole.warc.gz", lambda records: gzip.compress(b"".join(records))),
    ],
)
def test_reads_third_party_archives_and_detects_truncation(tmp_path, name, pack):
    filler = generate_text(1, 30_000).encode()
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(filler), filler),
        b"WARC/1.0\r\nwarc-target-uri: http://a.example\r\nContent-Type: application/http;\r\n"
        b" msgtype=response\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n",
    ] * 2
    (tmp_path / name).write_bytes(pack(records))
    (tmp_path / "abandoned.warc.open").write_bytes(pack(records))
    actual = read_without_spark(tmp_path, IsNotNull(("target_uri",)))
    assert [(row["content_type"], row["payload"]) for row in actual] == [
        ("application/http; msgtype=response", b"body")
    ] * 2

    (tmp_path / name).write_bytes(pack(records)[:5_000])
    with pytest.raises(CorruptArchiveError):
        read_without_spark(tmp_path, schema="record_type string")


def read_payloads_by_range(archive: bytes, split_size: int) -> list[bytes]:
    file = io.BufferedReader(io.BytesIO(archive))
    byte_ranges = pairwise([*range(0, len(archive), split_size), len(archive)])
    return [
        record.payload()
        for byte_range in byte_ranges
        for record in scan_records(file, *byte_range)
    ]


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: b"".join(gzip_member(record, 6) for record in records),
        lambda records: b"".join(gzip.compress(record, 0) for record in records),
        lambda records: gzip.compress(b"".join(records)),
    ],
)
def test_splits_read_each_record_once_and_ignore_nested_records(pack):
    random_blocks = [random.Random(n).randbytes(n * 97) for n in range(60)]
    nested_records = [
        format_record({"WARC-Type": "resource"}, block) for block in random_blocks
    ]
    nested_archives = [
        b"".join(nested_records),
        *(b"".join(gzip_member(r, 6) for r in nested_records[:n]) for n in (9, 60)),
    ]
    blocks = (
        random_blocks[:40] + nested_archives + random_blocks[40:] + nested_archives[1:2]
    )
    archive = pack([format_record({}, block) for block in blocks])
    for split_size in (
        len(pack([format_record({}, b"")])) * 50,
        65_536,
        len(archive) - 1,
    ):
        assert read_payloads_by_range(archive, split_size) == blocks


def test_split_boundary_can_fall_on_any_byte():
    blocks = [b"one", b"", b"three"]
    assert (
        read_payloads_by_range(
            b"".join(gzip_member(format_record({}, b), 6) for b in blocks), 1
        )
        == blocks
    )


def test_detects_corruption_just_after_split_boundary():
    members = [
        gzip_member(format_record({}, generate_text(n, 50).encode()), 6)
        for n in range(4)
    ]
    # Corrupt the third member's gzip magic bytes.
    archive = b"".join([*members[:2], b"??" + members[2][2:], members[3]])
    with pytest.raises(CorruptArchiveError, match="do not follow"):
        read_payloads_by_range(archive, len(members[0]) + 10)


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    blocks = [random.Random(n).randbytes(40_000) for n in range(100)]
    members = (
        gzip.compress(format_record({"Page-Id": n}, b)) for n, b in enumerate(blocks)
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records_df = read_warc(
        spark, str(tmp_path), "page_id long, payload binary", partition_bytes=1 << 20
    )
    assert records_df.rdd.getNumPartitions() == 4 and rows(records_df) == list(
        enumerate(blocks)
    )


def test_http_header_filters_apply_before_body_decompression(spark, tmp_path):
    def build_member(
        http_head: str, body: str = "body", content_type: str = "application/http"
    ) -> bytes:
        block = f"{http_head}\r\n\r\n{body}".encode()
        return gzip_member(format_record({"Content-Type": content_type}, block), 6)

    # Corrupt the body of the 404 response so that any attempt to decompress it fails.
    corrupt_member = bytearray(
        build_member(
            "HTTP/1.1 404 Gone\r\nContent-Type: text/html", generate_text(1, 9_000)
        )
    )
    corrupt_member[10_000:-8] = b"\xff" * len(corrupt_member[10_000:-8])
    valid_members = [
        build_member("HTTP/2 200\r\ncontent-type: text/html; charset=utf-8"),
        build_member("GET / HTTP/1"),
    ]
    valid_members += [
        build_member("HTTP/1.1 99999999999"),
        build_member("HTTP/1.1 200 OK", content_type="text/plain"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join([corrupt_member, *valid_members]))

    condition = "http_status = 200 AND http_content_type LIKE 'text/html%'"
    assert rows(read_warc(spark, str(tmp_path), where=condition), "payload") == [
        (b"body",)
    ]
    statuses = rows(read_warc(spark, str(tmp_path), "http_status int"))
    assert statuses == [(200,), (404,), (None,), (None,), (None,)]


def test_round_trips_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = read_records(data_dir, "pages")
    expected = [
        (
            row["page_id"],
            *get_payload_size_and_digest(row["html"]),
            "response",
            None,
            row["url"],
        )
        for row in pages
    ]
    assert rows(queries.page_archive(spark, data_dir)) == sorted(expected)
