"""Archive pages, deduplicating payloads with revisit records, and list an archive's contents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    substring,
    translate,
    when,
)

from speechlog.llm.warc.source import read_warc, write_warc
from speechlog.plans.broadcasting import lookup_join
from speechlog.plans.salting import salted_join
from speechlog.sources.workspace import IntermediateTables, materialize

# Values defined by the WARC standard.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``), timestamped now by default.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits referring to it. Duplicates are detected by
    digest alone, so pages are never grouped by payload.

    A null ``html`` becomes an empty payload, and a null ``url`` is replaced by the record id. Null
    ids sort lowest. Duplicate rows are all written, with the same record type. Other columns are
    ignored, and empty input produces a directory with no archives.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures_df = pages.select("page_id", "url", payload, F.sha1(payload).alias("sha1"))
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with IntermediateTables() as tables:
        originals_df = tables.write(
            captures_df.filter(length("payload") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
            .filter(col("copies") > 1)
            .drop("copies")
        )
        records_df = lookup_join(
            captures_df, originals_df, ["sha1"], "page_id", "left"
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            format_string("<%s>", _record_urn("page_id")).alias("record_id"),
            lit(date).alias("date"),
            coalesce("url", _record_urn("page_id")).alias("target_uri"),
            concat(lit("sha1:"), _base32(col("sha1"))).alias("payload_digest"),
            when(is_revisit, format_string("<%s>", _record_urn("original"))).alias(
                "refers_to"
            ),
            when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
            "page_id",
            lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
            when(is_revisit, header)
            .otherwise(concat(header, "payload"))
            .alias("block"),
        )
        write_warc(records_df, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archives and return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (a revisit's original page id) and ``url``.

    The size and base32 SHA-1 are computed from the stored payload. Revisits use the payload of the
    referenced response, and both values are null if that response is missing from the archives.
    """
    header_schema = "record_type string, record_id string, refers_to string, page_id long, target_uri string"
    responses_df = materialize(
        read_warc(
            spark,
            path,
            f"{header_schema}, payload binary",
            col("record_type") == "response",
        )
        .withColumns(
            {"bytes": length("payload").cast("long"), "sha1": F.sha1("payload")}
        )
        .drop("payload")
    )
    revisits_df = materialize(
        read_warc(spark, path, header_schema, col("record_type") == "revisit")
    )
    originals_df = responses_df.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        "bytes",
        "sha1",
    )
    resolved_df = salted_join(
        revisits_df, originals_df.distinct(), ["refers_to"], "page_id", "left"
    )
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).select(
        "page_id",
        col("bytes").alias("payload_bytes"),
        _base32(col("sha1")).alias("payload_digest"),
        "record_type",
        col("original").alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _record_urn(page_id_col: str) -> Column:
    """Derive a record id from the page id and payload digest, so task retries reproduce it."""
    digest = md5(concat_ws(":", col(page_id_col).cast("string"), "sha1"))
    uuid_regex = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_regex, "urn:uuid:$1-$2-3$3-8$4-$5")


def _base32(sha1: Column) -> Column:
    """Encode a 40-digit hex digest as base32, converting every 10 digits to 8 characters."""
    groups = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
