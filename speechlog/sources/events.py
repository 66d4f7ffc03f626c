"""Batch and streaming I/O for typed events in the event stores."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructField, StructType

from speechlog import schemas
from speechlog.functions import json_text
from speechlog.functions.text import null_if_empty
from speechlog.sources import filesystem
from speechlog.sources.datasets import empty_dataframe, read_table, watch_table
from speechlog.sources.folders import is_packed, read_event_folder, watch_event_lines

Layout = Literal["file", "lines", "parquet"]

_EVENT_WITH_RAW_ID = StructType(
    [StructField("request_id", schemas.VARIANT), *schemas.EVENT[1:]]
)


def read_events(
    spark: SparkSession,
    path: str,
    layout: Layout = "file",
    schema: StructType = schemas.EVENT,
) -> DataFrame:
    """Read events from ``path``, returning an empty DataFrame if it is missing or empty.

    The ``file`` layout is the service's folder of one event per file: it adds ``file_name`` and
    skips unreadable files. ``lines`` and ``parquet`` are the stores written by `write_events` and
    the intake jobs. These never contain partially written files, so corrupt data fails the read.
    """
    if layout == "file":
        return parse_event_files(read_event_folder(spark, path), schema)
    if layout not in ("lines", "parquet"):
        raise ValueError(f"unknown layout {layout!r}")
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    if layout == "parquet":
        return read_table(spark, path, schema)
    return spark.read.json(path, schema, mode="FAILFAST", recursiveFileLookup=True)


def write_events(events: DataFrame, path: str, file_format: str = "json") -> None:
    """Append events to a store as JSON Lines or Parquet.

    Files get unique names and are committed only when complete, so existing files are unchanged
    and streaming readers never see a partially written file.
    """
    fields = [name for name in schemas.EVENT.names if name in events.columns]
    events.select(*fields).write.mode("append").format(file_format).save(path)


def stream_events(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.STREAMED_EVENT,
    **options: str,
) -> DataFrame:
    """Stream events, with their ``arrived_at``, from files as they arrive under ``path``.

    A path ending in ``.parquet`` is read as an event table. Any other path is read as JSON text,
    regardless of file names: each non-blank line yields an event, with null fields if the line is
    not a single JSON object. ``options`` are passed to Spark's file source.
    """
    if is_packed(path):
        table_schema = StructType([*schema, schemas.STORED_EVENT["arrived_at"]])
        return watch_table(spark, path, table_schema, **options)
    lines = watch_event_lines(spark, path, **options)
    events = json_text.with_json_object(lines, "event", col("line"), schema)
    return events.select("event.*", "arrived_at")


def is_event_file() -> Column:
    """Return whether ``file_name`` ends in ``.json``, which excludes temporary and backup files."""
    return col("file_name").endswith(".json")


def parse_event_files(
    files: DataFrame, schema: StructType = schemas.EVENT
) -> DataFrame:
    """Return ``file_name`` and the event fields for each ``.json`` file with exactly one object."""
    json_files = files.filter(is_event_file())
    parsed = json_text.with_json_object(json_files, "event", col("content"), schema)
    return parsed.filter(isnotnull("event")).select("file_name", "event.*")


def with_parsed_event(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into an ``event`` struct, for jobs that key on ``request_id``.

    The struct is null unless the text is exactly one JSON object. Its ``request_id`` is null
    unless it was logged as a non-empty string.
    """
    parsed = json_text.with_json_object(df, "event", col(json_col), _EVENT_WITH_RAW_ID)
    request_id = null_if_empty(json_text.string_value(col("event.request_id")))
    return parsed.withColumn("event", col("event").withField("request_id", request_id))
