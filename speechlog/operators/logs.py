"""Process legacy JSON Lines logs, where line order matters and a malformed line invalidates a log.

All functions take rows of ``log_name``, ``line_no`` and ``line``. Log sizes can be heavily skewed,
so no function sorts or collects an entire log in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    format_string,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from speechlog import schemas
from speechlog.functions import json_text
from speechlog.functions.numeric import floor_div, round_metric
from speechlog.functions.settings import or_default
from speechlog.functions.text import is_blank, text_preview
from speechlog.plans.broadcasting import lookup_join
from speechlog.plans.ordered import running_sum, top_per_group
from speechlog.sources.events import with_parsed_event

TAIL_LENGTH = 10
BLANK = "blank"
MIGRATED = "migrated"
QUARANTINED = "quarantined"

_LINES_PER_BLOCK = 16_384
_LEGACY_PREVIEW_WIDTH = 30


def find_rejected_logs(lines: DataFrame) -> DataFrame:
    """Return each log that has a malformed line, with the number of the first one.

    A line is malformed if it is neither blank nor a single JSON object.
    """
    malformed_lines = _non_blank_lines(lines).filter(
        ~json_text.is_json_object(col("line"))
    )
    return malformed_lines.groupBy("log_name").agg(
        F.min("line_no").alias("first_bad_line")
    )


def parse_log_events(
    lines: DataFrame, rejected_logs: DataFrame, schema: StructType = schemas.EVENT
) -> DataFrame:
    """Parse events from all logs except ``rejected_logs``, with a 1-based ``position`` per log."""
    valid_lines = lookup_join(
        _non_blank_lines(lines), rejected_logs, ["log_name"], "line_no", "left_anti"
    )
    block = floor_div(col("line_no"), _LINES_PER_BLOCK)
    numbered = running_sum(
        valid_lines,
        "position",
        lit(1),
        keys=["log_name"],
        block=block,
        order=["line_no"],
    )
    parsed = json_text.evaluate_once(json_text.parse_json_object(col("line"), schema))
    return numbered.withColumn("event", parsed).select(
        "log_name", "position", "line_no", "event.*"
    )


def log_snapshot(lines: DataFrame, tail_length: int = TAIL_LENGTH) -> DataFrame:
    """Summarize each log with its event count, mean text length and last events (``tail``).

    An invalid log reports its first malformed line instead.
    """
    line, parsed = col("line"), col("parsed")
    totals = (
        json_text.with_json_object(
            lines, "parsed", line, schemas.record(length=schemas.LONG)
        )
        .groupBy("log_name")
        .agg(
            F.min(when(parsed.isNull() & ~is_blank(line), col("line_no"))).alias(
                "bad_line"
            ),
            count(parsed).alias("requests"),
            avg("parsed.length").alias("mean_length"),
        )
    )
    entry = struct(
        "line_no", json_text.parse_json_object(line, schemas.EVENT).alias("event")
    )
    tails = (
        top_per_group(
            _non_blank_lines(lines), ["log_name"], [desc("line_no")], tail_length
        )
        .groupBy("log_name")
        .agg(array_sort(collect_list(entry)).alias("tail"))
    )
    is_valid = isnull("bad_line")
    summary_columns = {
        "total_requests": col("requests"),
        "avg_text_length": or_default(round_metric(col("mean_length")), 0.0),
        "tail": coalesce("tail", array()),
    }
    return totals.join(tails, "log_name", "left").select(
        "log_name",
        is_valid.alias("success"),
        col("bad_line").alias("first_bad_line"),
        *[
            when(is_valid, column).alias(name)
            for name, column in summary_columns.items()
        ],
    )


def log_documents(snapshots: DataFrame) -> DataFrame:
    """Convert each `log_snapshot` row to the record that the legacy dashboard fetches."""
    error = format_string("line %d is not a JSON object", "first_bad_line")
    return snapshots.select(
        "log_name",
        "success",
        when(~col("success"), error).alias("error"),
        "total_requests",
        "avg_text_length",
        col("tail.event").alias("events"),
    )


def log_tail(lines: DataFrame, tail_length: int = TAIL_LENGTH) -> DataFrame:
    """Return each valid log's last events, numbered by ``slot`` in file order, not time order."""
    return (
        log_snapshot(lines, tail_length)
        .select("log_name", posexplode("tail").alias("offset", "entry"))
        .select(
            "log_name",
            (col("offset") + 1).alias("slot"),
            "entry.line_no",
            "entry.event.*",
        )
    )


def log_activity_feed(lines: DataFrame) -> DataFrame:
    """Format `log_tail` for the legacy dashboard's activity feed."""
    preview = text_preview(col("text"), _LEGACY_PREVIEW_WIDTH, always_mark=True)
    return log_tail(lines).select(
        "log_name", "slot", "line_no", preview.alias("preview"), "length"
    )


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Classify each line independently, adding ``disposition`` and, if migratable, its ``event``.

    The oldest events have no request ID, so one is derived from the log name and line number. A
    length that is missing or has the wrong type is computed from the text.
    """
    event = col("event")
    fallback_id = format_string("%s:%d", "log_name", "line_no")
    repaired_event = event.withField(
        "request_id", coalesce(event["request_id"], fallback_id)
    ).withField("length", coalesce(event["length"], length(event["text"])))
    disposition = (
        when(event.isNotNull(), MIGRATED)
        .when(is_blank(col("line")), BLANK)
        .otherwise(QUARANTINED)
    )
    return with_parsed_event(lines, "line").withColumns(
        {"disposition": disposition, "event": repaired_event}
    )


def _non_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(col("line")))
