"""Event log data quality checks: malformed files, schema drift, rule violations and UTC offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
)

from speechlog import schemas
from speechlog.functions import clock, event, json_text
from speechlog.functions.audio import is_display_size
from speechlog.functions.settings import EMOTIONS, controls_in_range, or_default
from speechlog.functions.text import is_blank
from speechlog.operators.events import (
    deduplicate_events_with_counts,
    filter_timestamped_events,
    deduplicate_events,
)
from speechlog.plans.salting import with_group_summary
from speechlog.sources.events import is_event_file, with_parsed_event
from speechlog.sources.workspace import materialize

DUPLICATE_ROW = "repeated_row"

_AUDITED_FIELDS = schemas.record(
    timestamp=schemas.DOUBLE,
    length=schemas.LONG,
    text=schemas.VARIANT,
    request_id=schemas.VARIANT,
)
_ZONE_STEP_MINUTES = 15


def validate_event_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``event``. Invalid files get a ``reason`` and keep their raw content."""
    parsed = col("event")
    reason = _file_error_reason(parsed).when(
        parsed["request_id"].isNull(), "no_request_id"
    )
    return (
        with_parsed_event(files, "content")
        .withColumn("reason", reason)
        .withColumn("content", when(isnotnull("reason"), col("content")))
    )


def audit_event_files(files: DataFrame) -> DataFrame:
    """Return a ``verdict`` per file, showing what the analytics silently skip or double-count.

    The verdict is the first match among ``ignored_name``, ``empty``, ``unreadable``,
    ``incomplete``, ``repeat`` and ``ok``. For a duplicate, ``repeat_of`` names the earliest valid
    file with the same request id.
    """
    parsed = col("parsed")
    is_incomplete = (
        parsed["timestamp"].isNull()
        | parsed["length"].isNull()
        | json_text.string_value(parsed["text"]).isNull()
    )
    validated = materialize(
        json_text.with_json_object(
            files, "parsed", col("content"), _AUDITED_FIELDS
        ).select(
            "file_name",
            "modified_at",
            json_text.string_value(parsed["request_id"]).alias("request_id"),
            _file_error_reason(parsed).when(is_incomplete, "incomplete").alias("fault"),
        )
    )
    earliest_file = F.min(struct("modified_at", "file_name"))["file_name"].alias(
        "repeat_of"
    )
    duplicates = with_group_summary(
        validated.filter(isnull("fault") & isnotnull("request_id")),
        keys=["request_id"],
        spread_by="file_name",
        summary=[earliest_file, count("*").alias("files")],
        having=col("files") > 1,
    ).filter(col("file_name") != col("repeat_of"))
    verdict = coalesce("fault", when(isnotnull("repeat_of"), "repeat").otherwise("ok"))
    return validated.join(
        duplicates.select("file_name", "repeat_of"), "file_name", "left"
    ).select("file_name", verdict.alias("verdict"), "repeat_of")


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report each top-level key and type, when it was seen, and whether the schema has the key."""
    json_text.allow_duplicate_keys(files.sparkSession)
    content = col("content")
    return (
        files.filter(json_text.is_json_object(content))
        .select("modified_at", inline(json_text.key_types(content)))
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*schemas.EVENT.names))
    )


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Return deduplicated events that fail a quality rule, with ``copies`` and ``broken_rules``."""
    violations = [
        when(is_violated, rule) for rule, is_violated in _quality_rules().items()
    ]
    return (
        deduplicate_events_with_counts(events, *events.drop("request_id").columns)
        .withColumn("broken_rules", array_compact(array(*violations)))
        .filter(size("broken_rules") > 0)
    )


def count_rule_violations(invalid_events: DataFrame) -> DataFrame:
    """Count violations per rule in the output of `find_invalid_events`, including zero counts."""
    weights = dict.fromkeys(_quality_rules(), lit(1)) | {
        DUPLICATE_ROW: col("copies") - 1
    }
    totals = invalid_events.agg(
        *[
            or_default(
                F.sum(when(array_contains("broken_rules", rule), weight)), 0
            ).alias(rule)
            for rule, weight in weights.items()
        ]
    )
    return totals.unpivot([], list(weights), "rule", "violations")


def infer_utc_offsets(events: DataFrame) -> DataFrame:
    """Infer the UTC offsets of each host's timezone-naive ``datetime`` and when each was in use."""
    offset_seconds = clock.wall_clock_second(col("datetime")) - event.second()
    step = _ZONE_STEP_MINUTES * clock.MINUTE
    offset = clock.period_number(offset_seconds + step // 2, step) * _ZONE_STEP_MINUTES
    return (
        deduplicate_events(
            filter_timestamped_events(events),
            event.host(),
            event.time(),
            offset.alias("offset_minutes"),
        )
        .filter(isnotnull("offset_minutes"))
        .groupBy("host", "offset_minutes")
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _file_error_reason(parsed: Column) -> Column:
    """Return the reason a file yields no event, as a ``when`` chain that callers can extend."""
    return (
        when(~is_event_file(), "ignored_name")
        .when(is_blank(col("content")), "empty")
        .when(parsed.isNull(), "unreadable")
    )


def _quality_rules() -> dict[str, Column]:
    """Map each rule to its violation predicate. Requires ``copies``; null means no violation."""
    required = ("timestamp", "text", "length", "filename")
    return {
        DUPLICATE_ROW: col("copies") > 1,
        "missing_field": greatest(*[isnull(name) for name in required]),
        "empty_text": col("text") == "",
        "length_mismatch": col("length") != length("text"),
        "unknown_emotion": ~col("emotion_selected").isin(*EMOTIONS),
        "control_out_of_range": ~controls_in_range(
            col("speed"), col("pitch"), col("volume")
        ),
        "negative_time": col("processing_time") < 0,
        "bad_file_size": ~is_display_size(col("file_size")),
    }
