"""Build the analytics snapshot and its dashboard views.

Everything except the recent events list is derived from *aggregates*: counts and sums for the whole
table and for each voice, emotion and language. They are computed in a single scan and can be merged
across batches, so the batch and streaming jobs share the same aggregation logic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    grouping_id,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from speechlog import schemas
from speechlog.functions import clock, event
from speechlog.functions.numeric import round_metric, stable_sum
from speechlog.functions.settings import breakdown_label, or_default
from speechlog.functions.text import null_if_empty, text_preview
from speechlog.operators.events import prune_to_recent_range, recent_events

SUMMARY = "summary"
BREAKDOWNS = ("voice", "emotion", "language")

AGGREGATED_FIELDS = schemas.event_fields(
    "timestamp",
    "length",
    "voice_selection",
    "emotion_selected",
    "language_selected",
    "speed",
    "pitch",
)
SNAPSHOT_AGGREGATE = schemas.record(
    section=schemas.STRING,
    item=schemas.STRING,
    requests=schemas.LONG,
    lengths=schemas.LONG,
    length_sum=schemas.LONG,
    speed_sum=schemas.DOUBLE,
    pitch_sum=schemas.DOUBLE,
    last_timestamp=schemas.DOUBLE,
)


def aggregate_events(events: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Aggregate events, merging in any ``earlier`` aggregates. The summary row always exists."""
    group_keys = [struct(lit(SUMMARY).alias("section"), lit("").alias("item"))] + [
        struct(lit(name).alias("section"), col(name).alias("item"))
        for name in BREAKDOWNS
    ]
    partials = _aggregate_by_settings(events).select(
        inline(array(*group_keys)), *SNAPSHOT_AGGREGATE.names[2:]
    )
    empty_summary = events.sparkSession.range(1, numPartitions=1).select(
        lit(SUMMARY).alias("section"), lit("").alias("item"), lit(0).alias("requests")
    )
    partials = partials.unionByName(empty_summary, allowMissingColumns=True)
    if earlier is not None:
        partials = partials.unionByName(earlier)
    return partials.groupBy("section", "item").agg(*_merge_aggregates())


def request_summary(aggregates: DataFrame) -> DataFrame:
    """Return one row with the request count, three rounded averages and the latest event time."""
    return aggregates.filter(col("section") == SUMMARY).select(
        *[metric.alias(name) for name, metric in _summary_metrics().items()],
        clock.event_time(col("last_timestamp")).alias("last_request_time"),
    )


def breakdown(aggregates: DataFrame, setting: str) -> DataFrame:
    """Return request counts by ``voice``, ``emotion`` or ``language``."""
    if setting not in BREAKDOWNS:
        raise ValueError(f"no breakdown by {setting!r}")
    rows = aggregates.filter(col("section") == setting)
    return rows.select(col("item").alias(setting), "requests")


def snapshot_rows(aggregates: DataFrame) -> DataFrame:
    """Return the breakdowns and non-null summary metrics as ``(section, item, value)`` rows."""

    def build_row(item: Column, value: Column) -> Column:
        return struct(item.alias("item"), value.cast("double").alias("value"))

    summary = [
        build_row(lit(name), metric) for name, metric in _summary_metrics().items()
    ]
    count_row = build_row(col("item"), col("requests"))
    rows = when(col("section") == SUMMARY, array(*summary)).otherwise(array(count_row))
    return aggregates.select("section", inline(rows)).filter(isnotnull("value"))


def recent_rows(recent_events: DataFrame, label_column: str) -> DataFrame:
    """Convert ranked events to the `snapshot_rows` schema, using ``label_column`` as the item."""
    return recent_events.select(
        lit("recent").alias("section"),
        col(label_column).alias("item"),
        col("rank").cast("double").alias("value"),
    )


def snapshot_document(aggregates: DataFrame, recent_events: DataFrame) -> DataFrame:
    """Build the snapshot as the single nested record that the dashboard fetches.

    Spark omits null fields from JSON, so speed and pitch are absent when there are no events.
    """
    section = col("section")
    entry = struct("item", "requests")
    ranked_event = struct("rank", struct(*schemas.EVENT.names).alias("event"))
    events = recent_events.agg(array_sort(collect_list(ranked_event))["event"]).scalar()
    return aggregates.agg(
        lit(True).alias("success"),
        *[
            F.max(when(section == SUMMARY, metric)).alias(name)
            for name, metric in _summary_metrics().items()
        ],
        *[
            map_from_entries(
                array_sort(collect_list(when(section == name, entry)))
            ).alias(f"{name}_breakdown")
            for name in BREAKDOWNS
        ],
    ).withColumn("events", events)


def dashboard_panels(aggregates: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Build the dashboard cells: three summary metrics and the labeled breakdowns."""

    def build_cell(
        panel: Column, item: Column, label: Column, amount: Column
    ) -> Column:
        return struct(
            panel.alias("panel"),
            item.alias("item"),
            label.cast("string").alias("label"),
            amount.cast("double").alias("amount"),
        )

    section = col("section")
    item = col("item")
    stats = lit("stats")
    null_col = lit(None)
    metrics = _summary_metrics()
    last_time = clock.time_of_day(clock.event_time(col("last_timestamp")), time_zone)
    summary = array(
        build_cell(stats, lit("total_requests"), null_col, metrics["total_requests"]),
        build_cell(stats, lit("avg_text_length"), null_col, metrics["avg_text_length"]),
        build_cell(
            stats, lit("last_request_time"), or_default(last_time, "--:--"), null_col
        ),
    )
    entry = array(
        build_cell(section, item, breakdown_label(section, item), col("requests"))
    )
    return aggregates.select(inline(when(section == SUMMARY, summary).otherwise(entry)))


def activity_feed(events: DataFrame, limit: int = 5) -> DataFrame:
    """Format the latest events for the dashboard, numbered down from the total event count."""

    def format_field(field: str) -> Column:
        return or_default(null_if_empty(col(field)), "N/A")

    total = events.agg(count("*")).scalar()
    return recent_events(prune_to_recent_range(events, limit), limit).select(
        (total - col("rank") + 1).alias("number"),
        "request_id",
        text_preview(col("text")).alias("preview"),
        format_field("voice_selection").alias("voice"),
        format_field("language_selected").alias("language"),
        format_field("emotion_selected").alias("emotion"),
        "file_size",
    )


def usage_cube(events: DataFrame) -> DataFrame:
    """Build a usage cube over voice, emotion and language; ``*`` marks a rolled-up dimension.

    ``level`` is the grouping ID bitmask: 4, 2 and 1 for a rolled-up voice, emotion and language.
    Events are pre-aggregated so the cube's 8x row expansion applies only to the aggregates.
    """
    cube = _aggregate_by_settings(events).cube(*BREAKDOWNS)
    aggregated = cube.agg(grouping_id().alias("level"), *_merge_aggregates())
    return aggregated.select(
        col("level").cast("int"),
        *[or_default(col(name), "*").alias(name) for name in BREAKDOWNS],
        "requests",
        *[mean.alias(name) for name, mean in _means().items()],
    )


def _aggregate_by_settings(events: DataFrame) -> DataFrame:
    """Aggregate events for each observed combination of voice, emotion and language."""
    return events.groupBy(event.voice(), event.emotion(), event.language()).agg(
        count("*").alias("requests"),
        count("length").alias("lengths"),
        F.sum("length").alias("length_sum"),
        stable_sum(event.speed()).alias("speed_sum"),
        stable_sum(event.pitch()).alias("pitch_sum"),
        F.max("timestamp").alias("last_timestamp"),
    )


def _merge_aggregates() -> list[Column]:
    return [
        *[F.sum(name).alias(name) for name in ("requests", "lengths", "length_sum")],
        *[stable_sum(col(name)).alias(name) for name in ("speed_sum", "pitch_sum")],
        F.max("last_timestamp").alias("last_timestamp"),
    ]


def _means() -> dict[str, Column]:
    return {
        "avg_text_length": try_divide("length_sum", "lengths"),
        "avg_speed": try_divide("speed_sum", "requests"),
        "avg_pitch": try_divide("pitch_sum", "requests"),
    }


def _summary_metrics() -> dict[str, Column]:
    rounded_means = {name: round_metric(mean) for name, mean in _means().items()}
    rounded_means["avg_text_length"] = or_default(rounded_means["avg_text_length"], 0.0)
    return {"total_requests": col("requests"), **rounded_means}
