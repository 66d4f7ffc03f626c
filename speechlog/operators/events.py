"""Basic views of the event table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from speechlog.functions import event
from speechlog.functions.clock import local_datetime
from speechlog.plans.broadcasting import broadcast_if_small
from speechlog.plans.ordered import top_ranked
from speechlog.sources.workspace import materialize

RECENT_COUNT = 10

_BUCKETS_PER_EVENT = 16


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``request_id`` and the given columns.

    Rows with the same id are exact duplicates, so it is enough to compare the selected columns.
    Projecting them first keeps full texts and unused fields out of the shuffle.
    """
    return events.select("request_id", *columns).distinct()


def deduplicate_events_with_counts(
    events: DataFrame, *columns: Column | str
) -> DataFrame:
    """Like `deduplicate_events`, but for large columns; adds each event's row count as ``copies``.

    Duplicate ids are found first. If they fit in a broadcast, only their rows are shuffled.
    """
    projected = events.select("request_id", *columns)
    id_counts = events.groupBy(col("request_id").alias("repeated_id")).count()
    duplicate_ids = broadcast_if_small(
        materialize(id_counts.filter("count > 1").drop("count"))
    )
    same_id = col("request_id").eqNullSafe(col("repeated_id"))
    unique_events = projected.join(duplicate_ids, same_id, "left_anti").withColumn(
        "copies", lit(1).cast("long")
    )
    return unique_events.union(
        projected.join(duplicate_ids, same_id, "left_semi")
        .groupBy(*projected.columns)
        .count()
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Keep only events with a valid timestamp."""
    return events.filter(col("timestamp").isNotNull() & event.second().isNotNull())


def project_events(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Select the analytics columns, including ``event_time`` and its local time in ``zone``."""
    return events.select(
        "request_id",
        "timestamp",
        event.time(),
        local_datetime(event.time(), zone).alias("local_datetime"),
        "text",
        "length",
        "file_size",
        "voice_provider",
        "processing_time",
    )


def recent_events(events: DataFrame, limit: int = RECENT_COUNT) -> DataFrame:
    """Return the latest ``limit`` rows with their ``rank``.

    Ties are broken by ``request_id``, then by ``file_name`` if that column is present.
    """
    sort_keys = [event.recency_sort_key(), col("request_id").asc_nulls_last()]
    if "file_name" in events.columns:
        sort_keys.append(col("file_name"))
    return top_ranked(events, sort_keys, limit)


def prune_to_recent_range(events: DataFrame, limit: int = RECENT_COUNT) -> DataFrame:
    """Filter a columnar table to a time range guaranteed to contain its latest ``limit`` events.

    Ids are hashed into buckets, and the maximum timestamps of ``limit`` buckets belong to ``limit``
    distinct events, so nothing older can be among the latest. Computing this lower bound scans two
    columns, and lets the full-row scan skip almost every row group.
    """
    bucket = pmod(xxhash64("request_id"), lit(_BUCKETS_PER_EVENT * limit))
    buckets = events.filter(col("timestamp") > 0).groupBy(bucket)
    max_timestamps = buckets.agg(F.max("timestamp").alias("peak"))
    latest = max_timestamps.orderBy(desc("peak")).take(limit)
    return (
        events
        if len(latest) < limit
        else events.filter(col("timestamp") >= latest[-1].peak)
    )
