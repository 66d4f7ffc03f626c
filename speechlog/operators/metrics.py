"""Request metrics by time window and text length.

The windowed aggregates and the histogram support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from speechlog.functions import clock, event
from speechlog.functions.numeric import non_negative, stable_mean, stable_sum
from speechlog.operators.events import filter_timestamped_events, deduplicate_events

GRAINS = {"minute": clock.MINUTE, "hour": clock.HOUR, "day": clock.DAY}


def with_event_time(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Filter to timestamped events and add ``event_time``.

    By default an event updates its window no matter how late it arrives. A ``watermark`` lets a
    stream evict state for old windows, at the cost of dropping events that arrive behind it.
    """
    timed_events = filter_timestamped_events(events).withColumn(
        "event_time", event.time()
    )
    return (
        timed_events.withWatermark("event_time", watermark)
        if watermark
        else timed_events
    )


def window_metrics(timed_events: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Aggregate requests, text lengths and mean processing time per tumbling event-time window."""
    return _aggregate_by_window(
        timed_events,
        [F.window("event_time", duration)],
        count("*").alias("requests_per_minute"),
        avg("length").alias("avg_text_length"),
        F.max("length").alias("max_text_length"),
        F.min("length").alias("min_text_length"),
        stable_mean(col("processing_time")).alias("avg_processing_time_sec"),
    )


def window_counts(timed_events: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Count requests per tumbling event-time window."""
    window = F.window("event_time", duration)
    return _aggregate_by_window(timed_events, [window], count("*").alias("count"))


def sliding_load(
    timed_events: DataFrame, duration: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Aggregate requests, characters and processing seconds per provider over sliding windows."""
    return _aggregate_by_window(
        timed_events,
        [F.window("event_time", duration, slide), event.provider()],
        count("*").alias("requests"),
        F.sum(non_negative(col("length"))).alias("characters"),
        stable_sum(non_negative(col("processing_time"))).alias("busy_seconds"),
    )


def length_distribution(
    events: DataFrame, bucket_width: int = event.BUCKET_WIDTH
) -> DataFrame:
    """Count rows per length bucket, ascending. Null lengths form a null bucket that sorts first."""
    return (
        events.groupBy(event.length_bucket(bucket_width))
        .count()
        .orderBy("length_bucket")
    )


def metrics_by_grain(events: DataFrame) -> DataFrame:
    """Compute the `window_metrics` aggregates per UTC minute, hour and day in a single scan.

    Coarser grains roll up per-minute sums and counts, which avoids averaging averages.
    """
    minute = clock.period_number(event.second(), clock.MINUTE).alias("minute")
    minute_aggregates = (
        filter_timestamped_events(events)
        .groupBy(minute)
        .agg(
            count("*").alias("requests"),
            count("length").alias("lengths"),
            F.sum("length").alias("length_sum"),
            F.max("length").alias("longest"),
            F.min("length").alias("shortest"),
            count("processing_time").alias("timings"),
            stable_sum(col("processing_time")).alias("seconds"),
        )
    )
    windows = [
        struct(
            lit(grain).alias("grain"),
            clock.period_start(col("minute") * clock.MINUTE, duration).alias(
                "window_start"
            ),
        )
        for grain, duration in GRAINS.items()
    ]
    mean_seconds = try_divide(stable_sum(col("seconds")), F.sum("timings"))
    return (
        minute_aggregates.select("*", inline(array(*windows)))
        .groupBy("grain", "window_start")
        .agg(
            F.sum("requests").alias("requests"),
            try_divide(F.sum("length_sum"), F.sum("lengths")).alias("avg_text_length"),
            F.max("longest").alias("max_text_length"),
            F.min("shortest").alias("min_text_length"),
            mean_seconds.alias("avg_processing_time_sec"),
        )
    )


def length_profile(events: DataFrame) -> DataFrame:
    """Compute the text length histogram and cumulative share of requests per language."""
    valid_events = events.filter(col("length") >= 0)
    buckets = (
        deduplicate_events(valid_events, event.language(), event.length_bucket())
        .groupBy("language", "length_bucket")
        .agg(count("*").alias("requests"))
    )
    window = Window.partitionBy("language")
    request_sum = F.sum("requests")
    share = request_sum.over(window.orderBy("length_bucket")) / request_sum.over(window)
    return buckets.withColumn("cumulative_share", share)


def _aggregate_by_window(
    events: DataFrame, keys: list[Column], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` and flatten the time window into start and end columns.

    The time window must be the first key.
    """
    aggregated = events.groupBy(*keys).agg(*agg_exprs)
    return aggregated.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *aggregated.columns[1:],
    )
