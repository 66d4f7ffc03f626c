"""Synthesis latency and engine failure rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    percentile_approx,
    try_divide,
    unix_seconds,
    when,
)

from speechlog.functions import audio, clock, event
from speechlog.functions.numeric import stable_sum
from speechlog.operators.events import filter_timestamped_events, deduplicate_events
from speechlog.plans.broadcasting import lookup_join
from speechlog.plans.quantiles import exact_percentiles, value_histogram
from speechlog.sources.workspace import materialize

PERCENTILES = {"p50": 50, "p95": 95, "p99": 99}
ENGINE_OUTCOMES = ("no_reply", "errors", "no_audio", "served")


def select_timed_requests(events: DataFrame) -> DataFrame:
    """Select provider, language, length and duration of unique events with a positive duration."""
    timed_events = events.filter(col("processing_time") > 0)
    return deduplicate_events(
        timed_events, event.provider(), event.language(), "length", "processing_time"
    )


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles and characters per second by provider and language."""
    group_keys = ["provider", "language"]
    has_length = col("length") > 0
    histogram = value_histogram(
        select_timed_requests(events),
        group_keys,
        "processing_time",
        count_if(has_length).alias("measured"),
        F.sum(when(has_length, col("length"))).alias("characters"),
    )
    total_seconds = stable_sum(col("processing_time") * col("measured"))
    totals = histogram.groupBy(*group_keys).agg(
        F.max("processing_time").alias("max_seconds"),
        try_divide(F.sum("characters"), total_seconds).alias("chars_per_second"),
    )
    percentiles = exact_percentiles(
        histogram, group_keys, "processing_time", PERCENTILES
    )
    return percentiles.withColumnRenamed("n", "requests").join(totals, group_keys)


def approx_latency_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles per day and provider in bounded memory.

    The relative rank error is at most 1/``accuracy``.
    """
    fractions = [percent / 100 for percent in PERCENTILES.values()]
    return (
        filter_timestamped_events(events)
        .filter(col("processing_time") > 0)
        .groupBy(event.day(), event.provider())
        .agg(
            count("*").alias("requests"),
            percentile_approx("processing_time", fractions, accuracy).alias("found"),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("found")
    )


def find_slow_requests(
    events: DataFrame, factor: float = 4.0, min_group_size: int = 10
) -> DataFrame:
    """Find requests that took more than ``factor`` times their group's median latency.

    Requests are grouped by provider, language and length bucket. The table of medians is small and
    normally broadcast, so only the slow requests are shuffled after the join.
    """
    group_keys = ["provider", "language", "length_bucket"]
    latency = col("processing_time")
    median = col("typical_seconds")
    requests = events.filter((latency > 0) & (col("length") > 0)).select(
        "request_id", event.provider(), event.language(), event.length_bucket(), latency
    )
    histogram = value_histogram(requests.distinct(), group_keys, "processing_time")
    medians = materialize(
        exact_percentiles(
            histogram, group_keys, "processing_time", {"typical_seconds": 50}
        )
        .withColumnRenamed("n", "peers")
        .filter(col("peers") >= min_group_size)
    )
    return (
        lookup_join(requests, medians, group_keys, "request_id")
        .filter(latency > factor * median)
        .select(
            "request_id", latency, "peers", median, (latency / median).alias("slowdown")
        )
        .distinct()
    )


def engine_failure_rates(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute engine outcome counts and the failure rate per day and host.

    Uses calls and replies because events only record successes.
    """
    outcome = (
        when(isnotnull("error"), "errors")
        .when(audio.is_synthesis_successful(col("error"), col("audio")), "served")
        .otherwise("no_audio")
    )
    day = clock.utc_date(unix_seconds("received_at")).alias("day")
    counts = (
        calls.select("call_id", day, event.host())
        .dropDuplicates(["call_id"])
        .join(replies.select("call_id", outcome.alias("outcome")), "call_id", "left")
        .fillna({"outcome": "no_reply"})
        .groupBy("day", "host")
        .agg(
            count("*").alias("calls"),
            *[count_if(col("outcome") == name).alias(name) for name in ENGINE_OUTCOMES],
        )
    )
    failures = col("errors") + col("no_audio")
    answered = col("calls") - col("no_reply")
    return counts.withColumn("failure_rate", try_divide(failures, answered))
