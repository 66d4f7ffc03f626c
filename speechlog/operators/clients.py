"""Client behaviour analytics: sessions, retries, potential cache savings and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from speechlog.functions import clock, event
from speechlog.functions.audio import is_synthesis_successful
from speechlog.functions.numeric import non_negative, stable_sum
from speechlog.functions.text import fingerprint
from speechlog.operators.events import filter_timestamped_events, deduplicate_events
from speechlog.plans.sessions import session_slots, time_slot
from speechlog.sources.workspace import materialize

SESSION_GAP_SECONDS = 1_800
RETRY_GAP_SECONDS = 120


def client_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate each client's requests into sessions, split at gaps longer than ``gap_seconds``."""
    requests = deduplicate_events(
        filter_timestamped_events(events).filter(isnotnull("client_ip")),
        "client_ip",
        event.second(),
        fingerprint(col("text")).alias("text"),
        non_negative(col("length")).alias("characters"),
    )
    sessions = session_slots(requests, ["client_ip"], "second", gap_seconds)
    return (
        requests.withColumn("slot", time_slot("second", gap_seconds))
        .join(sessions, ["client_ip", "slot"])
        .groupBy("client_ip", timestamp_seconds("session").alias("session_start"))
        .agg(
            timestamp_seconds(F.max("second")).alias("session_end"),
            count("*").alias("requests"),
            count_distinct("text").alias("distinct_texts"),
            F.sum("characters").alias("characters"),
        )
    )


def retry_chains(
    calls: DataFrame, responses: DataFrame, gap_seconds: int = RETRY_GAP_SECONDS
) -> DataFrame:
    """Find call sequences where a client resent the same body, and whether the last succeeded."""
    outcomes = responses.select(
        "call_id", is_synthesis_successful(col("error"), col("audio")).alias("served")
    )
    attempts = (
        calls.filter(isnotnull("client_ip") & isnotnull("body"))
        .select(
            "call_id",
            "client_ip",
            fingerprint(col("body")).alias("body"),
            unix_micros("received_at").alias("micros"),
        )
        .dropDuplicates(["call_id"])
        .join(outcomes, "call_id", "left")
        .fillna({"served": False})
    )
    attempt = struct("micros", "call_id", "served")
    slots = session_slots(
        attempts,
        keys=["client_ip", "body"],
        time="micros",
        longest_pause=gap_seconds * clock.MICROS_PER_SECOND,
        partials=[
            F.min(attempt).alias("first"),
            F.max(attempt).alias("last"),
            count("*").alias("attempts"),
            count_if("served").alias("served"),
        ],
    )
    chains = slots.groupBy("client_ip", "body", "session").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("attempts").alias("attempts"),
        F.sum("served").alias("served"),
    )
    return chains.filter(col("attempts") > 1).select(
        col("first.call_id").alias("first_call_id"),
        col("last.call_id").alias("last_call_id"),
        "client_ip",
        timestamp_micros("session").alias("started_at"),
        "attempts",
        "served",
        col("last.served").alias("last_served"),
    )


def cache_savings(events: DataFrame) -> DataFrame:
    """Estimate daily cache hits and processing time saved, assuming a sliding 24-hour TTL.

    Within a UTC day, every request for a cache key after the first is a hit. Only the first has
    to be compared with the previous day, so even a hot key's events do not need to be sorted.
    """
    cache_key = fingerprint(
        col("text"), event.provider(), event.language(), event.emotion()
    )
    requests = deduplicate_events(
        filter_timestamped_events(events).filter(isnotnull("text")),
        cache_key.alias("audio"),
        event.second(),
        non_negative(col("processing_time")).alias("seconds"),
    )
    daily_stats = requests.groupBy(
        "audio", clock.utc_date(col("second")).alias("day")
    ).agg(
        count("*").alias("requests"),
        stable_sum(col("seconds")).alias("seconds"),
        F.min(struct("second", "request_id", "seconds")).alias("first"),
        F.max("second").alias("last_second"),
    )
    prev_access = lag("last_second").over(Window.partitionBy("audio").orderBy("day"))
    is_cache_miss = prev_access.isNull() | (
        col("first.second") - prev_access > clock.DAY
    )
    cache_miss_seconds = when(col("missed"), col("first.seconds")).otherwise(0.0)
    return (
        daily_stats.withColumn("missed", is_cache_miss)
        .groupBy("day")
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("requests") - count_if("missed")).alias("repeats"),
            stable_sum(col("seconds") - cache_miss_seconds).alias("seconds_saved"),
        )
    )


def client_cohorts(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of clients first seen on the same UTC day.

    Each client is pre-aggregated to its set of active days before the shuffle, so even a very
    active client's data is bounded by the number of days.
    """
    call_activity = calls.select(
        "client_ip", clock.utc_date(unix_seconds("received_at"))
    )
    activity = events.select("client_ip", event.day()).union(call_activity).dropna()
    active_counts = materialize(
        activity.groupBy("client_ip")
        .agg(collect_set("day").alias("days"))
        .select(array_min("days").alias("cohort_day"), explode("days").alias("day"))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_since"))
        .agg(count("*").alias("active_clients"))
    )
    last_day = active_counts.agg(F.max(date_add("cohort_day", "days_since"))).scalar()
    cohorts = active_counts.filter(col("days_since") == 0).select(
        "cohort_day",
        col("active_clients").alias("cohort_clients"),
        sequence(lit(0), datediff(last_day, "cohort_day")).alias("days_since"),
    )
    return (
        cohorts.withColumn("days_since", explode("days_since"))
        .join(active_counts, ["cohort_day", "days_since"], "left")
        .fillna(0, "active_clients")
        .withColumn("retention", col("active_clients") / col("cohort_clients"))
    )
