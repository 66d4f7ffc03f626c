"""Daily usage aggregates that can be merged across incremental loads or adjacent days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from speechlog import schemas
from speechlog.functions import clock, event
from speechlog.functions.numeric import non_negative, stable_sum
from speechlog.operators.events import filter_timestamped_events, deduplicate_events

USAGE_KEYS = ("day", "language")
DAILY_USAGE = schemas.record(
    day=schemas.DATE,
    language=schemas.STRING,
    requests=schemas.LONG,
    characters=schemas.LONG,
    processing_seconds=schemas.DOUBLE,
    last_arrival_date=schemas.DATE,
)

# 2^14 registers: at most 16 KB per sketch, for a standard error below 1%.
_SKETCH_PRECISION = 14
_SKETCH_COLUMNS = {"texts": "text", "clients": "client_ip"}


def arrival_date() -> Column:
    """Return the UTC date on which an event was ingested."""
    return clock.utc_date(unix_seconds("arrived_at")).alias("arrival_date")


def usage_by_arrival(events: DataFrame) -> DataFrame:
    """Aggregate usage by day, language and UTC arrival date."""
    requests = deduplicate_events(
        filter_timestamped_events(events),
        event.day(),
        event.language(),
        "length",
        "processing_time",
        "arrived_at",
    )
    return requests.groupBy(*USAGE_KEYS, arrival_date().alias("last_arrival_date")).agg(
        count("*").alias("requests"),
        F.sum(non_negative(col("length"))).alias("characters"),
        stable_sum(non_negative(col("processing_time"))).alias("processing_seconds"),
    )


def total_usage(partial_usage: DataFrame) -> DataFrame:
    """Merge partial usage aggregates by day and language."""
    return partial_usage.groupBy(*USAGE_KEYS).agg(
        F.sum("requests").alias("requests"),
        F.sum("characters").alias("characters"),
        stable_sum(col("processing_seconds")).alias("processing_seconds"),
        F.max("last_arrival_date").alias("last_arrival_date"),
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of distinct ``texts`` and ``clients``."""

    def build_sketch(field: str) -> Column:
        # Hash values first so empty strings are counted; the sketch would otherwise ignore them.
        return hll_sketch_agg(
            when(isnotnull(field), xxhash64(field)), _SKETCH_PRECISION
        )

    sketches = [
        build_sketch(field).alias(name) for name, field in _SKETCH_COLUMNS.items()
    ]
    return filter_timestamped_events(events).groupBy(event.day()).agg(*sketches)


def distinct_estimates(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct texts and clients per day and trailing ``days`` from `daily_sketches`."""
    is_same_day = col("ahead") == 0
    return (
        sketches.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "ahead").alias("day"))
        .agg(
            *[
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in _SKETCH_COLUMNS
            ],
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{days}d")
                for name in _SKETCH_COLUMNS
            ],
        )
        .dropna(subset=list(_SKETCH_COLUMNS))
    )
