"""Traffic metrics over time: surges and outages, call concurrency, and event lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from speechlog.functions import clock, event
from speechlog.functions.numeric import clamp, floor_div
from speechlog.functions.settings import or_default
from speechlog.operators.events import filter_timestamped_events, deduplicate_events
from speechlog.plans.ordered import assign_range_blocks, earlier_max
from speechlog.sources.workspace import materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
LATENESS_ALLOWANCES = (0, 10, 60, 600, 3_600, 86_400)

# Service deployment settings: workers per replica, and the minimum and maximum replica counts.
WORKERS_PER_REPLICA = 4
REPLICA_RANGE = (3, 100)

# The sweep line uses two ticks per microsecond: one for call starts, then one for call ends.
_TICKS_PER_TENTH = 2 * clock.MICROS_PER_SECOND // 10


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count distinct events per epoch ``hour`` and materialise the result, omitting empty hours."""
    hour = clock.period_number(event.second(), clock.HOUR).alias("hour")
    by_hour = deduplicate_events(filter_timestamped_events(events), hour).groupBy(
        "hour"
    )
    return materialize(by_hour.agg(count("*").alias("requests")))


def fill_missing_hours(
    counts: DataFrame, first_hour: Column, last_hour: Column
) -> DataFrame:
    """Zero-fill gaps in `hourly_counts` between two bounds, given as aggregates of ``hour``."""
    day_start = explode(sequence("first", "last", lit(HOURS_PER_DAY)))
    day_end = least(col("day_start") + (HOURS_PER_DAY - 1), "last")
    hours = (
        counts.agg(first_hour.alias("first"), last_hour.alias("last"))
        .withColumn("day_start", day_start)
        .select(explode(sequence("day_start", day_end)).alias("hour"))
    )
    return hours.join(counts, "hour", "left").fillna({"requests": 0})


def hour_start() -> Column:
    """Convert the epoch ``hour`` to its start timestamp."""
    return timestamp_seconds(col("hour") * clock.HOUR).alias("hour_start")


def traffic_anomalies(
    events: DataFrame, factor: int = 3, margin: int = 10
) -> DataFrame:
    """Compare zero-filled hourly counts with the median for the same hour over the past week.

    An hour is flagged as a ``surge`` or ``drop`` if it differs from that baseline by ``factor``
    times plus ``margin`` requests. The margin prevents false positives in low-traffic hours.
    """
    timeline = fill_missing_hours(hourly_counts(events), F.min("hour"), F.max("hour"))
    hour_of_day_window = Window.partitionBy(pmod("hour", lit(HOURS_PER_DAY))).orderBy(
        "hour"
    )
    past_week = sort_array(
        collect_list("requests").over(
            hour_of_day_window.rowsBetween(-DAYS_PER_WEEK, -1)
        )
    )
    median = when(size(past_week) == DAYS_PER_WEEK, get(past_week, DAYS_PER_WEEK // 2))
    requests = col("requests")
    baseline = col("baseline")
    flag = (
        when(baseline.isNull(), "unknown")
        .when(requests >= factor * baseline + margin, "surge")
        .when(baseline >= factor * requests + margin, "drop")
        .otherwise("normal")
    )
    baseline_df = timeline.select(hour_start(), requests, median.alias("baseline"))
    return baseline_df.withColumn("flag", flag)


def peak_concurrency(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute the call count, peak concurrency and required replicas per hour with active calls.

    Concurrency is a running sum of starts and ends. Each time segment can be summarised by its net
    change and peak, and adjacent segments can be merged, so ticks are rolled up into tenths of a
    second and then into hours. No group exceeds 200,000 rows, regardless of burst size, and the
    global sort sees only one row per hour.
    """
    deciseconds = _merge_segments(_concurrency_deltas(calls, replies), _TICKS_PER_TENTH)
    hours = _merge_segments(deciseconds, 10 * clock.HOUR)

    window = Window.orderBy("step")
    active_at_end = F.sum("net").over(window)
    fill_until = when(active_at_end > 0, lead("step").over(window) - 1).otherwise(
        col("step")
    )
    filled_df = hours.withColumns(
        {"at_end": active_at_end, "until": fill_until}
    ).withColumn("hour", explode(sequence("step", "until")))

    def add_carryover(delta_col: str) -> Column:
        """Add carried-over calls to ``delta_col``. Gap-filled hours have only the carryover."""
        has_changes = col("hour") == col("step")
        return col("at_end") + when(has_changes, col(delta_col) - col("net")).otherwise(
            0
        )

    replicas = clamp(ceil(add_carryover("peak") / WORKERS_PER_REPLICA), REPLICA_RANGE)
    return filled_df.select(
        hour_start(),
        add_carryover("starts").alias("calls"),
        add_carryover("peak").alias("peak_in_flight"),
        replicas.cast("int").alias("replicas_needed"),
    )


def arrival_lateness(
    events: DataFrame, allowances: Sequence[int] = LATENESS_ALLOWANCES
) -> DataFrame:
    """Count the events a stream would drop for each allowed lateness, given in seconds.

    As with a watermark, an event's lateness is measured against the maximum event time among
    the events that arrived before it.
    """
    arrival = unix_micros("arrived_at").alias("arrival")
    arrivals = (
        deduplicate_events(filter_timestamped_events(events), arrival, event.second())
        .groupBy("arrival", "second")
        .agg(count("*").alias("events"))
    )
    watermark_df = assign_range_blocks(arrivals, ["arrival"]).transform(
        earlier_max,
        "newest",
        col("second"),
        keys=[],
        block=col("block"),
        order="arrival",
    )

    def compute_late_stats(allowance: int) -> Column:
        is_late = col("newest") - col("second") > allowance
        late_count = or_default(F.sum(when(is_late, col("events"))), 0)
        return struct(
            lit(allowance).alias("allowance_seconds"),
            late_count.alias("late_events"),
            try_divide(late_count, F.sum("events")).alias("late_share"),
        )

    return watermark_df.agg(
        array(*map(compute_late_stats, allowances)).alias("rows")
    ).select(inline("rows"))


def _concurrency_deltas(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Return a single-tick segment for each tick at which calls start or end.

    A call ends on the tick after its last active microsecond. Its end time is therefore exclusive:
    it does not overlap a call or an hour that starts exactly when it finishes.
    """
    intervals = (
        calls.select("call_id", "received_at")
        .dropDuplicates(["call_id"])
        .join(replies.select("call_id", "finished_at"), "call_id")
        .filter(col("finished_at") > col("received_at"))
    )
    deltas = array(
        struct((2 * unix_micros("received_at")).alias("step"), lit(1).alias("change")),
        struct(
            (2 * unix_micros("finished_at") - 1).alias("step"), lit(-1).alias("change")
        ),
    )
    starts = count_if(col("change") > 0)
    return (
        intervals.select(inline(deltas))
        .groupBy("step")
        .agg(F.sum("change").alias("net"), starts.alias("starts"), starts.alias("peak"))
    )


def _merge_segments(segments: DataFrame, bucket_size: int) -> DataFrame:
    """Merge segments into ``bucket_size``-step buckets, with ``peak`` relative to bucket start."""
    bucketed_df = segments.withColumn("coarse", floor_div(col("step"), bucket_size))
    prior_net = F.sum("net").over(Window.partitionBy("coarse").orderBy("step")) - col(
        "net"
    )
    return (
        bucketed_df.withColumn("peak", prior_net + col("peak"))
        .groupBy(col("coarse").alias("step"))
        .agg(
            *[F.sum(name).alias(name) for name in ("net", "starts")],
            F.max("peak").alias("peak"),
        )
    )
