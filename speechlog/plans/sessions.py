"""Gap-based sessionisation per key, without sorting individual rows.

Time is bucketed into slots as wide as the maximum inactivity gap. Rows in the same slot always
belong to the same session, so they can be aggregated before the shuffle. Only the slots are
sorted, and their count is bounded by the time range regardless of how many rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from speechlog.functions.numeric import floor_div, non_null_join_key


def time_slot(time: str, longest_pause: int) -> Column:
    """Return the ``slot`` number for a non-null integer time column."""
    return non_null_join_key(floor_div(col(time), longest_pause)).alias("slot")


def session_slots(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    longest_pause: int,
    partials: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key and non-empty ``slot``, with the ``partials`` aggregates.

    ``first_time`` and ``last_time`` are the slot's earliest and latest times, and ``session`` is
    the session start time. A gap strictly greater than ``longest_pause`` starts a new session.
    """
    slots = df.groupBy(*keys, time_slot(time, longest_pause)).agg(
        F.min(time).alias("first_time"), F.max(time).alias("last_time"), *partials
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    gap = col("first_time") - lag("last_time").over(window)
    session_start = when(gap.isNull() | (gap > longest_pause), col("first_time"))
    marked_df = slots.withColumn("session", session_start)
    return marked_df.withColumn("session", F.max("session").over(window))
