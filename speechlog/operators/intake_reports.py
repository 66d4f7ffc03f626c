"""Reports on rejected calls and silently adjusted settings. The event store records neither."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from speechlog.functions import clock
from speechlog.functions.event import UNKNOWN
from speechlog.functions.settings import SETTINGS, or_default
from speechlog.operators.requests import (
    ACCEPTED,
    TEXT_REQUIRED,
    normalize_requests,
    parse_requests,
)


def call_rejections(calls: DataFrame) -> DataFrame:
    """Return the count and share of calls rejected before synthesis, per user agent and ``reason``.

    The reason is ``text_required``, or ``bad_<field>`` for the field that made the body invalid.
    """
    reason = coalesce(
        concat(lit("bad_"), "bad_field"),
        when(col("text") == "", TEXT_REQUIRED).otherwise(ACCEPTED),
    )
    user_agent = or_default(col("user_agent"), UNKNOWN).alias("user_agent")
    return (
        parse_requests(calls)
        .select("call_id", "received_at", user_agent, reason.alias("reason"))
        .distinct()
        .groupBy("user_agent", "reason")
        .agg(count("*").alias("calls"), F.max("received_at").alias("last_seen"))
        .withColumn(
            "share",
            col("calls") / F.sum("calls").over(Window.partitionBy("user_agent")),
        )
        .filter(col("reason") != ACCEPTED)
    )


def setting_adjustments(requests: DataFrame) -> DataFrame:
    """Count how often each setting was ``kept``, ``defaulted`` or ``overridden`` per UTC day.

    A setting is overridden when the client sent a value that was then clamped or replaced.
    """

    def count_adjustments(setting: str) -> Column:
        original = col("sent")[setting]
        normalized = col(setting)
        return struct(
            lit(setting).alias("setting"),
            count_if(original == normalized).alias("kept"),
            count_if(original.isNull()).alias("defaulted"),
            count_if(original != normalized).alias("overridden"),
        )

    return (
        normalize_requests(requests.withColumn("sent", struct(*SETTINGS)))
        .groupBy(clock.utc_date(unix_seconds("submitted_at")).alias("day"))
        .agg(array(*map(count_adjustments, SETTINGS)).alias("tallies"))
        .select("day", inline("tallies"))
    )
