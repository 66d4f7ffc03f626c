"""Incident detection from runs of consecutive failed calls on a host.

A *classified call* has a ``served`` flag and represents ``weight`` calls. This lets an open run be
carried into the next batch as just its first few calls, regardless of its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from speechlog import schemas
from speechlog.functions import clock
from speechlog.plans.ordered import running_sum, top_per_group

FAILURES_PER_INCIDENT = 3

CLASSIFIED_CALL = schemas.record(
    hostname=schemas.STRING,
    call_id=schemas.LONG,
    received_at=schemas.INSTANT,
    served=schemas.BOOLEAN,
    weight=schemas.LONG,
)
INCIDENT = schemas.record(
    hostname=schemas.STRING,
    first_call_id=schemas.LONG,
    started_at=schemas.INSTANT,
    confirmed_at=schemas.INSTANT,
    recovered_at=schemas.INSTANT,
    failures=schemas.LONG,
)

_ORDER = ("received_at", "call_id")


def find_failure_runs(
    calls: DataFrame, threshold: int = FAILURES_PER_INCIDENT
) -> DataFrame:
    """Find each host's runs of consecutive failures.

    Each run has a ``failures`` count, ``recovered_at``, and its first ``threshold`` calls as
    ``firsts``. Failures are in the same run if the same number of successful calls precede them.
    That running count is partitioned by minute, so no single task sorts all of a busy host's calls.
    """
    served = col("served")
    keys = ["hostname", "run"]
    minute = clock.period_number(unix_seconds("received_at"), clock.MINUTE)
    calls_with_run_id = running_sum(
        calls, "run", served.cast("int"), keys=["hostname"], block=minute, order=_ORDER
    ).withColumn("run", col("run") - served.cast("int"))
    totals = calls_with_run_id.groupBy(*keys).agg(
        F.sum(when(~served, col("weight"))).alias("failures"),
        F.min(when(served, col("received_at"))).alias("recovered_at"),
    )
    return (
        top_per_group(calls_with_run_id.filter(~served), keys, _ORDER, threshold)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*_ORDER))).alias("firsts"))
        .join(totals, keys)
        .drop("run")
    )


def detect_incidents(
    runs: DataFrame, threshold: int = FAILURES_PER_INCIDENT
) -> DataFrame:
    """Return an incident for each run with at least ``threshold`` failures."""
    return runs.filter(col("failures") >= threshold).select(
        "hostname",
        get("firsts", 0)["call_id"].alias("first_call_id"),
        get("firsts", 0)["received_at"].alias("started_at"),
        get("firsts", threshold - 1)["received_at"].alias("confirmed_at"),
        "recovered_at",
        "failures",
    )


def open_runs_to_calls(runs: DataFrame) -> DataFrame:
    """Convert each open run to classified calls, weighting the last by the remaining failures."""
    is_last = col("place") == size("firsts") - 1
    return (
        runs.filter(isnull("recovered_at"))
        .select("*", posexplode("firsts").alias("place", "call"))
        .select(
            "hostname",
            "call.call_id",
            "call.received_at",
            lit(False).alias("served"),
            when(is_last, col("failures") - col("place")).otherwise(1).alias("weight"),
        )
    )
