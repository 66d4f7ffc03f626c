"""Jobs that build rollup tables from the event table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array, unix_date

from speechlog import schemas
from speechlog.functions import event
from speechlog.functions.clock import DAY
from speechlog.operators import usage
from speechlog.operators.metrics import metrics_by_grain
from speechlog.sources.datasets import read_table
from speechlog.sources.tables import AppendTable, KeyedTable, publish
from speechlog.sources.workspace import IntermediateTables

# The unit of incremental loading: the rows of one file version that share an arrival date.
_DELIVERY_SCHEMA = schemas.record(
    file=schemas.STRING, written=schemas.INSTANT, arrival_date=schemas.DATE
)


def backfill_metrics(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Recompute and overwrite request metrics per minute, hour and day from the full history."""
    return publish(metrics_by_grain(read_table(spark, events, schemas.EVENT)), output)


def update_daily_usage(
    spark: SparkSession, events: str, output: str, max_loads: int = 4
) -> DataFrame:
    """Incrementally update the daily usage table from unprocessed event files.

    New rows are applied in arrival date order, in at most ``max_loads`` batches, regardless of the
    timestamps in earlier files. Each batch recomputes only the days and languages it affects, so
    late-arriving events correct earlier days, and replays and duplicate events have no effect.
    Each batch is then checkpointed in ``applied``, from which the next run resumes.
    """
    events_df = read_table(spark, events, schemas.STORED_EVENT)
    keys = list(usage.USAGE_KEYS)
    table = KeyedTable(spark, output, usage.DAILY_USAGE, keys)
    applied = AppendTable(spark, f"{output}/applied", _DELIVERY_SCHEMA)
    deliveries = events_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("written"),
        usage.arrival_date(),
        event.day(),
        event.language(),
    ).distinct()
    with IntermediateTables() as tables:
        backlog = tables.write(
            deliveries.join(applied.read(), _DELIVERY_SCHEMA.names, "left_anti")
        )
        day_start = unix_date("day").cast("long") * DAY
        dates, start, end = backlog.agg(
            sort_array(collect_set("arrival_date")),
            F.min(day_start),
            F.max(day_start) + DAY,
        ).first()
        affected_events = events_df.filter(col("timestamp").between(start, end))
        partial_aggs = tables.write(usage.usage_by_arrival(affected_events))

        batch_size = max(1, math.ceil(len(dates) / max_loads))
        for batch_dates in (
            dates[i : i + batch_size] for i in range(0, len(dates), batch_size)
        ):
            batch = backlog.filter(
                col("arrival_date").between(batch_dates[0], batch_dates[-1])
            )
            watermark = greatest("last_arrival_date", lit(batch_dates[-1])).alias(
                "reached"
            )
            affected_rows = (
                batch.select(*keys).distinct().join(table.read(), keys, "left")
            )
            batch_aggs = partial_aggs.join(affected_rows.select(*keys, watermark), keys)
            eligible_aggs = batch_aggs.filter(
                col("last_arrival_date") <= col("reached")
            )
            table.upsert(usage.total_usage(eligible_aggs), table.commits.next_number())
            applied.append(batch.select(*_DELIVERY_SCHEMA.names).distinct())
    return table.read()


def estimate_distincts(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write daily cardinality ``sketches`` of texts and clients, and daily/weekly ``estimates``."""
    daily_sketches = usage.daily_sketches(read_table(spark, events, schemas.EVENT))
    stored_sketches = publish(daily_sketches, f"{output}/sketches")
    return publish(usage.distinct_estimates(stored_sketches), f"{output}/estimates")
