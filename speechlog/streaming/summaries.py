"""Compact persisted summaries, updated incrementally per micro-batch without rescanning history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from speechlog import schemas
from speechlog.functions.settings import or_default
from speechlog.jobs.snapshots import SnapshotStore
from speechlog.operators import snapshot
from speechlog.operators.events import prune_to_recent_range, recent_events
from speechlog.operators.words import word_frequency
from speechlog.plans.ordered import top_ranked
from speechlog.sources.datasets import empty_dataframe
from speechlog.sources.tables import SnapshotTable
from speechlog.sources.workspace import cached
from speechlog.streaming.runner import (
    QuerySpec,
    RunOptions,
    StreamJob,
    idempotent_batch_writer,
)

_WORD_COUNTER_SCHEMA = schemas.record(
    word=schemas.STRING, estimate=schemas.LONG, total_words=schemas.LONG
)


def start_live_snapshot(
    events: DataFrame, output: str, options: RunOptions = RunOptions()
) -> StreamJob:
    """Start a job that updates and publishes the dashboard snapshot every two seconds.

    A single query maintains both the aggregates and the most recent events, so each published
    document is a consistent point-in-time view of the stream. ``events`` must have all 26 fields.
    """
    spark = events.sparkSession
    store = SnapshotStore(spark, output, schemas.EVENT)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            candidates = prune_to_recent_range(batch).unionByName(
                store.recent.read().drop("rank")
            )
            aggregates = snapshot.aggregate_events(batch, earlier=store.tallies.read())
            store.replace(aggregates, recent_events(candidates.distinct()), batch_id)

    def read_result() -> DataFrame:
        if not store.document.commits:
            return snapshot.snapshot_rows(
                snapshot.aggregate_events(empty_dataframe(spark, schemas.EVENT))
            )
        return store.rows("request_id")

    writer = idempotent_batch_writer(
        events.select(*schemas.EVENT.names), merge_batch, store.document.commits
    )
    return StreamJob(
        spark,
        output,
        [QuerySpec("snapshot", writer, "2 seconds")],
        options,
        read_result,
    )


def start_heavy_words(
    events: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    one_in: int = 1_000,
) -> StreamJob:
    """Track heavy hitters (words with relative frequency above ``1 / one_in``) in fixed-size state.

    The state is a Misra-Gries summary of ``4 * one_in`` counters (Agarwal et al., "Mergeable
    summaries", PODS 2012), which underestimates by less than a quarter of that threshold. The
    result contains every word above the threshold and none below half of it.
    """
    spark = events.sparkSession
    summary = SnapshotTable(spark, f"{output}/counters", _WORD_COUNTER_SCHEMA)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(word_frequency(batch)) as batch_counts:
            summary.replace(
                _merge_counters(summary.read(), batch_counts, 4 * one_in), batch_id
            )

    def read_result() -> DataFrame:
        return summary.read().filter(
            col("estimate") * (2 * one_in) >= col("total_words")
        )

    writer = idempotent_batch_writer(
        events.select("text"), merge_batch, summary.commits
    )
    return StreamJob(
        spark, output, [QuerySpec("heavy_words", writer)], options, read_result
    )


def _merge_counters(
    counters: DataFrame, batch_counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact counts into a summary, then decrement all counters by the largest evicted one."""
    totals = batch_counts.select("frequency").union(counters.agg(F.max("total_words")))
    combined = (
        counters.select("word", "estimate")
        .union(batch_counts)
        .groupBy("word")
        .agg(F.sum("estimate").alias("estimate"))
    )
    top_counters = top_ranked(combined, [desc("estimate"), "word"], capacity + 1)
    decrement = F.max(when(col("rank") > capacity, col("estimate"))).over(
        Window.partitionBy()
    )
    return (
        top_counters.withColumn("estimate", col("estimate") - or_default(decrement, 0))
        .filter(col("rank") <= capacity)
        .select(
            "word",
            "estimate",
            totals.agg(F.sum("frequency")).scalar().alias("total_words"),
        )
    )
