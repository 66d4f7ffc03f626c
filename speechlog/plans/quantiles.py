"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects a group's values in one task. This module builds a histogram and
splits it into blocks. Block sizes identify the blocks containing the target ranks, and only those
blocks are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, exists, when

from speechlog.plans.ordered import assign_range_blocks


def value_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the row count (``copies``) and ``extra_aggs`` per group and value, in range blocks."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"), *extra_aggs)
    return assign_range_blocks(counts, [*keys, value_col])


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's size ``n`` and named nearest-rank percentiles from a `value_histogram`.

    Keys and values must not be null.
    """
    ranks = {
        name: ceil(col("n") * percent / 100) for name, percent in percentiles.items()
    }
    group_window = Window.partitionBy(*keys)
    blocks = (
        histogram.groupBy(*keys, "block")
        .agg(F.sum("copies").alias("size"))
        .withColumn("n", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("block")) - col("size")
        )
    )
    target_blocks = blocks.filter(
        exists(
            array(*ranks.values()),
            lambda rank: (rank - col("below")).between(1, col("size")),
        )
    )

    block_window = Window.partitionBy(*keys, "block").orderBy(value_col)
    percentile_aggs = [
        F.min(when(col("reached") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        histogram.join(target_blocks, [*keys, "block"])
        .withColumn("reached", col("below") + F.sum("copies").over(block_window))
        .groupBy(*keys, "n")
        .agg(*percentile_aggs)
    )
