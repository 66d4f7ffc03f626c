"""Rankings and running aggregates that avoid sorting an entire group in one task.

A plain window sends all rows for a key to one task. These running aggregates split each key's rows
into *blocks*, aggregate the blocks in parallel, and pass only one summary row per block through
the per-key window. The block can be any non-null expression that is non-decreasing in sort order,
such as a unique line number divided by a constant or the column added by `assign_range_blocks`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from speechlog.functions.numeric import non_null_join_key
from speechlog.sources.workspace import materialize

Order = Sequence[Column | str]

_BLOCK = "_block"
_CARRY = "_carry"


def top_ranked(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank``, limiting before the window."""
    top_df = rows.orderBy(*order).limit(limit)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so even a very large
    group contributes only ``limit`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1).drop("rank")


def assign_range_blocks(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized blocks and add the ``block`` ID.

    Boundaries follow the data distribution, so bursts are spread evenly too. Because boundaries
    are sampled, the result is materialised so that every later read sees the same blocks.
    """
    partitioned_df = rows.repartitionByRange(*order)
    return materialize(partitioned_df.withColumn("block", spark_partition_id()))


def running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Order
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row."""
    window = _block_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(value).over(window) + coalesce(_CARRY, lit(0))
    return (
        _with_carry(rows, F.sum, value, keys, block)
        .withColumn(name, total)
        .drop(_BLOCK, _CARRY)
    )


def earlier_max(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: str
) -> DataFrame:
    """Add the maximum ``value`` per key over rows with a strictly lower integer ``order``."""
    window = _block_window(keys, [order]).rangeBetween(Window.unboundedPreceding, -1)
    prior_max = greatest(F.max(value).over(window), col(_CARRY))
    return (
        _with_carry(rows, F.max, value, keys, block)
        .withColumn(name, prior_max)
        .drop(_BLOCK, _CARRY)
    )


def _block_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(*keys, _BLOCK).orderBy(*order)


def _with_carry(
    rows: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add each row's block ID and the aggregate of all preceding blocks for its key."""
    blocked_df = rows.withColumn(_BLOCK, non_null_join_key(block))
    window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        blocked_df.groupBy(*keys, _BLOCK)
        .agg(agg_func(value).alias(_CARRY))
        .withColumn(_CARRY, agg_func(col(_CARRY)).over(window))
    )
    return blocked_df.join(carry_df, [*keys, _BLOCK])
