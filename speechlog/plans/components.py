"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the member of its neighbourhood with the lowest hash as its
leader, and edges are rewritten to connect the leaders. The graph shrinks by a constant factor in
expectation, so even a long chain needs only O(log n) iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from speechlog.sources.workspace import IntermediateTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` connected to another by undirected edges ``(a, b)``.

    Neighbourhoods are aggregated, never collected. Every join is between materialised tables,
    which lets adaptive query execution split the skewed partition of a high-degree node.
    """
    with IntermediateTables() as tables:
        remaining_df = tables.write(_normalize_edges(edges))
        levels = []
        while not levels or not remaining_df.isEmpty():
            levels.append(tables.write(_select_leaders(remaining_df, step=len(levels))))
            previous_df, remaining_df = remaining_df, tables.write(
                _contract_edges(remaining_df, levels[-1])
            )
            tables.release(previous_df)

        labels = levels.pop()
        for level in reversed(levels):
            labels = level.join(
                labels.toDF("leader", "final"), "leader", "left"
            ).select("node", coalesce("final", "leader").alias("leader"))
        return materialize(labels.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select the ``leader`` of each ``node`` using a hash seeded by ``step``."""
    endpoints = [
        struct(xxhash64(lit(step), node_col).alias("lot"), col(node_col).alias("id"))
        for node_col in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("candidate")
        )
        .groupBy("node")
        .agg(F.min("candidate")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader and keep the edges between distinct leaders."""
    leader_edges = (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
    )
    return _normalize_edges(leader_edges)
