"""Exact similarity join within regions that are not split any further.

A region that pivots cannot split is usually one dense cluster of near-duplicates, of any size. The
sets close to its pivot form a *core* whose links are inferred from the triangle inequality. All
other pairs are compared in *tiles* of two slices each, so no task has to hold an entire region.
Tasks emit one row per set rather than one per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    pmod,
    sequence,
    when,
    xxhash64,
)

from speechlog.llm.jaccard.regions import DISTANCE_TOLERANCE
from speechlog.llm.jaccard.shingles import JoinSettings
from speechlog.plans.broadcasting import broadcast_if_small
from speechlog.sources.workspace import IntermediateTables

_COLUMNS_PER_PRODUCT = 4_096


def find_region_links(
    regions: DataFrame,
    shingle_sets: DataFrame,
    settings: JoinSettings,
    count_links: bool,
    tables: IntermediateTables,
) -> DataFrame:
    """Return rows mapping each linked ``node`` to an ``anchor`` in its connected component.

    With ``count_links``, a node's ``links`` sum to the number of linked documents with a different
    shingle set. The core then covers half the radius, within which all sets are pairwise linked.
    Otherwise it covers the full radius, within which all sets are connected through the pivot.
    """
    core_radius = settings.radius / (2 if count_links else 1) - DISTANCE_TOLERANCE
    first_mark = get("marks", 0)
    # Pairs that share a mark were handled earlier, so they can also skip the comparison.
    is_resolved = first_mark.isNotNull() | (col("pivot.distance") <= core_radius)
    is_core = first_mark.eqNullSafe(col("pivot.mark")) & is_resolved
    members = tables.write(regions.withColumn("core", is_core))
    region_stats = tables.write(
        members.groupBy("region").agg(
            _slice_count(col("core"), settings).alias("core_slices"),
            _slice_count(~col("core"), settings).alias("rim_slices"),
            F.sum(when(col("core"), col("copies"))).alias("core_copies"),
        )
    )
    members = members.join(region_stats, "region")
    inferred_links = members.filter(col("core") & first_mark.isNull()).select(
        "node",
        col("pivot.node").alias("anchor"),
        (col("core_copies") - col("copies")).alias("links"),
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, settings.percent)

    tile_assignments = broadcast_if_small(
        _assign_tiles(members.filter(col("rim_slices") > 0))
    )
    computed_links = (
        shingle_sets.select("node", "copies", "shingles")
        .join(tile_assignments, "node")
        .groupBy("region", "low", "high")
        .applyInArrow(compare, "node long, anchor long, links long")
    )
    return inferred_links.unionByName(computed_links)


def _slice_count(condition: Column, settings: JoinSettings) -> Column:
    """Return the number of slices needed for the region members matching ``condition``."""
    by_set_count = count_if(condition) / settings.slice_size
    by_shingle_count = F.sum(when(condition, col("size"))) / settings.slice_shingles
    return ceil(greatest(by_set_count, by_shingle_count))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set to its ``slice``'s tiles (``low``, ``high``). Core slices come first."""
    is_core = col("core")
    n_core = col("core_slices")
    n_rim = col("rim_slices")
    node_hash = xxhash64("node")
    slice_id = when(is_core, pmod(node_hash, n_core)).otherwise(
        n_core + pmod(node_hash, n_rim)
    )
    other_ids = sequence(when(is_core, n_core).otherwise(0), n_core + n_rim - 1)
    columns = ["region", "node", "marks"]
    return members.select(
        *columns, slice_id.alias("slice"), explode(other_ids).alias("other")
    ).select(
        *columns,
        "slice",
        least("slice", "other").alias("low"),
        greatest("slice", "other").alias("high"),
    )


def _compare_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    nodes, copies, slices = (
        tile[name].to_numpy() for name in ("node", "copies", "slice")
    )
    overlaps = _compute_intersection_sizes(tile["shingles"].combine_chunks())
    sizes = overlaps.diagonal()
    adjacency = 100 * overlaps >= threshold_percent * (
        sizes[:, None] + sizes - overlaps
    )
    adjacency &= _compute_intersection_sizes(tile["marks"].combine_chunks()) == 0
    if tile["low"][0] != tile["high"][0]:
        adjacency &= slices[:, None] != slices
    np.fill_diagonal(adjacency, False)
    result = pa.table(
        {
            "node": nodes,
            "anchor": _find_anchors(nodes, adjacency),
            "links": adjacency @ copies,
        }
    )
    return result.filter(adjacency.any(axis=1))


def _compute_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying incidence matrices."""
    sizes = sets.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, codes, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
        in_block = (start <= columns) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (len(sets), columns[in_block].max() - start + 1), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _find_anchors(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's connected component within one tile."""
    anchors = nodes
    while not np.array_equal(
        updated := np.where(adjacency, anchors, anchors[:, None]).min(1), anchors
    ):
        anchors = updated
    return anchors
