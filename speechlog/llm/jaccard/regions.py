"""Recursive Voronoi partitioning of sets (Jacox and Samet, 2008; Das Sarma et al., 2014).

A set's home cell is the cell of its nearest pivot. If it links to a set whose nearest pivot is
``q``, then by the triangle inequality ``q`` is at most two radii further away than its own pivot.
The set is replicated to every earlier cell within that window, so each linked pair shares a cell.

A pair may appear in multiple regions. To deduplicate pairs, each assignment stores ``marks``, the
earlier regions that also contain the set. A pair is only processed in the region where the two
sets' marks are disjoint.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    forall,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from speechlog.llm.jaccard.shingles import JoinSettings
from speechlog.plans.broadcasting import broadcast_if_small
from speechlog.plans.ordered import first_per_group, top_per_group
from speechlog.sources.workspace import IntermediateTables

# Safety margin applied to every distance bound to allow for floating-point error.
DISTANCE_TOLERANCE = 1e-9

# Only split a region if its cells contain at most this fraction of its pairs.
_MAX_SPLIT_RATIO = 0.75


def split_regions(
    regions: DataFrame,
    sets: DataFrame,
    settings: JoinSettings,
    tables: IntermediateTables,
) -> DataFrame:
    """Split the regions from `assign_initial_regions` until each is small or unsplittable.

    Each final assignment also has the set's ``size`` and ``copies``, and a ``pivot`` struct with
    the ``node`` and first ``mark`` of its region's pivot and the set's ``distance`` from it. Every
    split prunes at least a fixed fraction of the pairs, so the depth is logarithmic.
    """
    leaf_regions = []
    while not leaf_regions or not regions.isEmpty():
        pivots = tables.write(_sample_pivots(regions, sets, settings))
        pivot_distances = tables.write(_compute_pivot_distances(regions, sets, pivots))
        cells = _assign_cells(pivot_distances, settings)
        splits = tables.write(_evaluate_splits(cells, settings))
        tables.release(regions, pivots)

        unsplittable = splits.filter(~col("divides")).select("region")
        unsplit_rows = pivot_distances.join(unsplittable, "region").withColumn(
            "pivot", col("pivots")[0]
        )
        leaf_regions += [
            unsplit_rows.drop("pivots"),
            _select_child_regions(cells, splits, "small"),
        ]
        regions = tables.write(
            _select_child_regions(cells, splits, "large").select(*regions.columns)
        )
    return reduce(DataFrame.unionByName, leaf_regions)


def _jaccard_distance(left: Column, right: Column) -> Column:
    """Compute ``1 - intersection / union``, rearranged to evaluate the intersection only once."""
    total_size = size(left).cast("double") + size(right)
    return 2 - total_size / (total_size - size(array_intersect(left, right)))


def _sample_pivots(
    regions: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Select each region's most central member and a small sample of members as its pivots.

    Candidates within an earlier candidate's window are skipped. Singleton regions get no pivots
    and are therefore dropped.
    """
    most_central = first_per_group(regions, ["region"], [desc("centrality"), "node"])
    hash_order = [xxhash64("region", "node"), "node"]
    sampled = top_per_group(
        regions, ["region"], hash_order, max(settings.pivots - 1, 2)
    )
    candidates = sampled.unionByName(most_central.withColumn("rank", lit(0)))
    pivot = struct("rank", "node", get("marks", 0).alias("mark"), "shingles")

    def is_well_separated(candidate: Column, index: Column) -> Column:
        return forall(
            F.slice("drawn", 1, index),
            lambda other: _jaccard_distance(candidate["shingles"], other["shingles"])
            > _window_width(settings),
        )

    return (
        sets.join(broadcast_if_small(candidates), "node")
        .groupBy("region")
        .agg(sort_array(collect_list(pivot)).alias("drawn"))
        .filter(size("drawn") > 2)
        .select("region", F.filter("drawn", is_well_separated).alias("pivots"))
    )


def _compute_pivot_distances(
    regions: DataFrame, sets: DataFrame, pivots: DataFrame
) -> DataFrame:
    """Compute each set's distances to its region's pivots. AQE handles skew from large regions."""

    def compute_distance(pivot: Column) -> Column:
        distance = _jaccard_distance(col("shingles"), pivot["shingles"]).alias(
            "distance"
        )
        return struct(
            pivot["node"].alias("node"), pivot["mark"].alias("mark"), distance
        )

    return (
        sets.join(broadcast_if_small(regions), "node")
        .join(pivots, "region")
        .select(
            *regions.columns,
            "size",
            "copies",
            transform("pivots", compute_distance).alias("pivots")
        )
    )


def _assign_cells(pivot_distances: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each row to its ``home`` ``cell`` and replicate it to earlier cells in its window."""
    distances = col("pivots.distance")
    min_distance = array_min(distances)
    candidate_indices = sequence(
        lit(0), array_position(distances, min_distance).cast("int") - 1
    )
    assigned_indices = F.filter(
        candidate_indices,
        lambda index: distances[index] <= min_distance + _window_width(settings),
    )
    cell_ids = transform("entered", lambda index: xxhash64("region", index))
    return (
        pivot_distances.withColumn("entered", assigned_indices)
        .withColumn("cells", cell_ids)
        .select("*", posexplode("cells").alias("earlier", "cell"))
        .select(
            "region",
            "cell",
            (col("earlier") + 1 == size("cells")).alias("home"),
            "node",
            concat("marks", F.slice("cells", 1, col("earlier"))).alias("marks"),
            "centrality",
            "size",
            "copies",
            get("pivots", get("entered", "earlier")).alias("pivot"),
        )
    )


def _evaluate_splits(cells: DataFrame, settings: JoinSettings) -> DataFrame:
    """Flag regions to split (``divides``) and list their non-singleton ``small``/``large`` cells."""
    member_count = col("members")
    should_split = F.sum(member_count**2) <= _MAX_SPLIT_RATIO * F.sum("at_home") ** 2
    return (
        cells.groupBy("region", "cell")
        .agg(count("*").alias("members"), count_if("home").alias("at_home"))
        .groupBy("region")
        .agg(
            should_split.alias("divides"),
            _collect_cells_where(member_count.between(2, settings.slice_size)).alias(
                "small"
            ),
            _collect_cells_where(member_count > settings.slice_size).alias("large"),
        )
    )


def _collect_cells_where(condition: Column) -> Column:
    return collect_list(when(condition, col("cell")))


def _select_child_regions(
    cells: DataFrame, splits: DataFrame, size_category: str
) -> DataFrame:
    """Return the assignments in the small or large cells of split regions, keyed as new regions."""
    child_cells = splits.filter("divides").select(explode(size_category).alias("cell"))
    return (
        cells.join(child_cells, "cell")
        .drop("region", "home")
        .withColumnRenamed("cell", "region")
    )


def _window_width(settings: JoinSettings) -> float:
    return 2 * settings.radius + DISTANCE_TOLERANCE
