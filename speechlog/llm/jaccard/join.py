"""Cluster near-duplicate documents and keep one representative per cluster."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from speechlog.llm.jaccard.neighbourhoods import (
    filter_candidate_classes,
    assign_initial_regions,
    sketch_size,
)
from speechlog.llm.jaccard.regions import split_regions
from speechlog.llm.jaccard.shingles import JoinSettings, shingle_sketch
from speechlog.llm.jaccard.tiles import find_region_links
from speechlog.llm.words import limit_arrow_batch_size
from speechlog.plans.broadcasting import broadcast_if_small, lookup_join
from speechlog.plans.components import connected_components
from speechlog.plans.ordered import first_per_group
from speechlog.sources.workspace import IntermediateTables, materialize


def jaccard_join(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per document.

    Two documents are linked if their shingle sets meet the similarity threshold in ``settings``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``n_links`` counts
    directly linked documents, including exact duplicates. The join is exact, with shingles
    compared as 64-bit hashes.

    Counting links compares every near-duplicate pair that the triangle inequality cannot resolve.
    Disable ``count_links`` if only components are needed: sets linked to their pivot then need no
    further comparisons.

    Null texts and texts without words have no shingles or links. Rows with the same id and set are
    deduplicated; an id with different sets produces one row per set. Rows with a null id are
    dropped, other columns are ignored, and empty input returns an empty result.
    """
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    with limit_arrow_batch_size(documents.sparkSession), IntermediateTables() as tables:
        sketches = tables.write(
            _to_shingle_sets(texts, settings, partial(sketch_size, settings=settings))
        )
        members = tables.write(sketches.drop("shingles").distinct())
        classes = tables.write(
            members.filter(col("size") > 0)
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        candidates = tables.write(filter_candidate_classes(sketches, classes, settings))
        tables.release(sketches)

        sets = tables.write(_select_representatives(texts, candidates, settings))
        regions = tables.write(assign_initial_regions(sets, settings, tables))
        regions = split_regions(regions, sets, settings, tables)
        links = tables.write(
            find_region_links(regions, sets, settings, count_links, tables)
        )
        class_components = tables.write(
            _assign_class_components(classes, sets, links, tables)
        )

        joined = lookup_join(
            members, class_components, ["fingerprint"], "doc_id", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return materialize(joined if count_links else joined.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Texts without words and rows with a null id have no links, so they are kept. For duplicate ids,
    the row whose text sorts first is kept, provided the id is the smallest in all its components.
    """
    components = jaccard_join(documents, settings, count_links=False)
    ids_to_drop = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    duplicate_ids = materialize(
        rows.groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .select("doc_id")
        .dropna()
    )
    deduplicated = rows.join(broadcast_if_small(ids_to_drop), "doc_id", "left_anti")
    if not duplicate_ids.isEmpty():
        duplicate_ids = broadcast_if_small(duplicate_ids)
        duplicate_id_rows = deduplicated.join(duplicate_ids, "doc_id", "left_semi")
        first_rows = first_per_group(
            duplicate_id_rows, ["doc_id"], ["row.text", to_json("row")]
        )
        deduplicated = deduplicated.join(
            duplicate_ids, "doc_id", "left_anti"
        ).unionByName(first_rows)
    return deduplicated.select("row.*")


def _to_shingle_sets(
    texts: DataFrame, settings: JoinSettings, kept: Callable[[int], int]
) -> DataFrame:
    """Replace the ``text`` column with the fields returned by `shingle_sketch`."""
    sets = texts.withColumn(
        "text", shingle_sketch("text", settings.shingle_words, kept)
    )
    return sets.select("*", "text.*").drop("text")


def _select_representatives(
    texts: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Select one document per class of identical sets, with its ``shingles`` and a ``node`` id."""
    representatives = classes.select(
        "doc_id", "copies", col("fingerprint").alias("wanted")
    )
    representative_texts = texts.join(broadcast_if_small(representatives), "doc_id")
    sets = _to_shingle_sets(representative_texts, settings, kept=lambda size: size)
    fingerprint_match_order = [col("fingerprint").eqNullSafe(col("wanted")).desc()]
    return (
        first_per_group(sets, ["wanted"], fingerprint_match_order)
        .drop("wanted")
        .withColumn("node", monotonically_increasing_id())
    )


def _assign_class_components(
    classes: DataFrame, sets: DataFrame, links: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each ``fingerprint`` with linked documents."""
    edges = links.select(col("node").alias("a"), col("anchor").alias("b"))
    nodes = tables.write(
        connected_components(edges)
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(sets.select("node", "fingerprint", "doc_id"), "node")
    )
    component_ids = tables.write(
        nodes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    linked = nodes.join(component_ids, "component").select(
        "fingerprint", "component_id", "links"
    )
    return (
        classes.join(linked, "fingerprint", "left")
        .select(
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
