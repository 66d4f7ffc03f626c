"""Mix sources to target weights by allocating tokens over a domain, language and source tree.

Each node splits its budget among its children by weight. A child that cannot fill its share is
capped at its capacity and the shortfall is redistributed to its siblings; only what they cannot
cover is redistributed higher up the tree. A leaf then spends its budget on full epochs over its
documents plus a prefix of one more epoch, in a seeded random order.

A plan has one row per leaf and records the cutoff of that prefix. Sampling from it needs only a
lookup join and a comparison, so texts are never sorted or grouped by source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from speechlog.llm.words import WORD_PATTERN
from speechlog.plans.broadcasting import lookup_join
from speechlog.session import shuffle_partitions
from speechlog.sources.workspace import IntermediateTables, materialize

LEVELS = ("domain", "lang", "source")

_BLOCKS_PER_PARTITION = 4

Weights = Mapping[str | tuple[str, ...], float]


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    ``domains`` maps sources to domains; unmapped sources use ``default_domain``. Weights are
    relative among siblings. They are keyed by node name or, to target a single node, by its full
    path, such as ``("web", "de")``. Weights default to 1, and a weight of 0 excludes a subtree.

    The budget is ``total_tokens`` or, if unset, ``share`` of the available tokens. No document
    is used more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Weights = field(default_factory=dict)
    language_weights: Weights = field(default_factory=dict)
    source_weights: Weights = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [weight for level in self.weights for weight in level.values()]
        values = [*weights, self.share, self.total_tokens or 0, self.max_epochs - 1]
        if not all(0 <= value < float("inf") for value in values):
            raise ValueError(
                "weights and budgets must be finite and not negative, epochs positive"
            )

    @property
    def weights(self) -> tuple[Weights, ...]:
        """The weights for each level, in `LEVELS` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the full text's word count as ``n_tokens``.

    The result is materialized because planning reads it several times. Any table with these
    columns, such as one with counts from a tokenizer, can be used instead.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        documents.select("doc_id", "lang", "source", word_count.alias("n_tokens"))
    )


def plan_mix(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per leaf ``path`` with its available ``tokens`` and allocated ``budget``.

    Each leaf is read ``whole_epochs`` times, then once more up to the shuffle key ``last_lot``,
    unless that is null. The budgets sum exactly to the configured total if it can be met.

    A null language or source is a regular node. Rows without tokens are skipped, duplicate rows
    are counted each time, other columns are ignored, and empty input gives an empty plan.
    """
    candidates = token_counts.select(
        "doc_id", "n_tokens", _path(config).alias("path")
    ).filter("n_tokens > 0")
    with IntermediateTables() as tables:
        aggregations = F.sum("n_tokens").alias("tokens"), count("*").alias("rows")
        leaves = tables.write(candidates.groupBy("path").agg(*aggregations))
        n_tokens, n_rows = leaves.agg(F.sum("tokens"), F.sum("rows")).first()
        total_budget = config.total_tokens
        if total_budget is None:
            total_budget = round(config.share * (n_tokens or 0))

        total_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(
            token_counts.sparkSession
        )
        leaf_budgets = tables.write(
            leaves.join(
                _compute_leaf_budgets(leaves, config, total_budget), "path", "left"
            )
            .withColumn("budget", coalesce("budget", lit(0)))
            .withColumn("whole_epochs", expr("budget div tokens"))
            .withColumn("prefix", col("budget") % col("tokens"))
            .withColumn("blocks", ceil(col("rows") * total_blocks / (n_rows or 1)))
        )
        cutoffs = _find_prefix_cutoffs(
            candidates, leaf_budgets.filter("prefix > 0"), config, tables
        )
        plan = leaf_budgets.join(cutoffs, "path", "left")
        return materialize(
            plan.select("path", "tokens", "budget", "whole_epochs", "last_lot")
        )


def sample_mix(
    documents: DataFrame,
    plan: DataFrame,
    config: MixConfig,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``carry`` columns once per zero-based ``epoch`` that uses it.

    Adds ``domain`` and ``lot``, the shuffle key that orders the epoch. The document that exhausts
    a budget is included in full. Rows in a leaf with the same id, or with null ids, share a shuffle
    key and are included or excluded together. Empty texts use no budget and are sampled normally,
    unless the entire leaf is empty. Columns not in ``carry`` are dropped.
    """
    keyed_docs = documents.select(
        "doc_id", _path(config).alias("path"), struct(*carry).alias("row")
    )
    domain = col("path")[0].alias("domain")
    in_prefix = _shuffle_key(config, "whole_epochs") <= col("last_lot")
    return (
        lookup_join(keyed_docs, plan, ["path"], "doc_id")
        .withColumn("uses", col("whole_epochs") + when(in_prefix, 1).otherwise(0))
        .filter("uses > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("uses") - 1)))
        .select("row.*", domain, "epoch", _shuffle_key(config, "epoch").alias("lot"))
    )


def _path(config: MixConfig) -> Column:
    """Return a document's node at each of `LEVELS`, as an array so it is a null-safe join key."""
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    domain = coalesce(_map_lookup(config.domains, source), lit(config.default_domain))
    return array(domain, lang, source)


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    if not mapping:
        return lit(None)
    keys = [lit(list(name) if isinstance(name, tuple) else name) for name in mapping]
    return try_element_at(
        map_from_arrays(array(*keys), lit(list(mapping.values()))), key
    )


def _node_weight(config: MixConfig, depth: int) -> Column:
    """Return the weight of the node at the one-based ``depth`` of a row's ``path``."""
    weights = config.weights[depth - 1].items()
    by_path = {key: float(weight) for key, weight in weights if isinstance(key, tuple)}
    by_name = {key: float(weight) for key, weight in weights if isinstance(key, str)}
    return coalesce(
        _map_lookup(by_path, F.slice("path", 1, depth)),
        _map_lookup(by_name, col("path")[depth - 1]),
        lit(1.0),
    )


def _compute_leaf_budgets(
    leaves: DataFrame, config: MixConfig, total_budget: int
) -> DataFrame:
    """Compute the ``budget`` of each leaf ``path`` not excluded by a zero weight."""
    depths = range(1, len(LEVELS) + 1)
    eligible_leaves = leaves.filter(
        least(*(_node_weight(config, depth) for depth in depths)) > 0
    )
    budgets = None
    for depth in depths:
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("tokens") * config.max_epochs).alias("capacity"))
            .withColumn("weight", _node_weight(config, depth))
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )
        if budgets is None:
            budgets = _allocate_by_weight(
                nodes.withColumn("pool", lit(total_budget).cast("long"))
            )
        else:
            budgets = _allocate_by_weight(
                nodes.join(budgets.toDF("parent", "pool"), "parent")
            )
    return budgets


def _allocate_by_weight(nodes: DataFrame) -> DataFrame:
    """Allocate each parent's ``pool`` by ``weight``, capping each child at its ``capacity``.

    Children saturate in order of capacity-to-weight ratio. Unsaturated children split the
    remainder, using cumulative rounding to preserve the total.
    """
    capacity = col("capacity")
    weight = col("weight")
    pool = col("pool")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    remaining_pool = pool - F.sum(capacity).over(running_window) + capacity
    is_saturated = col("dry")
    unsaturated_weight = F.sum(when(is_saturated, 0.0).otherwise(weight))
    unsaturated_pool = pool - F.sum(when(is_saturated, capacity).otherwise(0)).over(
        full_window
    )
    cumulative_share = F.round(
        unsaturated_pool
        * try_divide(
            unsaturated_weight.over(running_window),
            unsaturated_weight.over(full_window),
        )
    )
    share = col("given") - lag("given", 1, 0).over(sibling_window)
    return (
        nodes.withColumn("dry", capacity * remaining_weight <= remaining_pool * weight)
        .withColumn("given", cumulative_share.cast("long"))
        .select(
            "path",
            when(is_saturated, capacity)
            .otherwise(least(capacity, share))
            .alias("budget"),
        )
    )


def _shuffle_key(config: MixConfig, epoch_col: str) -> Column:
    return xxhash64(lit(config.seed), col(epoch_col).cast("long"), "doc_id")


def _find_prefix_cutoffs(
    candidates: DataFrame,
    leaves: DataFrame,
    config: MixConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Find the shuffle key ``last_lot`` at which each leaf ``path`` reaches ``prefix`` tokens.

    A leaf's shuffle keys are split into ``blocks`` ranges, in proportion to its row count. Tokens
    are summed per block, so only the documents in the block containing the cutoff are sorted.
    """
    leaves = leaves.select("path", "whole_epochs", "prefix", "blocks")
    bucketed_docs = (
        lookup_join(candidates, leaves, ["path"], "doc_id")
        .withColumn("lot", _shuffle_key(config, "whole_epochs"))
        .withColumn("block", floor((col("lot") / 2.0**64 + 0.5) * col("blocks")))
    )
    cutoff_blocks = tables.write(_find_cutoff_step(bucketed_docs, "block"))
    boundary_docs = lookup_join(
        bucketed_docs.drop("prefix"), cutoff_blocks, ["path", "block"], "doc_id"
    )
    return _find_cutoff_step(boundary_docs, "lot").select(
        "path", col("lot").alias("last_lot")
    )


def _find_cutoff_step(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value where each leaf's ``prefix`` ends, and the tokens taken from it."""
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("n_tokens")
    return (
        df.groupBy("path", "prefix", order_col)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("prefix", col("prefix") - preceding_tokens)
        .filter(col("prefix").between(1, col("n_tokens")))
        .select("path", order_col, "prefix")
    )
