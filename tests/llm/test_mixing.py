"""Tests for data mixing against hand-computed token budgets and a sort-based reference sample."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, xxhash64

from speechlog.llm import corpus, queries
from speechlog.llm.mixing import MixConfig, count_tokens, sample_mix, plan_mix
from tests.llm.made_up import create_documents_df, split_words
from tests.support import read_records, rows


def create_mix_documents(spark, tokens_by_leaf: dict[tuple, int]) -> DataFrame:
    """Return token counts for ten-word documents with the given total per language and source."""
    leaves = [
        leaf for leaf, n_tokens in tokens_by_leaf.items() for _ in range(n_tokens // 10)
    ]
    return count_tokens(
        create_documents_df(
            spark, [(n, "w " * 10, *leaf) for n, leaf in enumerate(leaves)]
        )
    )


def plan_budgets(token_counts_df: DataFrame, config: MixConfig) -> dict[tuple, int]:
    return {
        tuple(row.path): row.budget
        for row in plan_mix(token_counts_df, config).collect()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    token_counts_df = create_mix_documents(
        spark, {("en", "a"): 20, ("en", "b"): 100, ("de", "a"): 200, ("en", "c"): 900}
    )
    config = MixConfig(domains={"c": "books"}, total_tokens=400, max_epochs=1)
    leaves = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "a"),
        ("books", "en", "c"),
    ]
    for total, expected in {
        400: [20, 80, 100, 200],
        600: [20, 100, 180, 300],
        1_000: [20, 100, 200, 680],
        9_000: [20, 100, 200, 900],
    }.items():
        assert plan_budgets(
            token_counts_df, replace(config, total_tokens=total)
        ) == dict(zip(leaves, expected))


def test_budgets_follow_name_and_path_weights_and_sum_to_total(spark):
    token_counts_df = create_mix_documents(
        spark, {(lang, s): 100 for lang in ("en", "de", None) for s in ("a", None)}
    )
    weights = {"a": 2, ("web", "de", "a"): 0}
    config = MixConfig(
        language_weights={"en": 2}, source_weights=weights, total_tokens=121
    )
    budgets = plan_budgets(token_counts_df, config)
    expected = {
        ("en", "a"): 40,
        ("en", None): 20,
        ("de", None): 30,
        (None, "a"): 20,
        (None, None): 10,
    }
    assert sum(budgets.values()) == 121 and budgets["web", "de", "a"] == 0
    assert all(
        0 <= budgets["web", *leaf] - share <= 1 for leaf, share in expected.items()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_samples_full_epochs_then_shortest_prefix_meeting_leaf_budget(spark, seed):
    documents = [
        (n, "w " * (1 + n % 17), "en", "hot" if n % 10 else "rare") for n in range(600)
    ]
    token_counts_df = count_tokens(create_documents_df(spark, documents))
    config = MixConfig(total_tokens=2_700, max_epochs=3, seed=seed)
    actual = rows(
        sample_mix(token_counts_df, plan_mix(token_counts_df, config), config),
        "doc_id",
        "epoch",
    )

    epochs_df = token_counts_df.withColumn(
        "epoch", explode(lit([0, 1, 2]).cast("array<long>"))
    )
    tokens_by_source, expected = defaultdict(int), []
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(seed), "epoch", "doc_id")
    ).collect():
        if tokens_by_source[row.source] < 1_350:
            tokens_by_source[row.source] += row.n_tokens
            expected.append((row.doc_id, row.epoch))
    assert actual == sorted(expected) and max(epoch for _, epoch in actual) == 2


def test_handles_edge_case_rows(spark):
    documents = [
        (1, "a b", "en", "s"),
        (1, "a b", "en", "s"),
        (2, None, "en", "s"),
        (3, "", "xx", "s"),
    ]
    documents += [(None, "c", None, None), (4, "w " * 200_000, "de", "s")]
    documents_df = create_documents_df(spark, documents)
    config = MixConfig(max_epochs=1)
    sampled_df = sample_mix(
        documents_df,
        plan_mix(count_tokens(documents_df), config),
        config,
        ["doc_id", "budget"],
    )
    assert rows(sampled_df, "doc_id", "budget") == [
        (n, "extra") for n in (1, 1, 2, 4, None)
    ]


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        rows(
            sample_mix(
                empty_df, plan_mix(count_tokens(empty_df), MixConfig()), MixConfig()
            )
        )
        == []
    )
    with pytest.raises(ValueError):
        MixConfig(source_weights={"a": -1})


def test_mix_matches_domain_weights_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    config = corpus.RECIPE
    available_tokens = sum(
        len(split_words(row["text"])) for row in read_records(data_dir, "documents")
    )
    mix = queries.source_mix(spark, data_dir).collect()
    for domain, weight in config.domain_weights.items():
        sampled_tokens = sum(row.n_tokens for row in mix if row.domain == domain)
        assert sampled_tokens == pytest.approx(
            weight * config.share * available_tokens, rel=0.03
        )
    assert max(Counter(row.doc_id for row in mix).values()) == config.max_epochs
