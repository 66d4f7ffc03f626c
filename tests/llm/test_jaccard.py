"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit, sequence

from speechlog.llm import queries
from speechlog.llm.jaccard.join import drop_near_duplicates, jaccard_join
from speechlog.llm.jaccard.regions import split_regions
from speechlog.llm.jaccard.shingles import JoinSettings
from speechlog.llm.jaccard.tiles import find_region_links
from speechlog.sources.workspace import IntermediateTables
from tests.llm.made_up import create_documents_df, prose, generate_text, split_words
from tests.support import read_records, rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_components(
    documents: list[tuple], threshold_percent: int = 80, shingle_size: int = 5
) -> list[tuple]:
    shingles = {}
    for doc_id, text in documents:
        words = split_words((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }
    component, links = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((component[a], component[b]))
            if low != high:
                component = {n: low if c == high else c for n, c in component.items()}
    return sorted((n, len(shingles[n]), component[n], links[n]) for n in shingles)


def generate_near_duplicate_texts() -> list[str]:
    """Generate near-duplicate clusters, a sliding-window chain, and texts sharing a long prefix."""
    rng, texts = random.Random(7), []
    for seed, length, copies in ((1, 150, 60), (2, 60, 25), (3, 400, 8), (4, 12, 6)):
        for _ in range(copies):
            words = prose(seed, length)
            for _ in range(rng.randint(0, 1 + length // 50)):
                words[rng.randrange(length)] = rng.choice(["x", "y", "z"])
            texts.append(words)
    texts += [prose(5, 500)[start : start + 100] for start in range(0, 400, 7)]
    texts += [prose(6, 70) + prose(100 + n, rng.randint(1, 40)) for n in range(60)]
    texts += [rng.choices("ab", k=rng.randint(5, 60)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("settings", "count_links"),
    [
        (JoinSettings(slice_size=7), True),
        (JoinSettings(70, 3, pivots=3, slice_size=20), False),
    ],
)
def test_join_matches_brute_force(spark, settings, count_links):
    documents = list(enumerate(generate_near_duplicate_texts()))
    expected = brute_force_components(
        documents, settings.percent, settings.shingle_words
    )
    actual = rows(
        jaccard_join(create_documents_df(spark, documents), settings, count_links)
    )
    assert actual == [row if count_links else row[:3] for row in expected]


def test_recursive_pivot_split_preserves_all_links(spark):
    """Use chains of 90-number ranges offset by five, so each links to two neighbours per side."""
    settings = JoinSettings(pivots=6, slice_size=20)
    count = 160
    chain_length = 16
    start = col("id") * 5 + floor(col("id") / chain_length) * 1_000
    shingles_df = spark.range(count).select(
        col("id").alias("node"),
        sequence(start, start + 89).alias("shingles"),
        lit(90).alias("size"),
        lit(1).cast("long").alias("copies"),
    )
    single_region_df = shingles_df.selectExpr(
        "0L AS region",
        "node",
        "0d AS centrality",
        "cast(array() AS array<long>) AS marks",
    )
    with IntermediateTables() as tables:
        regions_df = tables.write(
            split_regions(tables.write(single_region_df), shingles_df, settings, tables)
        )
        sizes = [size for _, size in rows(regions_df.groupBy("region").count())]
        actual = rows(
            find_region_links(regions_df, shingles_df, settings, True, tables)
            .groupBy("node")
            .sum("links")
        )
    assert len(sizes) > settings.pivots and max(sizes) < count / 2 < count < sum(sizes)
    assert actual == [
        (n, min(n % chain_length, 2) + min(chain_length - 1 - n % chain_length, 2))
        for n in range(count)
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc_words = prose(9, 60_000)
    documents = [
        *enumerate(
            [None, "", " \n", "Hi there", "hi\tTHERE ", "hi there you", "É", "é"]
        ),
        (10, generate_text(1, 14)),
        (11, generate_text(1, 12)),
        (20, generate_text(2, 104)),
        (21, generate_text(2, 83)),
        (-(2**63), " ".join(long_doc_words)),
        (2**63 - 1, " ".join(long_doc_words[5_000:])),
    ]
    actual = rows(
        jaccard_join(
            create_documents_df(spark, [*documents, documents[3], (None, "Hi there")])
        )
    )
    assert actual == brute_force_components(documents)
    assert {(11, 8, 10, 1), (21, 79, 21, 0), (4, 1, 3, 1), (1, 0, 1, 0)} <= set(actual)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    documents = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, None),
        (8, ""),
        (None, text),
    ]
    documents += [(9, "second text"), (9, "first text")]
    documents_df = create_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        documents[1],
        (7, None),
        (8, ""),
        documents[7],
        (None, text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_join(create_documents_df(spark, []))) == []


def test_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = [
        (row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")
    ]
    assert rows(queries.near_copy_classes(spark, data_dir)) == brute_force_components(
        documents
    )
