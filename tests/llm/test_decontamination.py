"""Tests for the containment search against a brute-force comparison of all item-document pairs."""

import random
import re

import pytest

from speechlog.llm import queries
from speechlog.llm.decontamination import decontaminate, find_contamination
from speechlog.plans import broadcasting
from tests.llm.made_up import create_documents_df, prose, table, generate_text
from tests.support import read_records, rows

OVERLAP_COLUMNS = ("doc_id", "item_id", "item_shingles", "shared_shingles")


def brute_force_overlaps(
    documents: list[tuple], items: list[tuple], percent: int = 80
) -> list[tuple]:
    def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))

    item_shingles = [
        (item_id, get_shingles(text)) for item_id, text in items if get_shingles(text)
    ]
    widths = {len(min(shingles)) for _, shingles in item_shingles}
    overlaps = []
    for doc_id, text in documents:
        doc_shingles = set().union(*(get_shingles(text, width) for width in widths))
        counts = (
            (item_id, len(shingles), len(shingles & doc_shingles))
            for item_id, shingles in item_shingles
        )
        overlaps += [
            (doc_id, *count) for count in counts if 100 * count[2] >= percent * count[1]
        ]
    return sorted(overlaps)


@pytest.mark.parametrize(("percent", "broadcast_limit"), [(80, 1 << 20), (50, -1)])
def test_exact_truncated_and_edited_items_match_brute_force(
    spark, monkeypatch, percent, broadcast_limit
):
    monkeypatch.setattr(broadcasting, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    item_words = [
        prose(n, size) for n, size in enumerate([2, 4, 5, 6, 9, 14, 20, 33, 70, 300])
    ]
    texts = [" ".join(prose(99, 80_000) + item_words[5])]
    for n in range(200):
        excerpt = rng.choice(item_words)[:]
        excerpt = excerpt[: rng.randint(len(excerpt) // 2, len(excerpt) + 3)]
        if n % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "edited"
        texts.append(
            " ".join(
                prose(100 + n, rng.randint(0, 300)) + excerpt + prose(400 + n, n % 9)
            )
        )
    documents = list(enumerate(texts))
    items = list(enumerate(map(" ".join, item_words)))
    actual = find_contamination(
        create_documents_df(spark, documents), table(spark, "benchmark", items), percent
    )
    expected = brute_force_overlaps(documents, items, percent)
    assert rows(actual, *OVERLAP_COLUMNS) == expected and 40 < len(expected) < 200


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    item = generate_text(1, 14)
    benchmark = table(
        spark, "benchmark", [(1, item), (1, item), (2, None), (3, "?!"), (None, "q r")]
    )
    contaminated = [
        (1, generate_text(1, 12)),
        (2, f'"{item.upper().replace(" ", ",  ")}"'),
        (None, item),
    ]
    contaminated += [(5, "p q r s"), contaminated[0]]
    clean = [
        (1, "clean"),
        (3, generate_text(1, 11)),
        (4, ""),
        (4, ""),
        (6, None),
        (None, "also clean"),
    ]
    input_df = create_documents_df(spark, contaminated + clean)
    assert rows(find_contamination(input_df, benchmark)) == [
        (1, 1, 10, 8, 0.8),
        (2, 1, 10, 10, 1.0),
        (5, None, 1, 1, 1.0),
        (None, 1, 10, 10, 1.0),
    ]
    result_df = decontaminate(input_df, benchmark)
    assert (
        result_df.columns == input_df.columns
        and rows(result_df, "doc_id", "text") == clean
    )


def test_handles_empty_tables(spark):
    non_empty, empty = [(1, generate_text(1, 20))], []
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, empty), table(spark, "benchmark", non_empty)
            )
        )
        == []
    )
    assert (
        decontaminate(
            create_documents_df(spark, non_empty), table(spark, "benchmark", empty)
        ).count()
        == 1
    )


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = [
        (row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_records(data_dir, "benchmark")
    ]
    assert rows(
        queries.benchmark_contamination(spark, data_dir), *OVERLAP_COLUMNS
    ) == brute_force_overlaps(documents, items)
