"""Tests for quality ledger metrics against a Python reference, and for policies and ablations."""

import random
from collections import Counter

import pytest

from speechlog.llm import quality, queries
from tests.llm.made_up import create_documents_df, prose, generate_text, split_words
from tests.support import read_records, rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<b>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a a a a",
        "a b c",
        "a b c",
        "x\nx\n\n\nx \nx",
        generate_text(1, 700_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 90))) for _ in range(300)]
    documents = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    ledger_df = quality.build_ledger(create_documents_df(spark, documents))
    assert Counter(rows(ledger_df, "doc_id", *BASE_METRIC_COLUMNS)) == Counter(
        (n, *compute_expected_metrics(t)) for n, t in documents
    )


def test_base_policy_keeps_documents_exactly_at_thresholds(spark):
    def generate_repetitive_text(n_repeats: int) -> str:
        return " ".join(["again"] * n_repeats + prose(2, 100 - n_repeats))

    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_repetitive_text(50),
        generate_repetitive_text(51),
        None,
    ]
    ledger_df = quality.build_ledger(create_documents_df(spark, enumerate(texts)))
    results = rows(
        quality.apply_policy(ledger_df, quality.BASE_POLICY), "doc_id", "kept"
    )
    assert [is_kept for _, is_kept in results] == [False, True, True, False, False]


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    texts = [
        generate_text(1, 60),
        generate_text(2, 60).upper(),
        " ".join(f"{word}#" for word in prose(3, 60)).upper(),
        generate_text(4, 70) + "\nyes\nyes\nyes",
    ]
    ledger_df = quality.write_ledger(
        create_documents_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    assert "text" not in ledger_df.columns

    def get_passing_rows(policy: quality.Policy) -> list[tuple]:
        return rows(
            quality.apply_policy(ledger_df, policy).filter("kept"),
            "doc_id",
            "policy_version",
        )

    assert get_passing_rows(quality.BASE_POLICY) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert get_passing_rows(quality.STANDARD_POLICY) == [(0, 2), (3, 2)]
    assert get_passing_rows(quality.STRICT_POLICY) == [(0, 3)]
    assert rows(quality.compute_rule_ablations(ledger_df).filter("n_failing > 0")) == [
        ("many_symbols", True, 1, 0, 0),
        ("mostly_capitals", True, 2, 1, 60),
        ("some_repeated_lines", False, 1, 1, 73),
    ]


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark):
    ledger_df = quality.build_ledger(create_documents_df(spark, []))
    assert (
        rows(quality.apply_policy(ledger_df))
        == rows(quality.compute_rule_ablations(ledger_df))
        == []
    )
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.Policy(9, ("no_such_rule",))


def test_standard_policy_agrees_with_the_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    results_by_id = {
        row.doc_id: row for row in queries.quality_ledger(spark, data_dir).collect()
    }
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_records(data_dir, "labels")
    ]
    matches = [
        result.kept == bool(label)
        for result, label in labelled_results
        if not result.base_failed
    ]
    assert sum(matches) >= 0.995 * len(matches)


def test_old_ledger_keeps_stored_results_and_is_evaluated_against_new_rules(
    spark, tmp_path, monkeypatch
):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    uppercase_text = generate_text(1, 60).upper()
    with monkeypatch.context() as patch:
        patch.setattr(quality, "RULES", {"too_few_words": "n_words < 20"})
        old_ledger_df = quality.write_ledger(
            create_documents_df(
                spark, [(1, uppercase_text), (2, generate_text(2, 30))]
            ),
            old_path,
        )
    assert rows(old_ledger_df, "failure_bits") == [(0,), (0,)]
    quality.write_ledger(
        create_documents_df(
            spark, [(3, generate_text(2, 30)), (4, generate_text(4, 60))]
        ),
        new_path,
    )
    result_df = quality.apply_policy(quality.read_ledger(spark, old_path, new_path))
    assert rows(result_df, "doc_id", "kept") == [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
    ]
