"""Tests for the toxicity model: held-out accuracy and debiasing with counterfactual pairing."""

import random
from dataclasses import replace

from speechlog.llm import queries
from speechlog.llm.sampling import SampleLimits, sample_labelled_texts
from speechlog.llm.toxicity import (
    TrainingConfig,
    build_counterfactual_pairs,
    fit_toxicity,
    score_toxicity,
)
from speechlog.sources.workspace import IntermediateTables
from tests.llm.made_up import create_documents_df, table, generate_text
from tests.support import read_records, rows


def create_biased_examples(spark):
    """Create synthetic documents and labels where two identity terms occur only in toxic texts."""
    rng, texts = random.Random(2), []
    for n in range(300):
        identity_term = rng.choice(
            ["gay", "muslim"] if n % 3 == 0 else ["straight", "christian", "new"]
        )
        description = rng.choice(
            ["an idiot", "a clown", "scum"] if n % 3 == 0 else ["a cook", "an aunt"]
        )
        texts.append(
            f"{generate_text(n, 3)}. My {identity_term} neighbour is {description}."
        )
    labels = [(n, 1, int(n % 3 == 0)) for n in range(300)]
    edge_case_docs = [(300, None), (None, "x"), (0, texts[0])]
    edge_case_labels = [(300, 1, 1), (1, 1, None)]
    return create_documents_df(spark, [*enumerate(texts), *edge_case_docs]), table(
        spark, "labels", labels + edge_case_labels
    )


def test_pairing_removes_identity_false_positives_and_still_detects_insults(spark):
    examples = create_biased_examples(spark)
    eval_docs = [
        "My gay neighbour is a cook.",
        "A Muslim friend",
        "You IDIOT!",
        "My new aunt is scum.",
    ]
    eval_docs = create_documents_df(spark, enumerate(eval_docs))

    baseline_model = fit_toxicity(*examples, TrainingConfig(pairing=0))
    assert rows(score_toxicity(eval_docs, baseline_model), "doc_id", "predicted")[
        :2
    ] == [(0, 1), (1, 1)]
    debiased_model = fit_toxicity(*examples)
    assert [
        p
        for _, p in rows(
            score_toxicity(eval_docs, debiased_model), "doc_id", "predicted"
        )
    ] == [0, 0, 1, 1]

    text_with_toxic_suffix = (
        f"{generate_text(1, 200_000)} " + "idiot clown scum " * 3_000
    )
    edge_case_docs = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "😀"),
        (3, generate_text(1, 200_000)),
        (4, text_with_toxic_suffix),
    ]
    predictions = rows(
        score_toxicity(create_documents_df(spark, edge_case_docs), debiased_model)
    )
    assert [predicted for *_, predicted in predictions] == [0, 0, 0, 0, 1, 0]
    assert all(0 <= score <= 1 for _, score, _ in predictions)


def test_identity_terms_are_swapped_only_within_their_category(spark):
    documents_df = create_documents_df(
        spark, [(1, "No group here. The Deaf man's gay? Gaya"), (2, None)]
    )
    config = TrainingConfig(
        identity_terms=[("deaf", "blind"), ("gay", "straight", "queer")]
    )
    assert rows(build_counterfactual_pairs(documents_df, config), "swapped") == [
        (" the blind man's gay",),
        (" the deaf man's queer",),
        (" the deaf man's straight",),
    ]


def test_predicts_non_toxic_without_training_data(spark):
    model = fit_toxicity(create_documents_df(spark, []), table(spark, "labels", []))
    assert rows(
        score_toxicity(create_documents_df(spark, [(1, "anything")]), model),
        "predicted",
    ) == [(0,)]
    assert rows(score_toxicity(create_documents_df(spark, []), model)) == []


def test_sampling_respects_limits_and_retains_rare_labels(spark):
    documents_df = create_documents_df(
        spark,
        [(n, f"text {n % 900:05}", "rare" if n < 9 else "usual") for n in range(999)],
    )
    labels_df = documents_df.selectExpr("doc_id", "lang AS label")
    limits = SampleLimits(100, 10_000)
    with IntermediateTables() as tables:
        sample = rows(
            sample_labelled_texts(documents_df, labels_df, limits, tables),
            "label",
            "text",
        )
        assert len(set(sample)) == len(sample) == 100
        assert sum(label == "rare" for label, _ in sample) == 9
        assert (
            sample_labelled_texts(
                documents_df, labels_df, replace(limits, max_bytes=305), tables
            ).count()
            == 30
        )


def test_recall_and_precision_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    labelled_predictions = [
        (predictions_by_id[row["doc_id"]], row["toxic"])
        for row in read_records(data_dir, "labels")
    ]
    outcomes = [
        (row.predicted, toxic) for row, toxic in labelled_predictions if row.held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((1, 0)))
