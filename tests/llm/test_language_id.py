"""Tests for language identification: held-out accuracy, calibration and rejection."""

import pytest

from speechlog.llm import corpus, queries
from speechlog.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.made_up import create_documents_df, split_words
from tests.support import read_records, rows


@pytest.fixture(scope="module")
def model(spark, data_root) -> LanguageModel:
    sample_df = corpus.load(spark, str(data_root / "sf0.01"), "documents")
    return fit_language_model(sample_df.filter("doc_id < 500"))


@pytest.fixture(scope="module")
def unseen(data_root) -> list[dict]:
    return [
        row
        for row in read_records(str(data_root / "sf0.01"), "documents")
        if row["doc_id"] >= 500
    ]


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, model, unseen
):
    words = [
        (0, word, row["lang"])
        for row in unseen
        for word in split_words(row["text"])[20:30]
    ]
    predictions = identify_languages(
        create_documents_df(spark, words), model, ["lang"]
    ).collect()
    predictions = [row for row in predictions if row.lang_pred != "und"]

    def accuracy(subset: list) -> float:
        return sum(row.lang == row.lang_pred for row in subset) / len(subset)

    assert sum(row.score for row in predictions) / len(predictions) == pytest.approx(
        accuracy(predictions), abs=0.04
    )
    assert accuracy([row for row in predictions if row.accepted]) > 0.95
    assert accuracy([row for row in predictions if not row.accepted]) < 0.85


def test_handles_edge_case_rows_and_unknown_languages(spark, model, unseen):
    english, german = (
        next(r["text"] for r in unseen if r["lang"] == lang) for lang in ("en", "de")
    )
    documents = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, f"{english} " + f"{german} " * 2_000),
    ]
    documents += [
        (5, "Съешь ещё этих мягких булок, да выпей же чаю"),
        (None, english, "de"),
    ]
    predictions = rows(identify_languages(create_documents_df(spark, documents), model))
    assert predictions[:4] == [(n, "und", 0.0, False) for n in (1, 2, 2, 3)]
    assert [(row[1], row[3]) for row in (predictions[4], predictions[6])] == [
        ("de", True),
        ("en", True),
    ]
    assert predictions[5][1] in model.languages and not predictions[5][3]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], "und"),
        ([(1, "one text", "xx")] * 2 + [(2, None, "yy"), (3, "no label")], "xx"),
    ],
)
def test_fits_on_empty_or_minimal_training_data(spark, examples, expected):
    model = fit_language_model(create_documents_df(spark, examples))
    assert rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), model),
        "lang_pred",
    ) == [(expected,)]
    assert rows(identify_languages(create_documents_df(spark, []), model)) == []


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["lang"] for row in read_records(data_dir, "documents")}
    predictions = (
        queries.document_languages(spark, data_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.995 * len(predictions)
        > 2_000
    )
