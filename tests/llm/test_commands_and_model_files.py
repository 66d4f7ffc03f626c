"""Tests for the corpus CLI and for save/load round trips of synthetic models."""

import numpy as np
import pytest

from speechlog.llm.__main__ import main
from speechlog.llm.language_id import LanguageModel, identify_languages
from speechlog.llm.model_files import load_model, save_model
from speechlog.llm.toxicity import ToxicityModel
from tests.llm.made_up import create_documents_df, generate_text
from tests.support import read_records, rows


def test_cli_command_writes_all_rows(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output = str(tmp_path / "ledger")
    main(["quality-ledger", "--corpus", data_dir, "--output", output])
    assert spark.read.parquet(output).count() == len(
        read_records(data_dir, "documents")
    )


def test_language_model_round_trip_preserves_predictions(spark, tmp_path):
    weights = np.random.default_rng(0).random((3, 64), np.float32)
    model = LanguageModel(("de", "en"), weights, 2.5, 0.3, 0.6)
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    loaded = load_model(spark, LanguageModel, path)
    documents = create_documents_df(spark, [(n, generate_text(n, n)) for n in range(9)])
    assert loaded.languages == ("de", "en")
    assert rows(identify_languages(documents, loaded)) == rows(
        identify_languages(documents, model)
    )
    with pytest.raises(ValueError, match="ToxicityModel"):
        load_model(spark, ToxicityModel, path)


def test_toxicity_model_round_trip_is_lossless(spark, tmp_path):
    model = ToxicityModel(np.array([-(2**63), 2**63 - 1]), np.array([0.1, 1 / 3]), -4.2)
    save_model(spark, model, path := str(tmp_path / "model"))
    np.testing.assert_equal(vars(load_model(spark, ToxicityModel, path)), vars(model))
