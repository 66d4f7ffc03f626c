"""Tests for each corpus pipeline stage, using synthetic documents with known defects."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from speechlog.llm.corpus import DOCUMENT_COLUMNS
from speechlog.sources.workspace import materialize
from tests.llm.made_up import CONFLICTING_COLUMNS, create_documents_df, generate_text

BENCHMARK_TEXT = generate_text(999, 20)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, folder):
    clean = [(n, generate_text(n, 80), "en", f"src{n % 2}") for n in range(100)]
    clean += [
        (100, generate_text(100, 20_000), "de", "src7"),
        (None, generate_text(101, 60), None, None),
    ]
    low_quality = [(200, None), (201, ""), (202, "too short"), (203, "again and " * 50)]
    duplicates = [(300, clean[0][1]), (301, clean[1][1] + " more"), clean[2]]
    contaminated = [
        (400, f"{generate_text(400, 300)} {BENCHMARK_TEXT} {generate_text(401, 300)}")
    ]
    documents_df = create_documents_df(
        spark, clean + low_quality + duplicates + contaminated
    )

    def get_sorted_ids(records: list) -> list[str]:
        return sorted(str(row[0]) for row in records)

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, documents_df, folder))
        stage_outputs.append(result_df.collect())
        documents_df = result_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
        )

    assert [get_sorted_ids(output) for output in stage_outputs[:3]] == [
        get_sorted_ids(clean + duplicates + contaminated),
        get_sorted_ids(clean + contaminated),
        get_sorted_ids(clean),
    ]
    assert all(
        tuple(output[0].asDict()) == DOCUMENT_COLUMNS for output in stage_outputs[:4]
    )
    assert set(stage_outputs[3]) <= set(stage_outputs[2]) and len(
        set(stage_outputs[3])
    ) == len(stage_outputs[3])
    assert get_sorted_ids(stage_outputs[4]) == get_sorted_ids(stage_outputs[3])


def test_empty_input_produces_empty_manifest(spark, folder):
    create_documents_df(spark, []).select(*DOCUMENT_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_sample_documents_are_filtered_and_stored_contiguously(spark, data_root):
    manifest = (
        corpus_pipeline.run(spark, str(data_root / "sf0.01"))
        .orderBy("doc_id")
        .collect()
    )
    assert 450 < len(manifest) < 700 and manifest[0].start == 0
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(manifest, manifest[1:])
    )
