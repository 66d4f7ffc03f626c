"""Regression tests for corpus query plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from speechlog.llm import queries
from speechlog.plans import broadcasting
from speechlog.session import session_settings
from tests.support import rows


@pytest.fixture
def plans(spark, data_root, monkeypatch, capsys):
    """Return a function that captures the plans of a query and all its intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain("formatted")
        original_write(writer, path)

    def capture_plans(query) -> str:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput.*", plan)


@pytest.mark.parametrize(
    "query", [queries.chat_perspectives, queries.benchmark_contamination]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(plans, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|CartesianProduct|NestedLoopJoin", plans(query)
    )


def test_quality_ledger_uses_one_udf_pass_and_no_shuffle(plans):
    plan = plans(queries.quality_ledger)
    assert not find_shuffles(plan) and len(re.findall(r"\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.chat_perspectives,
        queries.page_archive,
        queries.near_copy_classes,
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, data_root, monkeypatch, query
):
    data_dir = str(data_root / "sf0.001")
    expected = rows(query(spark, data_dir))
    monkeypatch.setattr(broadcasting, "BROADCAST_LIMIT_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(query(spark, data_dir)) == expected
