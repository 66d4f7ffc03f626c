"""Tests that the exact corpus queries match their reference SQL on sample and edge-case data."""

import pytest
from pyspark.sql.types import StructType

from speechlog.llm import corpus, queries, statements
from tests.llm.made_up import generate_text
from tests.support import assert_same_rows, rows, run_sql, write_table

SQL_BY_QUERY = {
    queries.quality_ledger: statements.QUALITY_LEDGER_SQL,
    queries.near_copy_classes: statements.NEAR_DUPLICATE_CLASSES_SQL,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.page_archive: statements.PAGE_ARCHIVE_SQL,
}

NEAR_DUPLICATE_CHAIN = [(20 - n, generate_text(1, 60 + 10 * n)) for n in range(6)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Two words",
    "two\x0bWORDS",
    "É é 😀 #",
    "a b c\na b c\n\n" * 30,
]
EDGE_CASE_TABLES = {
    "documents": [
        *NEAR_DUPLICATE_CHAIN,
        NEAR_DUPLICATE_CHAIN[0],
        (20, generate_text(2, 70)),
        (None, "x"),
        *enumerate(EDGE_CASE_TEXTS),
    ],
    "benchmark": [
        (1, generate_text(1, 74)),
        (1, generate_text(1, 90)),
        (None, "two words"),
        (2, None),
    ],
    "pages": [
        (1, "u", "é"),
        *[(7, None, "é")] * 2,
        (None, "u", "é"),
        (2, "u", None),
        (3, "u", ""),
    ],
}


@pytest.fixture(scope="module", params=["samples", "awkward"])
def folder(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "samples":
        return str(data_root / "sf0.01")
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, table_rows in EDGE_CASE_TABLES.items():
        schema = StructType.fromDDL(corpus.TABLE_SCHEMAS[name])
        records = (dict(zip(schema.names, row)) for row in table_rows)
        write_table(data_dir / f"{name}.parquet", schema, records)
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    columns, expected = run_sql(folder, SQL_BY_QUERY[query], tables=EDGE_CASE_TABLES)
    result_df = query(spark, folder)
    assert result_df.columns == columns and expected
    assert_same_rows(rows(result_df), expected)
