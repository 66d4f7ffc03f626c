"""Test that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from speechlog.queries.registry import QUERIES
from speechlog.queries.statements import list_sql_queries, get_query_sql
from tests.awkward import STYLES, VOICES, write_edge_case_tables
from tests.support import assert_same_rows, rows, run_sql, write_data_folder


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        return write_edge_case_tables(folder, seed=1)
    return write_data_folder(folder, emotion_styles=STYLES, host_voices=VOICES)


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    """Run the selected queries concurrently, since one small query leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, rows(result_df)

    tests = [item for item in request.session.items if "answers" in item.fixturenames]
    query_names = sorted({test.callspec.params["name"] for test in tests})
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(answers, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, get_query_sql(name))
    actual_columns, actual_rows = answers[name].result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
