"""Tests that approximate queries stay within their documented error bounds."""

import bisect
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from speechlog.queries.registry import QUERIES
from speechlog.queries.statements import get_query_sql
from tests.awkward import write_edge_case_tables
from tests.support import read_records, rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=4)


@pytest.fixture(scope="module")
def dated_events(data_dir):
    return [
        (datetime.fromtimestamp(int(event["timestamp"]), UTC).date(), event)
        for event in read_records(data_dir, "speech_events")
        if event["timestamp"] is not None
    ]


def test_distinct_counts_are_within_three_percent(spark, data_dir, dated_events):
    actual = rows(QUERIES["approx_daily_distincts"](spark, data_dir))
    assert [row[0] for row in actual] == sorted({day for day, _ in dated_events})
    for end_day, *estimates in actual:
        exact = [
            len(
                {
                    e[field]
                    for day, e in dated_events
                    if 0 <= (end_day - day).days < span
                }
                - {None}
            )
            for span in (1, 7)
            for field in ("text", "client_ip")
        ]
        assert estimates == pytest.approx(exact, rel=0.03)


def test_percentiles_are_within_rank_error_bound(spark, data_dir, dated_events):
    groups = defaultdict(list)
    for day, event in dated_events:
        if (seconds := event["processing_time"] or 0) > 0:
            bisect.insort(groups[day, event["voice_provider"] or "unknown"], seconds)
    actual = rows(QUERIES["approx_latency_percentiles"](spark, data_dir))
    for (group, times), row in zip(sorted(groups.items()), actual, strict=True):
        assert row[:3] == (*group, len(times))
        tolerance = 0.001 * len(times) + 1
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            first = bisect.bisect_left(times, value) + 1
            last = bisect.bisect_right(times, value)
            assert (
                first <= last
                and first - tolerance <= quantile * len(times) <= last + tolerance
            )


def test_heavy_hitters_are_complete_and_within_error_bound(spark, data_dir):
    exact = dict(run_sql(data_dir, get_query_sql("stream_word_frequency"))[1])
    total = sum(exact.values())
    actual = rows(QUERIES["approx_heavy_words"](spark, data_dir))
    assert {word for word, freq in exact.items() if freq > total / 1_000} <= {
        r[0] for r in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total and exact[word] >= total / 2_000
        assert 0 <= exact[word] - estimate <= total / 4_000
