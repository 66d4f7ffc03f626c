"""Regression tests for physical plan properties whose impact only shows at scale."""

import re

import pytest

from speechlog.queries.registry import QUERIES

NARROW_QUERIES = [
    "normalize_requests",
    "control_labels",
    "project_events",
    "read_event_files",
]
REPORT_QUERIES = [
    "activity_feed",
    "apply_emotion",
    "arrival_lateness",
    "build_events",
    "client_sessions",
    "download_conversion",
    "filename_collisions",
    "peak_concurrency",
    "resolve_voice",
    "retry_chains",
    "synthesis_cache_savings",
]


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(name):
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_narrow_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan(name)
    )


@pytest.mark.parametrize("name", ["dashboard_refresh", "usage_cube", "request_summary"])
def test_dashboard_queries_scan_once_and_prune_text_column(plan, name):
    [columns] = re.findall("ReadSchema: (.*)", plan(name))
    assert "text:" not in columns


@pytest.mark.parametrize("name", ["trending_words", "legacy_activity_feed"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), 10, Partial", plan(name))


def test_build_events_does_not_shuffle_audio_or_reparse_json(plan):
    plan_text = plan("build_events")
    exchanges = re.findall(r"\) (?:Broadcast)?Exchange\nInput.*", plan_text)
    assert exchanges and not any(
        re.search("audio#|content#", columns) for columns in exchanges
    )
    assert plan_text.count("from_json(") == 2


def test_recent_events_pushes_down_timestamp_filter(plan):
    assert "GreaterThanOrEqual(timestamp" in plan("recent_events")


@pytest.mark.parametrize("name", ["trending_words", "typical_words_by_emotion"])
def test_text_is_shuffled_only_for_duplicate_events(plan, name):
    plan_text = plan(name)
    text_exchanges = [
        op for op in re.findall(r"\) Exchange\nInput.*", plan_text) if "text#" in op
    ]
    assert len(text_exchanges) == 1
    assert re.search(
        r"Exchange.*\n.*HashAggregate.*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi",
        plan_text,
    )
