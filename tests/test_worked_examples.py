"""Test query boundary conditions against hand-computed results on synthetic rows."""

import pytest

from speechlog.queries.registry import QUERIES
from tests.support import START_SECOND, timestamp_at, rows, write_data_folder

SECONDS_PER_DAY = 86_400
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    timestamp_at(n * SECONDS_PER_DAY).date() for n in range(4)
)
SPEECH, STUB = b"x" * 101, b"x" * 100


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return rows(
            QUERIES[query_name](spark, write_data_folder(tmp_path, **tables)), *columns
        )

    return run_query


def events(*offsets_seconds: float, tag: str = "", **fields) -> list[dict]:
    return [
        {"request_id": f"{tag}{n}", "timestamp": START_SECOND + offset, **fields}
        for n, offset in enumerate(offsets_seconds)
    ]


def make_calls(*offsets_seconds: float, **fields) -> list[dict]:
    return [
        {"call_id": n, "received_at": timestamp_at(offset), **fields}
        for n, offset in enumerate(offsets_seconds)
    ]


def make_downloads(*requests: tuple[str | None, float]) -> list[dict]:
    return [
        {"download_id": n, "name": name, "requested_at": timestamp_at(offset)}
        for n, (name, offset) in enumerate(requests)
    ]


def test_session_ends_only_when_gap_exceeds_30_minutes(answer):
    event_rows = events(0, 1_800.9, 3_601, client_ip="c", text="t", length=2)
    assert answer("client_sessions", speech_events=event_rows + event_rows[:1]) == [
        ("c", timestamp_at(0), timestamp_at(1_800), 2, 1, 4),
        ("c", timestamp_at(3_601), timestamp_at(3_601), 1, 1, 2),
    ]


def test_retry_window_includes_two_minute_boundary(answer):
    calls = make_calls(0, 120, 240.000001, client_ip="c", body="{}")
    replies = [{"call_id": 0, "audio": SPEECH}, {"call_id": 1, "audio": STUB}]
    actual = answer("retry_chains", api_calls=calls, engine_replies=replies)
    assert actual == [(0, 1, "c", timestamp_at(0), 2, 1, False)]


def test_cache_ttl_includes_one_day_boundary(answer):
    event_rows = events(
        5, SECONDS_PER_DAY + 5, 2 * SECONDS_PER_DAY + 6, text="t", processing_time=1.5
    )
    assert answer("synthesis_cache_savings", speech_events=event_rows) == [
        (MONDAY, 1, 0, 0),
        (TUESDAY, 1, 1, 1.5),
        (WEDNESDAY, 1, 0, 0),
    ]


def test_download_is_attributed_to_latest_event_as_of_request_time(answer):
    downloads = make_downloads(
        ("f.mp3", 9),
        ("f.mp3", 14),
        ("f.mp3", SECONDS_PER_DAY - 1),
        ("f.mp3", SECONDS_PER_DAY),
        ("f", 20),
    )
    event_rows = events(10, SECONDS_PER_DAY + 0.5, filename="f")
    assert answer(
        "download_conversion", speech_events=event_rows, audio_downloads=downloads
    ) == [
        (MONDAY, "en", 1, 1, 2, 4),
        (TUESDAY, "en", 1, 1, 1, 0),
    ]


def test_back_to_back_calls_do_not_overlap(answer):
    end_offsets = [10, 3_600, 7_200.000001, 7_201, 7_300]
    replies = [
        {"call_id": n, "finished_at": timestamp_at(offset)}
        for n, offset in enumerate(end_offsets)
    ]
    calls = make_calls(0, 10, 7_000, 7_200, 7_300)
    assert answer("peak_concurrency", api_calls=calls, engine_replies=replies) == [
        (timestamp_at(0), 2, 1, 3),
        (timestamp_at(3_600), 1, 1, 3),
        (timestamp_at(7_200), 2, 2, 3),
    ]


def test_surge_and_drop_threshold_is_three_times_plus_ten(answer):
    baseline_counts = [1, 1, 13, 12]
    last_day_counts = [13, 12, 1, 1]
    offsets_seconds = [
        day * SECONDS_PER_DAY + hour * 3_600
        for day, counts in enumerate([baseline_counts] * 7 + [last_day_counts])
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    actual = answer("traffic_anomalies", speech_events=events(*offsets_seconds))
    assert [flag for *_, flag in actual] == ["unknown"] * 168 + [
        "surge",
        "normal",
        "drop",
        "normal",
    ]


def test_trending_words_use_previous_calendar_day_as_baseline(answer):
    event_rows = events(0, tag="a", text="old new") + events(
        SECONDS_PER_DAY, tag="b", text="old New new"
    )
    event_rows += events(3 * SECONDS_PER_DAY, tag="c", text="new")
    assert answer("trending_words", speech_events=event_rows + event_rows[1:2]) == [
        (MONDAY, 1, "new", 1, 0, 1.2),
        (MONDAY, 2, "old", 1, 0, 1.2),
        (TUESDAY, 1, "new", 2, 1, 7 / 6),
        (THURSDAY, 1, "new", 1, 0, 1.2),
    ]


def test_typical_words_require_at_least_20_occurrences(answer):
    sad_events = events(
        0, tag="s", text="rain " * 15 + "rare " * 19, emotion_selected="sad"
    )
    calm_events = events(0, tag="c", text="rain " * 5, emotion_selected="calm")
    assert answer(
        "typical_words_by_emotion", speech_events=sad_events + sad_events + calm_events
    ) == [
        ("calm", 1, "rain", 5, 0.25),
        ("sad", 1, "rain", 15, 0.75),
    ]


def test_usage_cube_aggregates_every_grouping_set(answer):
    event_rows = events(0, voice_selection="male", length=4, speed=2.0) * 2 + events(
        0, tag="b"
    )
    actual = answer("usage_cube", speech_events=event_rows)
    assert len(actual) == 12 and actual[-1] == (7, "*", "*", "*", 3, 4, 5 / 3, 1)
    assert [row for row in actual if row[0] == 1] == [
        (1, "male", "happy", "*", 2, 4, 2, 1),
        (1, "unknown", "happy", "*", 1, None, 1, 1),
    ]


def test_clock_offsets_round_ties_upward(answer):
    local_times = [
        "02 00:07:29",
        "02 00:07:30",
        "01 23:52:30",
        "01 23:52:29",
        "02 24:00:00",
    ]
    event_rows = [
        events(0, tag=local_time, datetime=f"2026-03-{local_time}")[0]
        for local_time in local_times
    ]
    actual = answer(
        "writer_clock_offsets", "offset_minutes", "events", speech_events=event_rows
    )
    assert actual == [(-15, 1), (0, 2), (15, 1)]


def test_audio_reconciliation_reports_each_status(answer):
    logged_sizes = {"gone": "1 B", "stub": "100 B", "right": "101 B", "wrong": "101 B"}
    event_rows = [
        events(0, tag=name, filename=name, file_size=size)[0]
        for name, size in logged_sizes.items()
    ]
    event_rows += events(1, filename="wrong", file_size="102 B")
    audio_by_name = {"stub": STUB, "right": SPEECH, "wrong": SPEECH, "stray": STUB}
    files = [
        {"name": f"{name}.mp3", "content": content}
        for name, content in audio_by_name.items()
    ]
    assert answer(
        "audio_reconciliation", speech_events=event_rows, audio_files=files
    ) == [
        ("gone.mp3", 1, None, "missing"),
        ("right.mp3", 1, 101, "ok"),
        ("stray.mp3", 0, 100, "orphan"),
        ("stub.mp3", 1, 100, "unusable"),
        ("wrong.mp3", 2, 101, "size_mismatch"),
    ]


def test_rejection_share_is_relative_to_all_calls_per_client_program(answer):
    bodies = ['{"text": " "}', '{"text": ""}', "{}", '{"speed": null}']
    calls = [
        call | {"body": body} for call, body in zip(make_calls(0, 1, 2, 3), bodies)
    ]
    actual = answer(
        "call_rejections", "reason", "calls", "last_seen", "share", api_calls=calls * 2
    )
    assert actual == [
        ("bad_speed", 1, timestamp_at(3), 0.25),
        ("text_required", 2, timestamp_at(2), 0.5),
    ]


def test_setting_at_range_boundary_is_not_clamped(answer):
    speeds = [0.5, 2.0, 2.001, float("nan"), None]
    requests = [
        {"request_no": n, "submitted_at": timestamp_at(0), "speed": speed}
        for n, speed in enumerate(speeds)
    ]
    assert (MONDAY, "speed", 2, 1, 2) in answer(
        "setting_adjustments", speech_requests=requests
    )


def test_download_failures_are_classified_by_cause(answer):
    file_names = [
        "here.mp3",
        "gone.mp3",
        "gone.mp3",
        " GONE ",
        "here",
        "../x",
        "..\\y",
        ".z",
        " ",
        None,
    ]
    actual = answer(
        "download_failures",
        *("cause", "downloads", "names"),
        audio_downloads=make_downloads(*((name, 0) for name in file_names)),
        audio_files=[{"name": "here.mp3"}],
        speech_events=events(0, filename="gone") + events(0, tag="b", filename="here"),
    )
    expected = [("lost", 2, 1), ("misspelt", 2, 2), ("no_name", 2, 1), ("path", 2, 2)]
    assert actual == [*expected, ("unknown", 1, 1)]


def test_schema_drift_reports_all_fields_despite_duplicate_nested_keys(answer):
    files = [
        {
            "file_name": "f",
            "modified_at": timestamp_at(0),
            "content": '{"n": {"a": 1, "a": 2}, "text": ""}',
        }
    ]
    actual = answer(
        "event_schema_drift", "field", "json_type", "declared", event_files=files
    )
    assert actual == [("n", "object", False), ("text", "string", True)]
