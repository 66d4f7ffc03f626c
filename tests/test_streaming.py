"""Test streaming jobs across micro-batches, restarts and replays. Malformed input is synthetic."""

import json
import os
import signal
import threading
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from speechlog import schemas
from speechlog.jobs.event_store import merge_event_files
from speechlog.jobs.synthesis import run_bulk_synthesis
from speechlog.operators.incidents import INCIDENT
from speechlog.queries.statements import get_query_sql
from speechlog.queries.streams import stream_console_report
from speechlog.session import session_settings
from speechlog.sources.datasets import watch_table
from speechlog.sources.events import stream_events, write_events
from speechlog.sources.folders import watch_event_lines
from speechlog.sources.tables import AppendTable, KeyedTable, SnapshotTable
from speechlog.streaming import calls, intake, reports, summaries
from speechlog.streaming.runner import RunOptions, checkpoint_folder
from speechlog.streaming.sinks import ConsoleSink, TableSink, TranscriptSink
from tests.awkward import STYLES, write_edge_case_tables
from tests.support import (
    START_SECOND,
    timestamp_at,
    create_df,
    recording_engine,
    rows,
    run_sql,
    fail_at_commit,
    write_files,
    write_table,
)

DRAIN_OPTIONS = RunOptions(drain=True, settings={"spark.sql.shuffle.partitions": "2"})


class StreamInputFolder:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._folder, self._schema = folder, schema
        self.stream = watch_table(spark, str(folder), schema)

    def deliver(self, *records):
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        write_table(self._folder / file_name, self._schema, records)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def drain(output):
    def run(start_job, *args, **kwargs):
        job = start_job(*args, output=output, options=DRAIN_OPTIONS, **kwargs)
        job.wait()
        return job

    return run


@pytest.fixture
def events(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "events", schemas.STORED_EVENT)


@pytest.fixture
def incoming_calls(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "calls", schemas.CALL)


def event(request_id, offset_seconds, delay=0, **fields):
    timestamps = {
        "timestamp": START_SECOND + offset_seconds,
        "arrived_at": timestamp_at(offset_seconds + delay),
    }
    return {"request_id": request_id, **timestamps, **fields}


def make_call(call_id, offset_seconds, client_ip="192.0.2.1"):
    return {
        "call_id": call_id,
        "received_at": timestamp_at(offset_seconds),
        "client_ip": client_ip,
    }


def read_state_store(spark, output, query_name, **options):
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(checkpoint_folder(output, query_name))
    )


def test_late_event_updates_only_its_own_minute_window(spark, events, drain, output):
    events.deliver(event("a", 59.999, length=10), event("b", 60), event("c", 7_200))
    drain(reports.start_minute_metrics, events.stream)
    events.deliver(event("late", 0, length=20), {"request_id": "undated"})
    metrics_df = drain(reports.start_minute_metrics, events.stream).result()
    actual = rows(metrics_df, "window_start", "requests_per_minute", "avg_text_length")
    assert actual == [
        (timestamp_at(0), 2, 15.0),
        (timestamp_at(60), 1, None),
        (timestamp_at(7_200), 1, None),
    ]
    assert spark.read.parquet(f"{output}/minute/changes/commit=1").count() == 1


@pytest.mark.parametrize("written", [False, True])
def test_replayed_batch_is_counted_once(events, drain, written):
    events.deliver(event("a", 0, text="one two two"))
    with fail_at_commit("changes", 0, written), pytest.raises(StreamingQueryException):
        drain(reports.start_word_frequency, events.stream)
    events.deliver(event("b", 1, text="two"))
    counts_df = drain(reports.start_word_frequency, events.stream).result()
    assert rows(counts_df) == [("one", 1), ("two", 3)]


@pytest.mark.parametrize("table", ["tallies", "recent", "document"])
def test_live_snapshot_recovers_from_failure_after_any_write(events, drain, table):
    events.deliver(event("a", 5, length=1))
    drain(summaries.start_live_snapshot, events.stream)
    events.deliver(event("a", 5, length=1), event("b", 1, length=4))
    with fail_at_commit(table, 1, written=True), pytest.raises(StreamingQueryException):
        drain(summaries.start_live_snapshot, events.stream)
    restarted_job = drain(summaries.start_live_snapshot, events.stream)
    actual = dict(rows(restarted_job.result(), "item", "value"))
    assert (actual["total_requests"], actual["avg_text_length"]) == (3, 2)
    assert (actual["a"], actual["b"]) == (1, 2)


def test_punctual_metrics_quarantine_late_events_and_evict_closed_windows(
    spark, events, drain, output
):
    events.deliver(event("early", 1_200, delay=-600), event("late", -1, delay=601))
    drain(reports.start_punctual_metrics, events.stream)
    duplicate = event("early", 1_200, delay=-600)
    events.deliver(event("just", 0, delay=600), duplicate, event("last", 9_000))
    metrics_df = drain(reports.start_punctual_metrics, events.stream).result()
    actual = rows(metrics_df, "window_start", "requests_per_minute")
    assert actual == [
        (timestamp_at(0), 1),
        (timestamp_at(1_200), 1),
        (timestamp_at(9_000), 1),
    ]
    assert rows(AppendTable(spark, f"{output}/set_aside").read(), "request_id") == [
        ("late",)
    ]
    assert [
        read_state_store(spark, output, "minute", operatorId=n).count() for n in (0, 1)
    ] == [1, 1]


def test_heavy_hitter_state_is_bounded(spark, events, drain, output):
    letters = "abcdefghijklmnopqrstuvwxyz"
    for prefix, common_count in [("x", 0), ("y", 100), ("z", 200)]:
        rare_words = " ".join(
            prefix + first + second for first in letters for second in letters
        )
        events.deliver(event(prefix, 0, text=rare_words + " common" * common_count))
        job = drain(summaries.start_heavy_words, events.stream, one_in=10)
    [(word, estimate, total)] = rows(job.result())
    assert (word, total) == ("common", 3 * 776) and 300 - total / 40 <= estimate <= 300
    assert spark.read.parquet(f"{output}/counters/snapshot=2").count() <= 40


def test_sessions_span_restarts_and_are_evicted_when_closed(
    spark, incoming_calls, drain, output
):
    incoming_calls.deliver(make_call(1, 0), make_call(2, 1_800, "192.0.2.2"))
    drain(calls.start_client_sessions, incoming_calls.stream)
    incoming_calls.deliver(
        make_call(2, 1_800, "192.0.2.2"), make_call(3, 1_800), make_call(4, 9_000)
    )
    sessions_df = drain(calls.start_client_sessions, incoming_calls.stream).result()
    assert rows(sessions_df) == [
        ("192.0.2.1", timestamp_at(0), timestamp_at(1_800), 2),
        ("192.0.2.1", timestamp_at(9_000), timestamp_at(9_000), 1),
        ("192.0.2.2", timestamp_at(1_800), timestamp_at(1_800), 1),
    ]
    assert AppendTable(spark, f"{output}/sessions").read().count() == 2
    assert read_state_store(spark, output, "sessions").count() == 1


def test_pending_calls_persist_across_restarts(
    spark, incoming_calls, drain, output, tmp_path
):
    replies = StreamInputFolder(spark, tmp_path / "replies", schemas.REPLY)
    run_job = partial(
        drain, calls.start_reply_matching, incoming_calls.stream, replies.stream
    )
    incoming_calls.deliver(make_call(1, 0), make_call(2, 0))
    assert rows(run_job().result(), "outcome") == [("unanswered",), ("unanswered",)]

    incoming_calls.deliver(make_call(2, 0), make_call(3, 1_000))
    replies.deliver(
        {"call_id": 1, "finished_at": timestamp_at(120), "audio": b"x" * 101},
        {"call_id": 2, "finished_at": timestamp_at(120.000001), "audio": b"x" * 101},
        {"call_id": 3, "finished_at": timestamp_at(999), "error": "refused"},
    )
    actual = rows(run_job().result())
    assert actual == [
        (1, "served", 120_000_000),
        (2, "unanswered", None),
        (3, "failed", -1_000_000),
    ]
    assert rows(read_state_store(spark, output, "outcomes"), "value.call_id") == [(3,)]


def test_calls_wait_for_lagging_reply_stream(spark, incoming_calls, drain, tmp_path):
    replies = StreamInputFolder(spark, tmp_path / "replies", schemas.REPLY)
    run_job = partial(
        drain, calls.start_reply_matching, incoming_calls.stream, replies.stream
    )
    incoming_calls.deliver(make_call(1, 10), make_call(2, 86_400))
    replies.deliver({"call_id": 0, "finished_at": timestamp_at(0)})
    run_job()
    replies.deliver({"call_id": 1, "finished_at": timestamp_at(11)})
    assert rows(run_job().result(), "call_id", "outcome") == [
        (1, "failed"),
        (2, "unanswered"),
    ]


def test_incident_opens_updates_and_closes_across_restarts(
    spark, incoming_calls, drain, output, tmp_path
):
    replies = StreamInputFolder(spark, tmp_path / "replies", schemas.REPLY)
    run_job = partial(
        drain, calls.start_host_incidents, incoming_calls.stream, replies.stream
    )
    incidents_table = KeyedTable(
        spark, f"{output}/incidents", INCIDENT, ["first_call_id"]
    )

    def write_batch(*offsets, served=()):
        """Write calls to one host, then a served call to another to advance the watermark."""
        host_by_offset = dict.fromkeys(offsets, "h") | {offsets[-1] + 900: "other"}
        valid_fields = {"body": '{"text": "hi"}'}
        incoming_calls.deliver(
            *(
                make_call(n, n) | valid_fields | {"hostname": host}
                for n, host in host_by_offset.items()
            )
        )
        reply_offsets = [*served, offsets[-1] + 900]
        replies.deliver(
            *(
                {"call_id": n, "finished_at": timestamp_at(n), "audio": b"x" * 101}
                for n in reply_offsets
            )
        )

    write_batch(0, 1)
    assert rows(run_job().result()) == []
    write_batch(1_000, 1_001)
    with fail_at_commit("incidents/changes", 3, written=True), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    assert (
        rows(run_job().result())
        == rows(incidents_table.read())
        == [("h", 0, timestamp_at(0), timestamp_at(1_000), None, 4)]
    )
    write_batch(5, 2_000, 2_001, 2_002, served=[2_001])
    assert (
        rows(run_job().result())
        == rows(incidents_table.read())
        == [("h", 0, timestamp_at(0), timestamp_at(1_000), timestamp_at(2_001), 5)]
    )
    assert rows(spark.read.parquet(f"{output}/set_aside"), "call_id") == [(5,)]


def test_incident_detection_buffers_call_outcomes_without_reading_history(
    spark, incoming_calls, drain, output, tmp_path, monkeypatch
):
    replies = StreamInputFolder(spark, tmp_path / "replies", schemas.REPLY)
    run_job = partial(
        drain, calls.start_host_incidents, incoming_calls.stream, replies.stream
    )
    incidents_table = KeyedTable(
        spark, f"{output}/incidents", INCIDENT, ["first_call_id"]
    )
    buffer_table = SnapshotTable(spark, f"{output}/held")
    monkeypatch.delattr(AppendTable, "read")

    def write_batch(*failed, served):
        valid_fields = {"body": '{"text": "hi"}', "hostname": "h"}
        incoming_calls.deliver(
            *(make_call(n, n) | valid_fields for n in (*failed, served))
        )
        replies.deliver(
            {
                "call_id": served,
                "finished_at": timestamp_at(served),
                "audio": b"x" * 101,
            }
        )

    write_batch(0, 1, 2, served=250)
    run_job()
    assert (
        rows(buffer_table.read(), "call_id") == [(0,), (1,), (2,)]
        and rows(incidents_table.read()) == []
    )
    write_batch(served=1_000)
    with fail_at_commit("held", 3), pytest.raises(StreamingQueryException):
        run_job()
    run_job()
    assert (
        rows(incidents_table.read())
        == [("h", 0, timestamp_at(0), timestamp_at(2), timestamp_at(250), 3)]
        and rows(buffer_table.read()) == []
    )


def test_rate_alert_is_upserted_without_duplicates(incoming_calls, drain):
    run_job = partial(drain, calls.start_rate_alerts, incoming_calls.stream, limit=2)
    incoming_calls.deliver(
        make_call(1, 30), make_call(2, 40), make_call(2, 40), make_call(9, 86_400)
    )
    assert rows(run_job().result()) == []
    incoming_calls.deliver(make_call(3, 50))
    with fail_at_commit("alerts/changes", 1), pytest.raises(StreamingQueryException):
        run_job()
    assert rows(run_job().result(), "calls", "exceeded_at") == [(3, timestamp_at(50))]
    incoming_calls.deliver(make_call(1, 30), make_call(4, 10))
    assert rows(run_job().result(), "calls", "exceeded_at") == [(4, timestamp_at(40))]


def test_streamed_requests_are_synthesized_and_logged_once(
    spark, drain, output, tmp_path
):
    requests = StreamInputFolder(spark, tmp_path / "queue", schemas.REQUEST)
    engine, get_engine_calls = recording_engine(tmp_path)
    styles_df = create_df(spark, schemas.EMOTION_STYLE, STYLES)
    run_job = partial(drain, intake.start_synthesis, requests.stream, styles_df, engine)
    requests.deliver(
        {"request_no": 1, "text": "one"}, {"request_no": 2, "text": "raise"}
    )
    with fail_at_commit("events", 0, written=True), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    requests.deliver({"request_no": 3, "text": "three"}, {"request_no": 4})
    assert rows(run_job().result(), "request_no", "text") == [(1, "one"), (3, "three")]
    assert len(get_engine_calls()) == 3
    responses_df = AppendTable(spark, f"{output}/responses").read()
    assert rows(responses_df, "request_no", "status") == [
        (1, 200),
        (2, 500),
        (3, 200),
        (4, 400),
    ]


def test_landing_deduplicates_event_files_keeping_first_occurrence(
    spark, drain, output, tmp_path
):
    duplicate_lines = [
        json.dumps({"request_id": "a", "length": length}) for length in range(1, 500)
    ]
    input_dir = write_files(
        tmp_path / "files", {"1.txt": "\n".join([*duplicate_lines, "", '{"cut'])}
    )
    line_stream = watch_event_lines(spark, input_dir)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        drain(intake.start_event_landing, line_stream)
    write_files(
        tmp_path / "files", {"2.json": '{"request_id": "a"}\n{"request_id": "b"}\n{}'}
    )
    landed_df = drain(intake.start_event_landing, line_stream).result()
    actual = rows(landed_df, "request_id", "source_file", "length")
    assert actual == [("a", "1.txt", 1), ("b", "2.json", None)]
    quarantined_df = AppendTable(spark, f"{output}/quarantined_lines").read()
    assert rows(quarantined_df, "source_file", "line") == [
        ("1.txt", '{"cut'),
        ("2.json", "{}"),
    ]

    event_stream = stream_events(spark, f"{output}/events.parquet")
    histogram_df = drain(reports.start_length_distribution, event_stream).result()
    assert rows(histogram_df) == [(0, 1), (None, 1)]


def test_transcript_sink_prints_and_stores_each_trigger(
    spark, drain, output, tmp_path, capsys
):
    text = " ".join(letter * 3 for letter in "abcdefghijkl") + " zzz zzz"
    store_path = str(tmp_path / "store")
    write_events(
        create_df(spark, schemas.EVENT, [event("a", 0, text=text, length=55)]),
        store_path,
    )
    job = drain(
        reports.start_analytics,
        stream_events(spark, store_path),
        sink=TranscriptSink(output),
    )
    word_counts = dict(rows(job.result("word"), "word", "frequency"))
    assert word_counts == {"zzz": 2} | {letter * 3: 1 for letter in "abcdefghi"}
    assert rows(job.result("length"), "length_bucket", "count", "trigger") == [
        (1, 1, 0)
    ]
    stdout = capsys.readouterr().out
    assert all(
        part in stdout for part in ("zzz", "length_bucket", "requests_per_minute")
    )


def test_final_console_report_matches_reference_sql(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=6)
    _, reference_rows = run_sql(data_dir, get_query_sql("stream_analytics"))
    top_words = sorted(
        (-total, item) for report, item, total, *_ in reference_rows if report == "word"
    )[:10]
    expected = {
        (report, item): total
        for report, item, total, *_ in reference_rows
        if report != "word"
    }
    expected |= {("word", word): -negated_total for negated_total, word in top_words}

    emitted_rows = rows(
        stream_console_report(spark, data_dir), "trigger", "report", "item", "total"
    )
    assert {trigger for trigger, *_ in emitted_rows} == {0, 1, 2}
    # Minute windows are emitted only on change; word and length reports are replaced each trigger.
    current_rows = [
        row[1:] for row in emitted_rows if row[0] == 2 or row[1] == "minute"
    ]
    assert {(report, item): total for report, item, total in current_rows} == expected


def test_all_reports_use_console_sink_by_default(spark, drain, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "files", {"a.json": '{"timestamp": 61, "text": "one"}'}
    )
    drain(reports.start_analytics, stream_events(spark, input_dir))
    sections = [
        section.strip().splitlines()
        for section in capsys.readouterr().out.strip().split("\n\n")
    ]
    row_counts = {title: len(lines) for title, _, *lines in sections}
    assert row_counts == {
        f"{name}, trigger 0": 1 for name in ("minute", "word", "length")
    }


@pytest.mark.parametrize("sink", [lambda _: ConsoleSink(), TranscriptSink])
def test_every_updated_minute_window_is_printed(events, drain, output, capsys, sink):
    events.deliver(*(event(str(n), 60 * n, length=1_000 + n) for n in range(300)))
    drain(reports.start_reports, [reports.minute_report(events.stream)], sink(output))
    stdout = capsys.readouterr().out
    assert all(f" {1_000 + n}.0 " in stdout for n in range(300))


def test_ingests_month_old_files_and_warns_about_hidden_files(
    spark, drain, output, tmp_path
):
    input_dir = write_files(
        tmp_path / "files", {"a.json": '{"request_id": "a"}', "_x.json": "{}"}
    )
    with pytest.warns(UserWarning, match="1 hidden files .*/_x.json"):
        line_stream = watch_event_lines(spark, input_dir)
        event_stream = stream_events(spark, input_dir)
    drain(intake.start_event_landing, line_stream)
    drain(reports.start_length_distribution, event_stream)
    write_files(tmp_path / "files", {"restored.json": '{"request_id": "old"}'})
    os.utime(tmp_path / "files/restored.json", (time.time() - 31 * 86_400,) * 2)
    assert rows(
        drain(intake.start_event_landing, line_stream).result(), "request_id"
    ) == [("a",), ("old",)]
    assert rows(drain(reports.start_length_distribution, event_stream).result()) == [
        (None, 2)
    ]


def test_landing_resumes_after_batch_merge_and_removes_intermediate_tables(
    spark, drain, output, tmp_path
):
    table_path = write_table(
        tmp_path / "stored.parquet", schemas.STORED_EVENT, [event("stored", 0)]
    )
    input_dir = write_files(tmp_path / "files", {"1.json": '{"request_id": "merged"}'})
    merge_event_files(spark, table_path, input_dir, output)
    paths_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())

    write_files(
        tmp_path / "files", {"2.json": '{"request_id": "streamed"}\noops\noops'}
    )
    run_job = partial(
        drain, intake.start_event_landing, watch_event_lines(spark, input_dir)
    )
    with fail_at_commit("events.parquet", 2, written=True), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    assert rows(run_job().result(), "request_id") == [
        ("merged",),
        ("stored",),
        ("streamed",),
    ]
    assert (
        rows(AppendTable(spark, f"{output}/quarantined_lines").read(), "line")
        == [("oops",)] * 2
    )
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == paths_before


def test_streaming_synthesis_resumes_after_bulk_run(spark, drain, output, tmp_path):
    requests = StreamInputFolder(spark, tmp_path / "queue", schemas.REQUEST)
    engine, get_engine_calls = recording_engine(tmp_path)
    styles_path = write_table(
        tmp_path / "styles.parquet", schemas.EMOTION_STYLE, STYLES
    )
    requests.deliver({"request_no": 1, "text": "bulk"})
    run_bulk_synthesis(spark, str(tmp_path / "queue"), styles_path, output, engine)

    requests.deliver({"request_no": 2, "text": "streamed"})
    run_job = partial(
        drain,
        intake.start_synthesis,
        requests.stream,
        spark.read.parquet(styles_path),
        engine,
    )
    with fail_at_commit("responses", 1, written=True), pytest.raises(
        StreamingQueryException
    ):
        run_job()
    assert rows(run_job().result(), "text", "size_bytes") == [
        ("bulk", 250),
        ("streamed", 250),
    ]
    assert len(get_engine_calls()) == 2


def test_late_calls_and_replies_are_quarantined(spark, incoming_calls, tmp_path):
    replies = StreamInputFolder(spark, tmp_path / "replies", schemas.REPLY)

    def run_jobs():
        sessions_job = calls.start_client_sessions(
            incoming_calls.stream, str(tmp_path / "visits"), DRAIN_OPTIONS
        )
        sessions_job.wait()
        streams = incoming_calls.stream, replies.stream
        calls.start_reply_matching(
            *streams, str(tmp_path / "matches"), DRAIN_OPTIONS
        ).wait()
        return sessions_job.result()

    incoming_calls.deliver(make_call(1, 0), make_call(2, 600))
    replies.deliver({"call_id": 2, "finished_at": timestamp_at(601)})
    run_jobs()
    incoming_calls.deliver(make_call(3, 300), make_call(4, 541))
    replies.deliver({"call_id": 1, "finished_at": timestamp_at(1)})
    assert rows(run_jobs(), "calls") == [(3,)]
    assert rows(spark.read.parquet(str(tmp_path / "visits/set_aside")), "call_id") == [
        (3,)
    ]
    late_df = spark.read.parquet(str(tmp_path / "matches/set_aside"))
    assert rows(late_df, "call_id", "kind") == [(1, "reply"), (3, "call")]


def test_job_stops_all_queries_when_one_terminates(spark, output, tmp_path):
    input_dir = write_files(tmp_path / "files", {"a.json": json.dumps({"length": 120})})
    options = RunOptions(interval="100 milliseconds", settings=DRAIN_OPTIONS.settings)
    job = reports.start_analytics(
        stream_events(spark, input_dir), output, options, TableSink(output)
    )
    deadline = time.monotonic() + 60
    while job.result("length").isEmpty() and time.monotonic() < deadline:
        time.sleep(0.2)
    job.queries[1].stop()
    job.wait()
    assert not any(query.isActive for query in job.queries)
    assert rows(job.result("length")) == [(2, 1)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_sigint_stops_all_queries(spark, output, tmp_path):
    job = reports.start_analytics(
        stream_events(spark, write_files(tmp_path / "files", {})), output
    )
    threading.Timer(2, os.kill, [os.getpid(), signal.SIGINT]).start()
    with pytest.raises(KeyboardInterrupt):
        job.wait()
    assert not any(query.isActive for query in job.queries)
