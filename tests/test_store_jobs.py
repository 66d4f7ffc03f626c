"""Test snapshot and maintenance job output, including after interruptions and reruns.

Malformed input is synthetic.
"""

import json
import re
from functools import partial
from pathlib import Path

import pytest

from speechlog import schemas
from speechlog.jobs import audio_store, event_store, rollups, snapshots
from speechlog.jobs.erasure import erase_clients
from speechlog.operators.audio_store import plan_retention
from speechlog.operators.snapshot import breakdown
from speechlog.plans import broadcasting
from speechlog.session import session_settings
from speechlog.sources.datasets import read_table
from speechlog.sources.folders import read_audio
from speechlog.sources.tables import AppendTable, SnapshotTable
from tests.support import (
    START_SECOND,
    timestamp_at,
    create_df,
    rows,
    fail_at_commit,
    write_data_folder,
    write_files,
    write_table,
)

SECONDS_PER_DAY = 86_400


def read_json_documents(folder):
    files = Path(folder).glob("snapshot=*/*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def make_stored_event(request_id, event_day, arrival_day, **fields):
    timestamps = {
        "timestamp": START_SECOND + event_day * SECONDS_PER_DAY,
        "arrived_at": timestamp_at(arrival_day * SECONDS_PER_DAY),
    }
    return {"request_id": request_id, **timestamps, **fields}


def test_publish_snapshot_writes_expected_document(spark, tmp_path):
    speeds = [1.0, 1.5, 2.0, 0.5, 1.9, 2.0, 2.0, 2.0, 2.0, 2.0, 1.0]
    events = [
        {
            "timestamp": 10.0 + index,
            "length": index,
            "speed": speed,
            "voice_selection": "male",
        }
        for index, speed in enumerate(speeds)
    ]
    events.append({"text": "undated", "language_selected": "te"})
    files = {f"{index}.json": json.dumps(event) for index, event in enumerate(events)}
    folder = write_files(tmp_path / "events", files | {"cut.json": "{"})
    store = snapshots.publish_snapshot(spark, folder, str(tmp_path / "out"))
    assert read_json_documents(store.document.path) == [
        {
            "success": True,
            "total_requests": 12,
            "avg_text_length": 5.0,
            "avg_speed": 1.57,
            "avg_pitch": 1.0,
            "voice_breakdown": {"male": 11, "unknown": 1},
            "emotion_breakdown": {"happy": 12},
            "language_breakdown": {"en": 11, "te": 1},
            "events": events[10:0:-1],
        }
    ]
    assert rows(breakdown(store.tallies.read(), "language")) == [("en", 11), ("te", 1)]


@pytest.mark.parametrize("files", [None, {}, {"cut.json": "{"}])
def test_publish_snapshot_handles_no_events(spark, tmp_path, files):
    folder = (
        str(tmp_path / "events")
        if files is None
        else write_files(tmp_path / "events", files)
    )
    store = snapshots.publish_snapshot(spark, folder, str(tmp_path / "out"))
    empty_breakdowns = {
        f"{name}_breakdown": {} for name in ("voice", "emotion", "language")
    }
    assert read_json_documents(store.document.path) == [
        {
            "success": True,
            "total_requests": 0,
            "avg_text_length": 0,
            "events": [],
            **empty_breakdowns,
        }
    ]


def test_publishes_snapshot_or_error_for_each_log(spark, tmp_path):
    events = [{"timestamp": float(-index), "length": index} for index in range(12)]
    logs = {
        "good": "\n\n".join(map(json.dumps, events)),
        "bad": "{}\nrestarted\n[]",
        "void": "",
    }
    folder = write_files(tmp_path / "logs", logs)
    for path in (folder, f"{folder}/missing"):
        snapshots.publish_log_snapshots(spark, path, str(tmp_path / "out"))
    actual = {
        doc.pop("log_name"): doc
        for doc in read_json_documents(tmp_path / "out/documents")
    }
    empty_doc = {
        "success": True,
        "total_requests": 0,
        "avg_text_length": 0,
        "events": [],
    }
    assert actual == {
        "good": empty_doc
        | {"total_requests": 12, "avg_text_length": 5.5, "events": events[2:]},
        "bad": {"success": False, "error": "line 2 is not a JSON object"},
        "void": empty_doc,
        "missing": empty_doc,
    }


def test_import_rejects_malformed_log_but_migration_keeps_valid_lines(spark, tmp_path):
    folder = write_files(
        tmp_path / "logs", {"a": '{"text": "hi"}\nrestarted\n', "b": "\n{}\n"}
    )
    imported_df = event_store.import_logs(spark, folder, str(tmp_path / "import"))
    assert rows(imported_df, "log_name", "position", "line_no") == [("b", 1, 2)]
    assert rows(SnapshotTable(spark, str(tmp_path / "import/rejected")).read()) == [
        ("a", 2)
    ]

    event_store.migrate_logs(spark, folder, str(tmp_path / "out"))
    write_files(tmp_path / "logs", {"b": '\n{}\n{"request_id": "new"}\n'})
    events_df, quarantine_df = event_store.migrate_logs(
        spark, folder, str(tmp_path / "out")
    )
    assert rows(events_df, "request_id", "length") == [
        ("a:1", 2),
        ("b:2", None),
        ("new", None),
    ]
    assert rows(quarantine_df) == [("a", 2, "restarted")]


def test_interrupted_merge_can_be_retried(spark, tmp_path):
    existing = make_stored_event("kept", 0, 0, text="stored")
    events_path = write_table(
        tmp_path / "events.parquet", schemas.STORED_EVENT, [existing, existing]
    )
    files = {
        "edited.json": '{"request_id": "kept", "text": "edited"}',
        "new.json": '{"request_id": "new", "text": "logged"}',
        "anonymous.json": '{"request_id": 7}',
        "empty.json": "",
    }
    folder = write_files(tmp_path / "files", files)
    output = str(tmp_path / "out")
    merge = partial(event_store.merge_event_files, spark, events_path, folder, output)
    with fail_at_commit("events.parquet", commit=1), pytest.raises(InterruptedError):
        merge()
    assert rows(AppendTable(spark, f"{output}/events.parquet").read(), "text") == [
        ("stored",)
    ]

    for _ in range(2):
        assert rows(merge(), "text", "source_file") == [
            ("logged", "new.json"),
            ("stored", None),
        ]
    assert rows(
        AppendTable(spark, f"{output}/quarantine").read(), "content", "reason"
    ) == [
        ("", "empty"),
        ('{"request_id": 7}', "no_request_id"),
    ]


def test_compaction_writes_one_file_per_small_day_partition(spark, tmp_path):
    events = [make_stored_event(f"id{index}", index % 2, 3) for index in range(40)]
    events.append({"request_id": "undated", "arrived_at": timestamp_at(0)})
    events_path = write_table(
        tmp_path / "events.parquet", schemas.STORED_EVENT, events * 2
    )
    for _ in range(2):
        event_store.compact_events(spark, events_path, str(tmp_path / "out"))
    compacted_df = read_table(spark, str(tmp_path / "out"), schemas.STORED_EVENT)
    assert rows(compacted_df) == rows(
        read_table(spark, events_path, schemas.STORED_EVENT).distinct()
    )
    partitions = sorted(Path(file).parent.name for file in compacted_df.inputFiles())
    assert partitions == ["day=2026-03-02", "day=2026-03-03", "day=undated"]


def test_quality_check_writes_invalid_events_with_violated_rules(spark, tmp_path):
    valid = make_stored_event("sound", 0, 0, text="hi", length=2, filename="clip")
    invalid = valid | {"request_id": "odd", "length": 3, "volume": 101}
    events_path = write_table(
        tmp_path / "events.parquet", schemas.STORED_EVENT, [valid, invalid, invalid]
    )
    event_store.check_event_quality(spark, events_path, str(tmp_path / "out"))
    violations_df = SnapshotTable(spark, str(tmp_path / "out/offenders")).read()
    violated_rules = ["repeated_row", "length_mismatch", "control_out_of_range"]
    assert rows(violations_df, "request_id", "broken_rules") == [
        ("odd", violated_rules)
    ]


def test_daily_usage_resumes_and_includes_late_arriving_events(spark, tmp_path):
    folder = tmp_path / "events"
    output = tmp_path / "out"
    first_batch = [
        make_stored_event("a", 0, 0),
        make_stored_event("a", 0, 0),
        make_stored_event("b", 1, 1),
    ]
    write_table(folder / "1.parquet", schemas.STORED_EVENT, first_batch)
    update = partial(rollups.update_daily_usage, spark, str(folder), str(output))
    with fail_at_commit("changes", commit=1), pytest.raises(InterruptedError):
        update()
    for _ in range(2):
        assert [count for _, count in rows(update(), "day", "requests")] == [1, 1]

    write_table(
        folder / "2.parquet", schemas.STORED_EVENT, [make_stored_event("late", 0, 1.5)]
    )
    assert [count for _, count in rows(update(), "day", "requests")] == [2, 1]
    latest_commit_df = spark.read.parquet(
        str(max((output / "changes").glob("commit=*")))
    )
    assert rows(latest_commit_df, "day") == [(timestamp_at(0).date(),)]

    backdated = [
        make_stored_event("tied", 0, 1.5),
        make_stored_event("earlier", 0, 0.5),
        first_batch[0],
    ]
    write_table(folder / "3.parquet", schemas.STORED_EVENT, backdated)
    assert [count for _, count in rows(update(), "day", "requests")] == [4, 1]


def test_retention_and_downloads_copy_audio_unchanged(spark, tmp_path):
    files = [
        {"name": name, "modified_at": timestamp_at(0), "content": name.encode()}
        for name in "abc"
    ]
    download_requests = [
        ("a", 0),
        ("b", 1),
        ("b", 1),
        ("lost", 7 * SECONDS_PER_DAY + 1),
    ]
    downloads = [
        {
            "download_id": index,
            "name": name,
            "requested_at": timestamp_at(offset_seconds),
        }
        for index, (name, offset_seconds) in enumerate(download_requests)
    ]
    audio_path = write_table(tmp_path / "audio.parquet", schemas.AUDIO_FILE, files)
    downloads_path = write_table(
        tmp_path / "downloads.parquet", schemas.DOWNLOAD, downloads
    )

    def read_clips(output):
        return rows(
            read_audio(spark, str(tmp_path / output / "audio.parquet")),
            "name",
            "content",
        )

    audio_store.serve_downloads(
        spark, downloads_path, audio_path, str(tmp_path / "served")
    )
    assert read_clips("served") == [("a", b"a"), ("b", b"b")]
    audio_store.apply_retention(
        spark, audio_path, downloads_path, str(tmp_path / "kept")
    )
    assert read_clips("kept") == [("b", b"b")]
    assert rows(SnapshotTable(spark, str(tmp_path / "kept/expired")).read()) == [
        ("a",),
        ("c",),
    ]
    assert read_audio(spark, audio_path).count() == 3


def test_recent_clips_are_retained_without_a_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(broadcasting, "BROADCAST_LIMIT_BYTES", -1)
    modified_times = {"expired": 0, "fetched": 0, "recent": 8 * SECONDS_PER_DAY}
    clips_df = create_df(
        spark,
        schemas.CLIP,
        [
            {"name": n, "modified_at": timestamp_at(t)}
            for n, t in modified_times.items()
        ],
    )
    downloads_df = create_df(
        spark,
        schemas.DOWNLOAD,
        [{"name": "fetched", "requested_at": timestamp_at(SECONDS_PER_DAY)}],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_df = audio_store.filter_unexpired_clips(
            clips_df, plan_retention(clips_df, downloads_df)
        )
        retained_df.explain()
    assert rows(retained_df, "name") == [("fetched",), ("recent",)]
    assert re.search(r"Union\n[^\n]*(Scan|Filter)", capsys.readouterr().out)


def test_restore_audio_outputs_intact_copied_and_orphaned_clips(spark, tmp_path):
    texts = {"good": "one", "cut": "one", "lost": "two", "blank": " "}
    events = [
        make_stored_event(n, 0, 0, filename=n, text=t, file_size="200 B")
        for n, t in texts.items()
    ]
    contents = {
        "good.mp3": b"g" * 198,
        "cut.mp3": b"c" * 197,
        "blank.mp3": b"",
        "stray": b"s",
    }
    files = [{"name": name, "content": content} for name, content in contents.items()]
    events_path = write_table(
        tmp_path / "events.parquet", schemas.STORED_EVENT, events * 2
    )
    audio_path = write_table(tmp_path / "audio.parquet", schemas.AUDIO_FILE, files)
    audio_store.restore_audio(spark, events_path, audio_path, str(tmp_path / "out"))
    restored = rows(
        read_audio(spark, str(tmp_path / "out/audio.parquet")), "name", "content"
    )
    assert restored == [
        ("cut.mp3", b"g" * 198),
        ("good.mp3", b"g" * 198),
        ("stray", b"s"),
    ]
    queue_df = SnapshotTable(spark, str(tmp_path / "out/queue")).read()
    assert rows(queue_df, "name", "text") == [("lost.mp3", "two")]


def test_erasure_cascades_from_calls_and_events_and_is_idempotent(spark, tmp_path):
    lines = ['{"ip": "gone"', '"a": 1 "x"gone"', '"gone too" gone', '"gone']
    data_dir = write_data_folder(
        tmp_path / "data",
        speech_events=[
            make_stored_event(ip, 0, 0, client_ip=ip, filename="f")
            for ip in ("gone", "stays")
        ],
        api_calls=[{"call_id": 1, "client_ip": "gone"}] * 2 + [{"call_id": 2}],
        engine_replies=[{"call_id": 1}, {"call_id": 2}],
        audio_files=[{"name": "f.mp3"}, {"name": "f.wav"}],
        event_log_lines=[
            {"log_name": "l", "line_no": n, "line": text}
            for n, text in enumerate(lines)
        ],
    )
    erase = partial(erase_clients, spark, ["gone", "unused"])
    with fail_at_commit("audio_files.parquet", commit=0), pytest.raises(
        InterruptedError
    ):
        erase(data_dir, str(tmp_path / "once"))
    report = rows(erase(data_dir, str(tmp_path / "once")))
    assert [row for row in report if row[1]] == [
        ("api_calls", 2, 1),
        ("audio_files", 1, 1),
        ("engine_replies", 1, 1),
        ("event_log_lines", 2, 2),
        ("speech_events", 1, 1),
    ]
    rerun_report_df = erase(str(tmp_path / "once"), str(tmp_path / "twice"))
    assert rows(rerun_report_df) == [
        (store, 0, retained_count) for store, _, retained_count in report
    ]
