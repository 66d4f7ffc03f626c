"""Test reading the service's folders and writing event stores. Malformed files are synthetic."""

import json

import pytest

from speechlog import schemas
from speechlog.jobs.packing import pack_folder
from speechlog.operators.audits import audit_event_files
from speechlog.session import session_settings
from speechlog.sources import folders
from speechlog.sources.events import read_events, write_events
from tests.support import create_df, rows, write_files

EVENT_FILES = {
    "one line+%20é.json": '{"request_id": "a", "length": 1}',
    "pretty.json": json.dumps({"request_id": "b", "length": "2"}, indent=2),
    "cut.json": '{"request_id": "c", "len',
    "two.json": '{"request_id": "d"}\n{"request_id": "e"}\n',
    "empty.json": "",
    "draft.json.tmp": '{"request_id": "f"}',
    "loud.JSON": '{"request_id": "g"}',
}


def test_read_events_skips_invalid_files(spark, tmp_path):
    events_df = read_events(spark, write_files(tmp_path, EVENT_FILES))
    assert events_df.columns == ["file_name", *schemas.EVENT.names]
    assert rows(events_df, "request_id", "file_name", "length") == [
        ("a", "one line+%20é.json", 1),
        ("b", "pretty.json", None),
    ]


def test_reads_hidden_files_but_skips_spark_marker_files(spark, tmp_path):
    files = {
        "_u.json": "{}",
        ".d é%41.json": "{}",
        "v.json": "{}",
        "_empty": "",
        "e m+p%20ty": "",
    }
    folder = write_files(tmp_path / "a b", files | {"_SUCCESS": ""})
    (tmp_path / "a b" / "_draft-1").mkdir()
    assert rows(read_events(spark, folder), "file_name") == [
        (".d é%41.json",),
        ("_u.json",),
        ("v.json",),
    ]
    clips = rows(folders.read_audio(spark, folder), "name", "content")
    assert dict(clips) == {name: content.encode() for name, content in files.items()}


def test_packed_folder_matches_source_folder(spark, tmp_path):
    folder = write_files(tmp_path / "events", EVENT_FILES)
    packed_path = str(tmp_path / "events.parquet")
    pack_folder(spark, "events", folder, packed_path)
    assert rows(read_events(spark, packed_path)) == rows(read_events(spark, folder))
    audit_df = audit_event_files(folders.read_event_folder(spark, packed_path))
    assert dict(rows(audit_df, "file_name", "verdict"))["empty.json"] == "empty"


@pytest.mark.parametrize("layout", ["file", "lines", "parquet"])
def test_missing_and_empty_folders_return_no_events(spark, tmp_path, layout):
    assert read_events(spark, str(tmp_path), layout).count() == 0
    assert read_events(spark, str(tmp_path / "missing"), layout).count() == 0


def test_log_line_numbers_are_preserved_across_splits(spark, tmp_path):
    lines = [
        "" if index % 7 == 0 else json.dumps({"length": index})
        for index in range(3_000)
    ]
    folder = write_files(
        tmp_path, {"big.log": "\n".join(lines), "small.log": "{}\r\n{}\r\n"}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = rows(folders.read_log_lines(spark, folder))
    expected = [
        ("big.log", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert actual == [*expected, ("small.log", 1, "{}"), ("small.log", 2, "{}")]
    assert folders.read_log_lines(spark, f"{folder}/missing.log").count() == 0


@pytest.mark.parametrize("keep_empty", [False, True])
def test_hidden_and_visible_logs_are_read_identically(spark, tmp_path, keep_empty):
    logs = {
        "mixed": "\ufeffé\r\n\r{}\n\u2028\n\nlast",
        "long": "{}\n" * 10_001,
        "empty": "",
    }
    files = {prefix + name: text for prefix in "v_." for name, text in logs.items()}
    actual = rows(
        folders.read_log_lines(spark, write_files(tmp_path, files), keep_empty)
    )
    visible, *hidden = (
        [(name[1:], *line) for name, *line in actual if name[0] == prefix]
        for prefix in "v_."
    )
    assert hidden == [visible] * 2 and len(visible) == 10_007 + keep_empty
    assert (
        folders.read_log_lines(spark, str(tmp_path / "_mixed"), keep_empty).count() == 6
    )


def test_audio_files_round_trip(spark, tmp_path):
    contents = {
        "a.wav": bytes(range(256)),
        "b.WAV": b"\0",
        "c": b"x" * 101,
        "empty.mp3": b"",
    }
    clips_df = create_df(
        spark, schemas.CLIP, [{"name": n, "content": c} for n, c in contents.items()]
    )
    folders.write_audio_files(clips_df, str(tmp_path / "audio"))
    result_df = folders.read_audio(spark, str(tmp_path / "audio"))
    assert dict(rows(result_df, "name", "content")) == contents
    assert rows(result_df.filter("mime = 'audio/wav'"), "name") == [("a.wav",)]


def test_rejects_path_traversal_in_clip_name(spark, tmp_path):
    clips_df = create_df(
        spark, schemas.CLIP, [{"name": "../escaped.mp3", "content": b"x"}]
    )
    with pytest.raises(Exception, match="not a plain file name"):
        folders.write_audio_files(clips_df, str(tmp_path / "audio"))
    assert not (tmp_path / "escaped.mp3").exists()


@pytest.mark.parametrize(
    ("file_format", "layout"), [("json", "lines"), ("parquet", "parquet")]
)
def test_append_preserves_values_and_existing_files(
    spark, tmp_path, file_format, layout
):
    edge_case = {
        "request_id": "a",
        "text": '"\\\r\n\u2028😀',
        "datetime": "",
        "speed": 0.1 + 0.2,
    }
    events_df = create_df(
        spark, schemas.EVENT, [edge_case, {"pitch": float("inf")}, {}]
    )
    write_events(events_df, str(tmp_path), file_format)
    existing_files = {path: path.read_bytes() for path in tmp_path.glob("part-*")}
    write_events(events_df, str(tmp_path), file_format)
    assert all(path.read_bytes() == content for path, content in existing_files.items())
    assert rows(read_events(spark, str(tmp_path), layout)) == rows(
        events_df.union(events_df)
    )
