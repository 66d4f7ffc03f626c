"""Tests for intake and synthesis job output, including failure recovery and idempotent reruns."""

import json
import os
import sys
import wave
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext

from speechlog import engines, schemas
from speechlog.jobs import intake, synthesis
from speechlog.operators import synthesis as synthesis_operators
from speechlog.operators.outcomes import AuditContext
from speechlog.plans import broadcasting
from speechlog.sources.folders import read_audio
from speechlog.sources.tables import SnapshotTable
from tests.awkward import STYLES, VOICES
from tests.support import (
    timestamp_at,
    recording_engine,
    rows,
    fail_at_commit,
    write_table,
)


@pytest.fixture
def call_tables(tmp_path):
    bodies = [
        '{"text": "hi 😀", "speed": 9}',
        '{"text": ""}',
        "oops",
        *['{"text": "x"}'] * 3,
    ]
    context = dict.fromkeys(schemas.CALL.names[2:-1], "known")
    calls = [
        {"call_id": call_id, "received_at": timestamp_at(0), "body": body, **context}
        for call_id, body in enumerate(bodies)
    ]
    replies = [
        {"call_id": 0, "finished_at": timestamp_at(1.0025), "audio": b"a" * 101},
        {"call_id": 1, "finished_at": timestamp_at(1), "audio": b"b" * 500},
        {"call_id": 3, "finished_at": timestamp_at(1), "audio": b"c" * 100},
        {
            "call_id": 4,
            "finished_at": timestamp_at(1),
            "audio": b"d" * 500,
            "error": "cut off",
        },
    ]
    return (
        write_table(tmp_path / "calls.parquet", schemas.CALL, calls + calls[:1]),
        write_table(tmp_path / "replies.parquet", schemas.REPLY, replies),
    )


@pytest.fixture
def styles(tmp_path):
    return write_table(tmp_path / "styles.parquet", schemas.EMOTION_STYLE, STYLES)


def write_queue(path, texts):
    records = [
        {"request_no": request_no, "text": text}
        for request_no, text in enumerate(texts)
    ]
    return write_table(path, schemas.REQUEST, records)


def read_logged_events(stores):
    files = Path(stores.events.path).glob("commit=*/*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("limit", [broadcasting.BROADCAST_LIMIT_BYTES, -1])
def test_intake_writes_outputs_idempotently(
    spark, call_tables, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(broadcasting, "BROADCAST_LIMIT_BYTES", limit)
    for _ in range(2):
        stores = intake.run_intake(spark, *call_tables, str(tmp_path / "out"))
    assert rows(stores.responses.read(), "call_id", "status", "error") == [
        (0, 200, None),
        (1, 400, "Text required"),
        (2, 500, "Invalid request"),
        (3, 500, "MP3 file not created"),
        (4, 500, "Speech generation failed"),
        (5, 500, "Speech generation failed"),
    ]
    assert (4, "cut off") in rows(stores.responses.read(), "call_id", "engine_error")
    [event] = read_logged_events(stores)
    assert len(event) == 16
    assert (event["length"], event["speed"], event["processing_time"]) == (
        4,
        2.0,
        1.002,
    )
    name = f"{event['filename']}.mp3"
    assert rows(read_audio(spark, stores.audio.path), "name", "content") == [
        (name, b"a" * 101)
    ]
    assert rows(stores.responses.read().filter("success"), "audio_url") == [
        (f"/download/{name}",)
    ]


def test_legacy_intake_logs_audit_events(spark, call_tables, tmp_path):
    context = AuditContext(service="desk", version="2", conversion_tool="converter")
    stores = intake.run_legacy_intake(
        spark, *call_tables, str(tmp_path / "out"), context=context
    )
    [event] = read_logged_events(stores)
    assert len(event) == 20
    assert (3, "Audio conversion failed") in rows(
        stores.responses.read(), "call_id", "error"
    )
    assert (event["service"], event["version"], event["client_ip"]) == (
        "desk",
        "2",
        "known",
    )
    assert rows(stores.audio.read(), "name", "mime") == [
        (f"{event['filename']}.wav", "audio/wav")
    ]


def test_requests_are_synthesized_once_and_failures_are_isolated(
    spark, styles, tmp_path
):
    queue = write_queue(
        tmp_path / "queue.parquet", ["fine", "raise", "silent", "", None]
    )
    engine, get_calls = recording_engine(tmp_path)
    stores = synthesis.run_bulk_synthesis(
        spark, queue, styles, str(tmp_path / "out"), engine
    )

    assert rows(stores.responses.read(), "request_no", "status", "engine_error") == [
        (0, 200, None),
        (1, 500, "RuntimeError: refused"),
        (2, 500, None),
        (3, 400, None),
        (4, 400, None),
    ]
    settings = {"voice": "female", "language": "en", "emotion": "happy"}
    settings |= {"speed": 1.0, "pitch": 1.0, "volume": 100}
    assert get_calls() == [
        {"text": f"{t} :-)", **settings} for t in ("fine", "raise", "silent")
    ]
    assert [event["text"] for event in read_logged_events(stores)] == ["fine"]


@pytest.mark.parametrize("store", ["journal", "events", "responses"])
def test_interrupted_run_resumes_without_repeating_synthesis(
    spark, styles, tmp_path, store
):
    texts = [f"text {number:02}" for number in range(30)]
    queue = write_queue(tmp_path / "queue.parquet", texts)
    engine, get_calls = recording_engine(tmp_path)
    output = str(tmp_path / "out")
    run = partial(synthesis.run_bulk_synthesis, spark, queue, styles, output, engine)
    with fail_at_commit(store, commit=0), pytest.raises(InterruptedError):
        run()
    for commit_dir in Path(output).glob("journal/commit=*"):
        assert "content" not in spark.read.parquet(str(commit_dir)).columns

    stores = run()
    assert [utterance["text"] for utterance in get_calls()] == [
        f"{text} :-)" for text in texts
    ]
    assert sorted(event["text"] for event in read_logged_events(stores)) == texts
    assert stores.audio.read().count() == stores.responses.read().count() == len(texts)


def test_crash_on_last_request_reprocesses_only_in_flight_batches(
    spark, styles, tmp_path
):
    texts = [f"text {number:03}" for number in range(200)]
    queue = write_queue(tmp_path / "queue.parquet", texts)
    output = str(tmp_path / "out")
    engine, get_calls = recording_engine(tmp_path)

    def create_crashing_engine():
        return lambda utterance: (
            os._exit(1) if "199" in utterance["text"] else engine()(utterance)
        )

    with pytest.raises(Exception, match="exited unexpectedly"):
        synthesis.run_bulk_synthesis(
            spark, queue, styles, output, create_crashing_engine
        )
    assert len(get_calls()) > 8
    stores = synthesis.run_bulk_synthesis(spark, queue, styles, output, engine)
    # Four tasks and one retry may each have had a batch of eight in flight.
    assert len(get_calls()) <= len(texts) + 5 * 8
    assert sorted(event["text"] for event in read_logged_events(stores)) == texts
    assert (
        len(set(rows(stores.audio.read(), "name")))
        == stores.audio.read().count()
        == len(texts)
    )


def test_deduplicates_clips_across_task_attempts(spark, styles, tmp_path):
    queue = write_queue(tmp_path / "queue.parquet", ["x" * 30] * 5)
    output = tmp_path / "out"
    run = partial(synthesis.run_bulk_synthesis, spark, queue, styles, str(output))
    with fail_at_commit("journal", commit=0), pytest.raises(InterruptedError):
        run(engines.hosted_stand_in)
    spool_file = next(output.glob("spool/0/clips/*.parquet"))
    spool_file.with_name("second-try.parquet").write_bytes(spool_file.read_bytes())
    stores = run(engines.hosted_stand_in)
    assert stores.audio.read().count() == len(read_logged_events(stores)) == 5


def test_worker_crash_causes_no_data_loss_or_duplicates(spark, styles, tmp_path):
    def create_crashing_engine():
        def synthesize(utterance):
            if "07" in utterance["text"] and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                os._exit(1)
            return utterance["text"].encode() * 20

        return synthesize

    texts = [f"text {number:02}" for number in range(30)]
    queue = write_queue(tmp_path / "queue.parquet", texts)
    stores = synthesis.run_bulk_synthesis(
        spark, queue, styles, str(tmp_path / "out"), create_crashing_engine
    )
    assert (tmp_path / "died").exists()
    assert sorted(event["text"] for event in read_logged_events(stores)) == texts
    assert rows(stores.audio.read(), "content") == [
        (f"{t} :-)".encode() * 20,) for t in texts
    ]


def test_audio_matches_its_request_when_batches_are_split(
    spark, styles, tmp_path, monkeypatch
):
    monkeypatch.setattr(synthesis_operators, "_AUDIO_BYTES_PER_BATCH", 1_000)
    queue = write_queue(
        tmp_path / "queue.parquet", ["x" * size for size in range(20, 80)]
    )
    stores = synthesis.run_bulk_synthesis(
        spark, queue, styles, str(tmp_path / "out"), engines.hosted_stand_in
    )
    sizes = rows(
        stores.with_stored_clips(stores.responses.read()), "request_no", "size_bytes"
    )
    assert sizes == [(request_no, 8 * (request_no + 24)) for request_no in range(60)]


def test_engine_init_error_fails_job_without_writing_responses(spark, styles, tmp_path):
    def failing_factory():
        raise OSError("no licence")

    queue = write_queue(tmp_path / "queue.parquet", ["fine"])
    with pytest.raises(Exception, match="no licence"):
        synthesis.run_bulk_synthesis(
            spark, queue, styles, str(tmp_path / "out"), failing_factory
        )
    assert not (tmp_path / "out" / "responses").exists()


def test_cache_persists_across_runs_and_excludes_failures(spark, styles, tmp_path):
    engine, get_calls = recording_engine(tmp_path)
    output = str(tmp_path / "out")
    for texts in (["one", "one", "raise"], ["one", "two", "raise", "two", ""]):
        queue = write_queue(tmp_path / f"queue{len(texts)}.parquet", texts)
        synthesis.run_cached_synthesis(spark, queue, styles, output, engine)
    engine_inputs = [utterance["text"].split()[0] for utterance in get_calls()]
    assert engine_inputs == ["one", "raise", "raise", "two"]
    clips = dict(
        rows(SnapshotTable(spark, f"{output}/assignments").read(), "request_no", "clip")
    )
    assert clips[0] not in (None, clips[1]) and clips[1] == clips[3]
    assert clips[2] is None and clips[4] is None


def test_rendering_writes_a_playable_file_per_request(spark, styles, tmp_path):
    # Fake TTS command: outputs a WAV file with (text length * words per minute) frames.
    script = (
        "import io, sys, wave; data = io.BytesIO(); out = wave.open(data, 'wb');"
        "out.setparams((1, 1, 8000, 0, 'NONE', ''));"
        "out.writeframes(bytes(len(sys.stdin.read()) * int(sys.argv[1]))); out.close();"
        "sys.stdout.buffer.write(data.getvalue())"
    )
    engine = partial(
        engines.CommandSynthesizer, [sys.executable, "-c", script, "{rate}"]
    )
    queue = write_queue(tmp_path / "queue.parquet", ["hello", None])
    voices = write_table(tmp_path / "voices.parquet", schemas.HOST_VOICE, VOICES)
    synthesis.render_speech(spark, queue, styles, voices, str(tmp_path / "out"), engine)
    [wav_path] = (tmp_path / "out" / "files").glob("tts_*.wav")
    with wave.open(str(wav_path)) as wav_file:
        assert wav_file.getnframes() == len("hello :-)") * 200
