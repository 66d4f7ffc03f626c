"""Tests comparing chunked synthesis of long texts with a sequential reference implementation."""

import hashlib
from itertools import accumulate

import pytest

from speechlog import schemas
from speechlog.functions.settings import LANGUAGES
from speechlog.jobs.narration import narrate
from speechlog.queries.intake import narrate_long_texts
from speechlog.sources.folders import read_audio
from speechlog.sources.tables import SnapshotTable
from tests.awkward import STYLES
from tests.support import (
    read_records,
    recording_engine,
    rows,
    write_data_folder,
    write_table,
)

EDGE_CASE_TEXTS = [
    "x" * 500,
    "😀" * 501,
    "a. " + "b " * 300,
    "x" * 499 + "。y",
    " " * 1_001,
    "x" * 500 + ".",
    "hi",
]


def split_text(text: str) -> list[str]:
    chunks = []
    while len(text) > 500:
        window = text[:500]
        end = max(map(window.rfind, ".!?。\n")) + 1 or window.rfind(" ") + 1 or 500
        chunks, text = [*chunks, text[:end]], text[end:]
    return [*chunks, text]


@pytest.mark.parametrize("texts", [None, [*EDGE_CASE_TEXTS, "", None], []])
def test_chunks_offsets_and_checksums_match_reference(
    spark, data_root, tmp_path, texts
):
    data_dir = str(data_root / "sf0.01")
    if texts is not None:
        queue = [
            {"request_no": request_no, "text": text}
            for request_no, text in enumerate(texts)
        ]
        data_dir = write_data_folder(
            tmp_path, speech_requests=queue, emotion_styles=STYLES
        )
    styles = {
        style["emotion"]: style for style in read_records(data_dir, "emotion_styles")
    }

    expected = []
    for request in filter(
        lambda row: row["text"], read_records(data_dir, "speech_requests")
    ):
        style, chunks = styles.get(request["emotion"], styles["happy"]), split_text(
            request["text"]
        )
        styled_chunks = [style["prefix"] + chunks[0], *chunks[1:]]
        styled_chunks[-1] += style["suffix"]
        audio = [chunk.encode() * 8 for chunk in styled_chunks]
        is_stored = (
            request["language"] in (*LANGUAGES, None) and sum(map(len, audio)) > 100
        )
        checksum = hashlib.sha256(b"".join(audio)).hexdigest()
        for chunk_no, (chunk, offset) in enumerate(
            zip(chunks, accumulate(map(len, audio), initial=0)), 1
        ):
            audio_fields = (offset, checksum) if is_stored else (None, None)
            expected.append((request["request_no"], chunk_no, chunk, *audio_fields))
    assert rows(narrate_long_texts(spark, data_dir)) == sorted(expected)


def test_chunk_failure_is_isolated_to_its_request(spark, tmp_path):
    texts = ["fine one.fine two", "fine one.raise", "silent.fine two", ""]
    records = [
        {"request_no": n, "text": text, "speed": 9.0} for n, text in enumerate(texts)
    ]
    queue = write_table(tmp_path / "queue.parquet", schemas.REQUEST, records)
    styles = write_table(tmp_path / "styles.parquet", schemas.EMOTION_STYLE, STYLES)
    engine, get_calls = recording_engine(tmp_path)
    narrate(spark, queue, styles, str(tmp_path / "out"), engine, piece_length=10)

    assert [utterance["speed"] for utterance in get_calls()] == [2.0] * 6
    assert rows(read_audio(spark, str(tmp_path / "out/audio.parquet")), "content") == [
        (b"sound" * 100,)
    ]
    failures_df = SnapshotTable(spark, str(tmp_path / "out/failures")).read()
    assert rows(failures_df, "request_no", "status", "engine_error") == [
        (1, 500, "RuntimeError: refused"),
        (2, 500, "the engine returned no audio"),
        (3, 400, None),
    ]
