"""Small synthetic tables with many ties, boundary values, nulls, duplicates and malformed JSON.

All texts, addresses and corrupt records are synthetic test data.
"""

import json
import math
import random
from pathlib import Path

from tests.support import START_SECOND, timestamp_at, write_data_folder

STYLES = [
    {"emotion": "happy", "prefix": "", "suffix": " :-)", "speed_multiplier": 1.25},
    {"emotion": "sad", "prefix": "oh ", "suffix": "", "speed_multiplier": 0.75},
    {"emotion": "angry", "prefix": "¡", "suffix": "!", "speed_multiplier": 1.5},
    {"emotion": "calm", "prefix": "~", "suffix": "~", "speed_multiplier": 0.5},
]
VOICES = [
    {
        "voice_index": 0,
        "voice_id": "ada",
        "name": "Ada",
        "provider": "host",
        "cost": "$0.00",
    },
    {"voice_index": 1, "name": "Bram"},
    {"voice_index": 2, "voice_id": "", "name": ""},
    {"voice_index": 3, "voice_id": "x"},
    {"voice_index": 6, "name": "Élodie 100%"},
]

_TEXTS = [
    None,
    "",
    " ",
    "\u00a0\t\u3000",
    "\u200b",
    "a",
    "The the an end. café one\ntwo",
    "one two three\n",
    "one  TWO\r\n three\tfour five\u2028 six\n\n",
    'say "hi" \\ 😀' * 6,
    "x" * 50,
    "y" * 51,
    " " + "z" * 500 + "\n",
    "z" * 501,
    "నమస్తే ab",
    "नम ab",
    "かな漢字 abc",
]
_REQUESTED_VOICES = [
    None,
    "",
    "female",
    "male",
    "MALE",
    "bRAM",
    "élo",
    "%",
    ".",
    "voice3",
    "*",
]
_LANGUAGES = [None, "", "en", "en", "en", "te", "hi", "ja", "EN", "xx"]
_EMOTIONS = [None, "", "happy", "sad", "angry", "calm", "Sad", "calm "]
_CLIENTS = [None, "", "192.0.2.1", "192.0.2.1", "192.0.2.1", "192.0.2.10", "192.0.2.2"]
_SIZES = [0, 100, 101, 1_023, 1_024, 1_152, 1_408]
_INVALID_JSON_OBJECTS = [
    "",
    " \t",
    "null",
    "[{}]",
    '"{}"',
    "{",
    '{"length": 1} x',
    "{}{}",
    "{'length': 1}",
]

# Offsets on and around the minute, retry, lateness, session, hour, day and week boundaries.
_OFFSETS = [0, 1, 59, 60, 120, 121, 600, 1_800, 1_801, 3_599, 3_600, 3_601, 7_200]
_REPLY_DELAYS = [
    -120.000001,
    -120,
    0,
    0.0005,
    0.0015,
    1,
    60,
    120,
    120.000001,
    3_600,
    15_000,
]
_DAYS = [0, 0, 0, 1, 2, 6, 7, 8]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write a full set of edge-case tables, randomized by ``seed``."""
    rng = random.Random(seed)
    calls = [_random_call(rng, index) for index in range(300)]
    return write_data_folder(
        data_dir,
        speech_events=_with_duplicates(
            rng, [_random_stored_event(rng, index) for index in range(500)]
        ),
        event_files=[_random_event_file(rng, index) for index in range(200)],
        event_log_lines=_random_log_lines(rng),
        api_calls=_with_duplicates(rng, calls),
        engine_replies=[
            _random_reply(rng, call) for call in [*calls[20:], _random_call(rng, -1)]
        ],
        speech_requests=[_random_request(rng, index) for index in range(250)],
        audio_files=[_random_audio_file(rng, index) for index in range(40)],
        audio_downloads=_with_duplicates(
            rng, [_random_download(rng, index) for index in range(250)]
        ),
        emotion_styles=STYLES,
        host_voices=VOICES,
    )


def _random_time_offset(rng: random.Random) -> float:
    return (
        rng.choice(_DAYS) * 86_400
        + rng.choice(_OFFSETS)
        + rng.choice([0, 0, 0, 1e-6, 0.999])
    )


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    all_records = records + rng.choices(records, k=30) + [records[0]] * 15
    rng.shuffle(all_records)
    return all_records


def _random_event(rng: random.Random, time_offset: float) -> dict:
    text = rng.choice(_TEXTS)
    wall_clock = timestamp_at(
        time_offset + rng.choice([0, 449, 450, -450, -451, 19_800])
    )
    return {
        "timestamp": rng.choice([None, *[START_SECOND + time_offset] * 15]),
        "datetime": rng.choice(
            [
                None,
                "2026-02-30 10:00:00",
                "2026-3-2 1:00:00",
                *[f"{wall_clock:%F %T}"] * 5,
            ]
        ),
        "text": text,
        "length": rng.choice([None, -75, -1, 0, 49, 50, *[len(text or "")] * 6]),
        "filename": rng.choice([None, "clip0", "clip0", f"clip{rng.randrange(60)}"]),
        "file_size": rng.choice(
            [None, "101 B", "1.0 KB", "1.12 KB", "2.5 MB", "1. KB", "9 B\n"]
        ),
        "voice_provider": rng.choice([None, "unknown", "One", "One", "One"]),
        "voice_selection": rng.choice(_REQUESTED_VOICES),
        "language_selected": rng.choice(_LANGUAGES),
        "emotion_selected": rng.choice(_EMOTIONS),
        "speed": rng.choice([None, 0.0, 0.5, 1.15, 2.0, 3.5]),
        "pitch": rng.choice([None, 0.5, 1.0, 1.23456]),
        "volume": rng.choice([None, -1, 0, 55, 100, 101]),
        "processing_time": rng.choice(
            [None, -0.4, 0.0, 0.25, 0.5, 0.5, 0.5, 0.5001, 2.0, 2.001]
        ),
        "client_ip": rng.choice(_CLIENTS),
        "hostname": rng.choice([None, "a.example", "b.example"]),
        "output_format": rng.choice([None, None, "wav"]),
        "service": rng.choice([None, "", "desk"]),
    }


def _random_stored_event(rng: random.Random, index: int) -> dict:
    time_offset = _random_time_offset(rng)
    delay = rng.choice([-601, -600, 0, 0, 1, 10, 600, 600.000001, 90_000])
    metadata = {
        "request_id": f"id{index}",
        "arrived_at": timestamp_at(math.floor(time_offset) + delay),
    }
    return _random_event(rng, time_offset) | metadata


def _random_event_json(rng: random.Random, indent: int | None = None) -> str:
    event = _random_event(rng, _random_time_offset(rng))
    event["request_id"] = rng.choice(
        [None, "", 7, *[f"id{rng.randrange(480, 560)}"] * 8]
    )
    event["success"] = rng.choice([True, False, "yes", 1])
    mistyped_field = rng.choice(
        ["timestamp", "length", "speed", "volume", "Length", "extra", "extra"]
    )
    event[mistyped_field] = rng.choice(["12", "NaN", True, [1], {"length": 3}, None])
    del event[rng.choice(list(event))]
    return json.dumps(event, indent=indent, ensure_ascii=rng.random() < 0.5)


def _random_event_file(rng: random.Random, index: int) -> dict:
    content = rng.choice(
        [
            None,
            rng.choice(_INVALID_JSON_OBJECTS),
            _random_event_json(rng)[:-9],
            _random_event_json(rng, indent=2),
            f"{_random_event_json(rng)}\r\n\n{_random_event_json(rng)}\n",
            f" {_random_event_json(rng)}\n",
            *[_random_event_json(rng)] * 6,
        ]
    )
    suffix = rng.choice([".JSON", ".json.tmp", *[".json"] * 8])
    return {
        "file_name": f"f{index}{suffix}",
        "modified_at": timestamp_at(_random_time_offset(rng)),
        "content": content,
    }


def _random_log_lines(rng: random.Random) -> list[dict]:
    logs = {
        "blank": ["", " \t"],
        "short": [_random_event_json(rng), "{}", ""],
        "long": [
            rng.choice(["", _random_event_json(rng), _random_event_json(rng)])
            for _ in range(60)
        ],
        "broken": [
            _random_event_json(rng),
            *_INVALID_JSON_OBJECTS,
            _random_event_json(rng),
        ],
    }
    lines = [
        {"log_name": name, "line_no": index * 5_000 - 7, "line": line}
        for name, log in logs.items()
        for index, line in enumerate(log)
    ]
    rng.shuffle(lines)
    return lines


def _random_call(rng: random.Random, call_id: int) -> dict:
    choices = {
        "text": [*_TEXTS, *["hello there"] * 20, 5, ["a"]],
        "voice": [*_REQUESTED_VOICES, 3, True],
        "language": _LANGUAGES,
        "emotion": _EMOTIONS,
        "speed": [0.1, 1, 1.15, 9, "1.5", "-.5", "1e0", True, False, "abc", None],
        "pitch": [0.75, 1.0, 2, "2.", 1e3, 1.5, 0.5, "", [1]],
        "volume": [-5, 0, 50.9, -0.5, "80", "+7", True, 99_999_999_999, "50.9", None],
    }
    body = {
        key: rng.choice(values) for key, values in choices.items() if rng.random() < 0.7
    }
    in_burst = call_id % 4 == 0
    return {
        "call_id": call_id,
        "received_at": timestamp_at(
            rng.choice([0, 0, 1, 30, 59.999999])
            if in_burst
            else _random_time_offset(rng)
        ),
        "method": "POST",
        "endpoint": "/speak",
        "client_ip": rng.choice(_CLIENTS),
        "hostname": rng.choice([None, "a.example"]),
        "body": rng.choice(
            [
                None,
                rng.choice(_INVALID_JSON_OBJECTS),
                *['{"text": "again"}'] * 3,
                *[json.dumps(body)] * 7,
            ]
        ),
    }


def _random_reply(rng: random.Random, call: dict) -> dict:
    received_offset = call["received_at"].timestamp() - START_SECOND
    delay = rng.choice(_REPLY_DELAYS)
    return {
        "call_id": call["call_id"],
        "finished_at": timestamp_at(received_offset + delay),
        "error": rng.choice([*[None] * 8, "", "refused"]),
        "audio": rng.choice([None, *[rng.randbytes(size) for size in _SIZES]]),
    }


def _random_request(rng: random.Random, request_no: int) -> dict:
    factors = [None, -math.inf, 0.1, 0.5, 1.0, 1.15, 1.333, 2.0, math.inf, math.nan]
    return {
        "request_no": request_no,
        "submitted_at": timestamp_at(_random_time_offset(rng)),
        "text": rng.choice(_TEXTS),
        "voice": rng.choice(_REQUESTED_VOICES),
        "language": rng.choice(_LANGUAGES),
        "emotion": rng.choice(_EMOTIONS),
        "speed": rng.choice(factors),
        "pitch": rng.choice(factors),
        "volume": rng.choice([None, -5, 0, 35, 100, 150]),
    }


def _random_audio_file(rng: random.Random, index: int) -> dict:
    extension = (
        ".mp3" if index == 0 else rng.choice([".mp3", ".mp3", ".wav", ".WAV", ""])
    )
    return {
        "name": f"clip{index}{extension}",
        "modified_at": timestamp_at(_random_time_offset(rng)),
        "content": rng.choice([b"a", b"b"]) * rng.choice(_SIZES),
    }


def _random_download(rng: random.Random, download_id: int) -> dict:
    random_name = f"clip{rng.randrange(60)}{rng.choice(['.mp3', '.wav'])}"
    return {
        "download_id": download_id,
        "requested_at": timestamp_at(_random_time_offset(rng)),
        "client_ip": rng.choice([None, *[f"198.51.100.{rng.randrange(150)}"] * 9]),
        "name": rng.choice(
            [None, "", "../clip0.mp3", "CLIP0.MP3", "clip0.mp3", *[random_name] * 5]
        ),
    }
