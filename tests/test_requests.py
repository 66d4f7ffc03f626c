"""Test request parsing, validation, styling and voice resolution. All bodies are synthetic."""

from speechlog import schemas
from speechlog.functions.settings import SETTINGS
from speechlog.operators import requests, voices
from tests.awkward import STYLES, VOICES
from tests.support import create_df, rows


def parse_bodies(spark, bodies, *columns):
    calls_df = create_df(
        spark, schemas.CALL, [{"call_id": n, "body": b} for n, b in enumerate(bodies)]
    )
    return [
        row[1:] for row in rows(requests.parse_requests(calls_df), "call_id", *columns)
    ]


def create_requests_df(spark, field, values):
    records = [
        {"request_no": index, field: value} for index, value in enumerate(values)
    ]
    return create_df(spark, schemas.REQUEST, records)


def test_missing_keys_use_defaults(spark):
    actual = parse_bodies(
        spark, ['{"text": "hi", "voice": null, "Speed": 2}'], "bad_field", *SETTINGS
    )
    assert actual == [(None, "female", "en", "happy", 1.0, 1.0, 100)]


def test_speed_accepts_numbers_booleans_and_decimal_strings(spark):
    cases = {
        '"1.5"': 1.5,
        '" 2 "': 2,
        "true": 1,
        "1e3": 1_000,
        "-0.25": -0.25,
        "1e999": float("inf"),
    }
    cases |= dict.fromkeys(
        ["null", '"abc"', '"NaN"', '"1d"', '"0x1p1"', '"true"', '""', "[1]"]
    )
    actual = parse_bodies(spark, [f'{{"speed": {value}}}' for value in cases], "speed")
    assert actual == [(speed,) for speed in cases.values()]


def test_volume_is_truncated_and_clamped_to_long_range(spark):
    max_long, overflow = 2**63 - 1, "9" * 45
    cases = {
        "50.9": 50,
        "-0.5": 0,
        '"-10"': -10,
        "false": 0,
        str(max_long - 1): max_long - 1,
    }
    cases |= {
        "1e30": max_long,
        overflow: max_long,
        f'"-{overflow}"': -max_long - 1,
        "99999999999999999999.5": max_long,
    }
    cases |= dict.fromkeys(['"50.9"', '"50.0"', '"1e2"', '"80%"', "null", "{}"])
    actual = parse_bodies(
        spark, [f'{{"volume": {value}}}' for value in cases], "volume"
    )
    assert actual == [(volume,) for volume in cases.values()]


def test_reports_first_invalid_field(spark):
    cases = {
        "[]": "body",
        '{"text": 1, "volume": "x", "speed": "x"}': "speed",
        '{"text": 1, "volume": "x", "pitch": null}': "pitch",
        '{"text": 1, "volume": "x"}': "volume",
        '{"text": 1}': "text",
        '{"speed": {"a": 1, "a": 2}}': "speed",
        '{"text": {"b": {"a": 1, "a": 2}, "text": "inner"}, "speed": 1}': "text",
        '{"text": 1, "text": ""}': None,
    }
    assert parse_bodies(spark, cases, "bad_field") == [
        (field,) for field in cases.values()
    ]


def test_validation_splits_accepted_and_rejected_by_rule(spark):
    requests_df = create_requests_df(
        spark, "text", [None, "", " ", "x" * 500, "x" * 501]
    )
    empty_text_errors = [(0, "text_required"), (1, "text_required")]
    expected = {
        requests.SERVER_RULE: empty_text_errors,
        requests.PAGE_RULE: [*empty_text_errors, (2, "text_required")],
        requests.LEGACY_PAGE_RULE: [
            *empty_text_errors,
            (2, "text_required"),
            (4, "too_long"),
        ],
    }
    for rule, reasons in expected.items():
        accepted_df, rejected_df = requests.validate_requests(requests_df, rule)
        assert rows(rejected_df, "request_no", "reason") == reasons
        assert rows(accepted_df.union(rejected_df.drop("reason"))) == rows(requests_df)


def test_normalization_is_idempotent(spark):
    normalized_df = requests.normalize_requests(
        create_requests_df(spark, "speed", [None, -1.0, 1.3, float("nan")])
    )
    assert rows(requests.normalize_requests(normalized_df)) == rows(normalized_df)


def test_unknown_emotions_get_the_default_style(spark):
    requests_df = create_requests_df(spark, "emotion", ["sad", "Sad", None]).fillna(
        {"text": "hi"}
    )
    styled_df = requests.apply_emotion(
        requests_df, create_df(spark, schemas.EMOTION_STYLE, STYLES)
    )
    assert rows(styled_df, "request_no", "styled_text") == [
        (0, "oh hi"),
        (1, "hi :-)"),
        (2, "hi :-)"),
    ]
    assert rows(requests.apply_emotion(requests_df), "request_no", "styled_text")[
        0
    ] == (0, "hi... 😢")


def test_male_matches_female_unless_exact_gender_is_set(spark):
    catalog = voices.voice_catalog(create_df(spark, schemas.HOST_VOICE, VOICES))
    requests_df = create_requests_df(
        spark, "voice", ["male", "BRAM", "child", "ÉLO", "%"]
    )

    def resolve_voice_indices(exact_gender):
        resolved_df = voices.resolve_voice(requests_df, catalog, exact_gender)
        return [
            index
            for _, index in rows(resolved_df, "request_no", "host_voice.voice_index")
        ]

    assert resolve_voice_indices(exact_gender=False) == [0, 1, 0, 6, 6]
    assert resolve_voice_indices(exact_gender=True) == [1, 1, 0, 6, 6]
