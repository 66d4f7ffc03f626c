"""Tests comparing column expressions with their plain Python equivalents."""

import json
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from speechlog import schemas
from speechlog.functions import audio, clock, json_text, numeric, text
from speechlog.functions.settings import clamped_factor, speech_rate, speed_label
from tests.support import create_df


def evaluate(spark, column_fn, data_type, values):
    df = create_df(
        spark, schemas.record(value=data_type), [{"value": value} for value in values]
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def parse_events(spark, samples):
    raw_df = create_df(
        spark, schemas.record(raw=schemas.STRING), [{"raw": raw} for raw in samples]
    )
    parsed_df = json_text.with_json_object(raw_df, "event", col("raw"), schemas.EVENT)
    return [row.event for row in parsed_df.collect()]


def assert_events_recognised(spark, samples, expected):
    assert (
        evaluate(spark, json_text.is_json_object, schemas.STRING, samples) == expected
    )
    assert [event is not None for event in parse_events(spark, samples)] == expected


def test_rounding_matches_python_round(spark):
    values = [1.125, 2.675, 2.665, 18.9 / 12, -2.675, 1e15 + 0.125, 123_456.785, 0.0]
    values += [number / 1_000 for number in range(-3_000, 20_000)]
    actual = evaluate(spark, numeric.round_metric, schemas.DOUBLE, values)
    assert actual == [round(value, 2) for value in values]


def test_stable_sum_is_order_independent_and_preserves_precision(spark):
    values = [random.Random(seed).randrange(2_000) / 1_000 for seed in range(2_000)]
    df = create_df(
        spark, schemas.record(value=schemas.DOUBLE), [{"value": v} for v in values]
    )
    total = numeric.stable_sum(col("value"))
    sums = {
        df.repartition(num_partitions).agg(total).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert sums == {sum(round(value * 1_000) for value in values) / 1_000}
    assert evaluate(spark, numeric.stable_sum, schemas.DOUBLE, [1e-9, 1e-9, None]) == [
        2e-9
    ]
    assert evaluate(spark, numeric.stable_sum, schemas.DOUBLE, [1e307, 1.0]) == [1e307]


def test_formats_and_parses_human_readable_sizes(spark):
    labels = {
        0: "0 B",
        1_023: "1023 B",
        1_024: "1.0 KB",
        1_152: "1.12 KB",
        1_408: "1.38 KB",
        1_048_575: "1024.0 KB",
        1_048_576: "1.0 MB",
        None: None,
    }
    assert evaluate(spark, audio.human_size, schemas.LONG, labels) == list(
        labels.values()
    )
    sizes = {
        "812 B": 812,
        "1.5 KB": 1_536,
        "2 MB": 2_097_152,
        "1,5 KB": None,
        "2.0KB": None,
    }
    assert evaluate(spark, audio.displayed_bytes, schemas.STRING, sizes) == list(
        sizes.values()
    )


def test_control_defaults_are_applied_before_clamping(spark):
    values = [None, 0.1, 9.0, float("nan"), float("-inf"), 1.15]
    assert evaluate(spark, clamped_factor, schemas.DOUBLE, values) == [
        1,
        0.5,
        2,
        2,
        0.5,
        1.15,
    ]
    assert evaluate(spark, speech_rate, schemas.DOUBLE, [0.5, 1.15, 2.0]) == [
        100,
        229,
        400,
    ]


def test_speed_label_is_the_shortest_decimal(spark):
    speeds = [1.0, 2.0, *(random.Random(seed).uniform(0.5, 2) for seed in range(3_000))]
    labels = [f"{repr(speed).removesuffix('.0')}x" for speed in speeds]
    assert evaluate(spark, speed_label, schemas.DOUBLE, speeds) == labels


def test_local_time_conversion_ignores_session_timezone(spark):
    # This local time falls in the session time zone's daylight saving gap.
    gap_time = "2026-03-08 02:30:00"
    epoch_seconds = datetime.fromisoformat(gap_time).replace(tzinfo=UTC).timestamp()

    def format_in_zone(zone):
        def to_local_datetime(value):
            return clock.local_datetime(clock.event_time(value), zone)

        return evaluate(
            spark,
            to_local_datetime,
            schemas.DOUBLE,
            [epoch_seconds + 0.999, None, 1e300],
        )

    assert format_in_zone("UTC") == [gap_time, None, None]
    assert format_in_zone("Asia/Kolkata")[0] == "2026-03-08 08:00:00"
    invalid = [
        "2026-02-30 00:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08T02:30:00",
        gap_time + "\n",
    ]
    parsed = evaluate(
        spark, clock.wall_clock_second, schemas.STRING, [gap_time, *invalid]
    )
    assert parsed == [epoch_seconds, None, None, None, None]


def test_invalid_tokens_are_dropped_rather_than_cleaned(spark):
    samples = ["The the an end. café one\ntwo", "abc\n abc\r\n abc\n\n a\tbcd", None]
    actual = evaluate(spark, text.words, schemas.STRING, samples)
    assert actual == [["the", "the"], ["abc\n", "abc\r\n"], None]


def test_trimming_stays_fast_on_a_long_run_of_spaces(spark):
    padded = "a" + " " * 500_000 + "b"
    samples = [f"\ufeff\u3000{padded}\n", "\u200b "]
    assert evaluate(spark, text.trim_form_field, schemas.STRING, samples) == [
        padded,
        "\u200b",
    ]


def test_previews_count_code_points(spark):
    actual = evaluate(
        spark, text.text_preview, schemas.STRING, ["😀" * 50, "😀" * 51, None]
    )
    assert actual == ["😀" * 50, "😀" * 50 + "...", None]


def test_fingerprints_distinguish_field_boundaries(spark):
    fingerprints = [
        text.fingerprint(lit(a), lit(b)) for a, b in [("ab", "c"), ("a", "bc")]
    ]
    assert spark.range(1).select(fingerprints[0] != fingerprints[1]).first()[0]


# All malformed JSON below is synthetic test data.
@pytest.mark.parametrize(
    ("expected", "samples"),
    [
        (
            True,
            [
                "{}",
                ' {\n "a": [1, {"b": 2}]\n}\r\n',
                '{"a": 1, "a": 2}',
                '{"seal": {"x": 1}}',
            ],
        ),
        (
            False,
            [
                None,
                "",
                "null",
                "[{}]",
                '"{}"',
                "{",
                "{}{}",
                "{} x",
                "{},{}",
                "{}]",
                "{},",
            ],
        ),
        (False, ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}']),
        (False, ['{"a": "\t"}', '{"a": "\\x"}']),
        (
            False,
            [
                '{},{"seal":"0"}]',
                '{"a": [1',
                '{"a": "',
                "\ufeff{}",
                '{"a": 1 /* no */}',
            ],
        ),
    ],
)
def test_accepts_only_a_single_valid_json_object(spark, expected, samples):
    assert_events_recognised(spark, samples, [expected] * len(samples))


@settings(max_examples=10, deadline=None, database=None)
@given(st.integers())
def test_json_validation_matches_python_on_fuzzed_input(spark, seed):
    def is_object(sample):
        try:
            return isinstance(json.loads(sample), dict)
        except ValueError:
            return False

    rng = random.Random(seed)
    nested = '{"a": [1, 2.5e3, {"b": null}], "c": "x\\"y", "d": true}'
    flat = (
        '{"length": 12, "text": "x\\"y", "other": "z", "speed": 1.5, "success": true}'
    )
    samples = []
    for valid_json in [nested, flat] * 400:
        offset = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *'{}[]",: 0\\'])
        samples.append(
            valid_json[:offset] + replacement + valid_json[offset + rng.randrange(3) :]
        )
    assert_events_recognised(spark, samples, [is_object(sample) for sample in samples])


def test_type_mismatch_does_not_affect_other_fields(spark):
    raw_json = '{"timestamp": "1", "length": 3000000000, "volume": 1.0, "text": [1], "speed": 2}'
    [event] = parse_events(spark, [raw_json])
    assert {k: v for k, v in event.asDict().items() if v is not None} == {
        "text": "[1]",
        "speed": 2,
    }
