"""Parse, validate and normalize client requests for the speech engine.

All three steps are plain column expressions: they need no shuffle, support streaming, and flag
invalid rows instead of failing the job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    is_variant_null,
    isnull,
    struct,
    try_variant_get,
    when,
)

from speechlog import schemas
from speechlog.functions import json_text, settings
from speechlog.functions.settings import or_default
from speechlog.functions.text import trim_form_field
from speechlog.plans.broadcasting import broadcast_if_small

ACCEPTED = "accepted"
TEXT_REQUIRED = "text_required"
TOO_LONG = "too_long"

# Built-in styles: emotion, prefix, suffix and speed multiplier.
STANDARD_STYLES = (
    ("happy", "", "! 😊", 1.1),
    ("sad", "", "... 😢", 0.8),
    ("angry", "", "!! 😠", 1.2),
    ("calm", "", ". 😌", 0.7),
)

# VARIANT distinguishes a missing key from a JSON null, and a number from a numeric string.
_BODY = schemas.record(
    text=schemas.VARIANT,
    voice=schemas.STRING,
    language=schemas.STRING,
    emotion=schemas.STRING,
    speed=schemas.VARIANT,
    pitch=schemas.VARIANT,
    volume=schemas.VARIANT,
)
_CONTROLS = ("speed", "pitch", "volume")
_DECIMAL = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
_INTEGER = r"\A\s*[+-]?\d++\s*\z"


@dataclass(frozen=True)
class TextValidationRule:
    """Constraints that an entry point enforces on request text."""

    trim: bool = False
    max_length: int | None = None

    def length(self, text: Column) -> Column:
        """Return the length in code points after optional trimming, or 0 for null text."""
        text = or_default(text, "")
        return F.length(trim_form_field(text) if self.trim else text)

    def verdict(self, text: Column) -> Column:
        """Return the validation result: ``accepted``, ``text_required`` or ``too_long``."""
        length = self.length(text)
        result = when(length == 0, TEXT_REQUIRED)
        if self.max_length is not None:
            result = result.when(length > self.max_length, TOO_LONG)
        return result.otherwise(ACCEPTED)


SERVER_RULE = TextValidationRule()
PAGE_RULE = TextValidationRule(trim=True)
LEGACY_PAGE_RULE = TextValidationRule(trim=True, max_length=500)


def parse_requests(calls: DataFrame, body_column: str = "body") -> DataFrame:
    """Replace a JSON column with ``bad_field``, the text and the six settings, applying defaults.

    Controls may be numbers, booleans or numeric strings. ``bad_field`` names the first invalid
    field, in the order body, speed, pitch, volume, text; the other new columns are then null.
    Values are not trimmed or clamped here.
    """
    payload = col("sent")
    fields = {
        "text": _parse_text(payload["text"]),
        "voice": or_default(payload["voice"], settings.DEFAULT_VOICE),
        "language": or_default(payload["language"], settings.DEFAULT_LANGUAGE),
        "emotion": or_default(payload["emotion"], settings.DEFAULT_EMOTION),
        "speed": _parse_factor(payload["speed"]),
        "pitch": _parse_factor(payload["pitch"]),
        "volume": _parse_volume(payload["volume"]),
    }
    bad_field = when(payload.isNull(), "body")
    for name in (*_CONTROLS, "text"):
        bad_field = bad_field.when(col(name).isNull(), name)
    return (
        json_text.with_json_object(calls, "sent", col(body_column), _BODY)
        .withColumns(fields)
        .withColumn("bad_field", json_text.evaluate_once(bad_field))
        .withColumns({name: when(isnull("bad_field"), col(name)) for name in fields})
        .drop(body_column, "sent")
    )


def parse_text_only(calls: DataFrame, body_column: str = "body") -> DataFrame:
    """Like `parse_requests`, but for the legacy endpoint, which only reads the ``text`` key."""
    payload = col("sent")
    bad_field = when(payload.isNull(), "body").when(isnull("text"), "text")
    return (
        json_text.with_json_object(calls, "sent", col(body_column), _BODY[:1])
        .withColumn("text", _parse_text(payload["text"]))
        .withColumn("bad_field", bad_field)
        .drop(body_column, "sent")
    )


def validate_requests(
    requests: DataFrame, rule: TextValidationRule = SERVER_RULE
) -> tuple[DataFrame, DataFrame]:
    """Split the input into the accepted requests and the rejected ones with their ``reason``."""
    validated = requests.withColumn("reason", rule.verdict(col("text")))
    is_accepted = col("reason") == ACCEPTED
    return validated.filter(is_accepted).drop("reason"), validated.filter(~is_accepted)


def compare_text_rules(requests: DataFrame) -> DataFrame:
    """Add the validation results of the server, page and legacy page rules for comparison."""
    text = col("text")
    return requests.withColumns(
        {
            "trimmed_length": PAGE_RULE.length(text),
            "server_verdict": SERVER_RULE.verdict(text),
            "page_verdict": PAGE_RULE.verdict(text),
            "legacy_verdict": LEGACY_PAGE_RULE.verdict(text),
        }
    )


def normalize_emotion(requests: DataFrame) -> DataFrame:
    """Normalize ``emotion`` to one of the four supported values."""
    return requests.withColumn("emotion", settings.emotion_or_default(col("emotion")))


def clamp_controls(requests: DataFrame) -> DataFrame:
    """Apply defaults to ``speed``, ``pitch`` and ``volume`` and clamp them to valid ranges."""
    return requests.withColumns(
        {
            "speed": settings.clamped_factor(col("speed")),
            "pitch": settings.clamped_factor(col("pitch")),
            "volume": settings.clamped_volume(col("volume")),
        }
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize all six settings, leaving voice and language validation to the engine."""
    defaults = {
        "voice": or_default(col("voice"), settings.DEFAULT_VOICE),
        "language": or_default(col("language"), settings.DEFAULT_LANGUAGE),
    }
    return (
        requests.withColumns(defaults)
        .transform(normalize_emotion)
        .transform(clamp_controls)
    )


def control_labels(requests: DataFrame) -> DataFrame:
    """Clamp the controls and add display labels, playback gain and words per minute."""
    speed, pitch, volume = (col(name) for name in _CONTROLS)
    return clamp_controls(requests).withColumns(
        {
            "speed_label": settings.speed_label(speed),
            "pitch_label": settings.pitch_label(pitch),
            "volume_label": settings.volume_label(volume),
            "gain": settings.playback_gain(volume),
            "words_per_minute": settings.speech_rate(speed),
        }
    )


def apply_emotion(requests: DataFrame, styles: DataFrame | None = None) -> DataFrame:
    """Add ``styled_text``, the text wrapped in its emotion's prefix and suffix.

    Engines have no emotion control, so emotion is conveyed through punctuation. An emotion without
    a style falls back to the default; ``style`` and ``speed_multiplier`` report which was used.
    """
    style = col("chosen")
    return with_style(requests, styles).select(
        *requests.columns,
        style["emotion"].alias("style"),
        concat(style["prefix"], "text", style["suffix"]).alias("styled_text"),
        style["speed_multiplier"].alias("speed_multiplier"),
    )


def with_style(requests: DataFrame, styles: DataFrame | None = None) -> DataFrame:
    """Add a ``chosen`` struct with the style for each request's emotion, or the default style."""
    if styles is None:
        styles = requests.sparkSession.createDataFrame(
            STANDARD_STYLES, schemas.EMOTION_STYLE
        )
    style = struct("emotion", "prefix", "suffix", "speed_multiplier").alias("chosen")
    fallback = (
        styles.filter(col("emotion") == settings.DEFAULT_EMOTION).select(style).scalar()
    )
    joined = requests.join(
        broadcast_if_small(styles.select("emotion", style)), "emotion", "left"
    )
    return joined.select(
        *requests.columns, coalesce("chosen", fallback).alias("chosen")
    )


def _parse_text(value: Column) -> Column:
    """Parse text, returning an empty string if missing or null, and null (invalid) if non-string."""
    is_missing = value.isNull() | is_variant_null(value)
    return when(is_missing, "").otherwise(json_text.string_value(value))


def _parse_factor(value: Column) -> Column:
    """Parse a speed or pitch factor, returning null if invalid.

    Strings must match a decimal pattern because the cast alone would accept ``NaN`` and ``1d``.
    """
    has_valid_format = or_default(json_text.string_value(value).rlike(_DECIMAL), True)
    number = try_variant_get(value, "$", "double")
    return when(value.isNull(), settings.DEFAULT_FACTOR).when(has_valid_format, number)


def _parse_volume(value: Column) -> Column:
    """Parse a volume, truncated and clamped to the 64-bit integer range. Return null if invalid."""
    is_number = json_text.json_type(value) == "number"
    is_integer_string = json_text.string_value(value).rlike(_INTEGER)
    bound = when(try_variant_get(value, "$", "double") < 0, -(2**63)).otherwise(
        2**63 - 1
    )
    return coalesce(
        when(value.isNull(), settings.DEFAULT_VOLUME),
        try_variant_get(value, "$", "bigint"),
        when(is_number | is_integer_string, bound),
    )
