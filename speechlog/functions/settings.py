"""Defaults, valid ranges and display labels for the six request settings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

from speechlog.functions.numeric import clamp

SETTINGS = ("voice", "language", "emotion", "speed", "pitch", "volume")

# Supported values, defaults and valid ranges.
LANGUAGES = ("en", "hi", "te", "es", "fr", "de", "ja", "zh")
EMOTIONS = ("happy", "sad", "angry", "calm")
EMOTION_ICONS = {"happy": "😊", "sad": "😢", "angry": "😠", "calm": "😌"}
DEFAULT_VOICE = "female"
DEFAULT_LANGUAGE = "en"
DEFAULT_EMOTION = "happy"
DEFAULT_FACTOR = 1.0
DEFAULT_VOLUME = 100
FACTOR_RANGE = (0.5, 2.0)
VOLUME_RANGE = (0, 100)
NORMAL_WORDS_PER_MINUTE = 200


def or_default(value: Column, default: object) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def lookup_value(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small literal map, returning null if it is not found."""
    literal_map = create_map(
        *[lit(part) for entry in mapping.items() for part in entry]
    )
    return try_element_at(literal_map, key)


def emotion_or_default(emotion: Column) -> Column:
    """Return the emotion if it exactly matches one of `EMOTIONS`, otherwise the default."""
    return when(emotion.isin(*EMOTIONS), emotion).otherwise(DEFAULT_EMOTION)


def clamped_factor(factor: Column) -> Column:
    """Clamp a speed or pitch to its range. Nulls are defaulted first, or they would clamp to 2."""
    return clamp(or_default(factor, DEFAULT_FACTOR), FACTOR_RANGE)


def clamped_volume(volume: Column) -> Column:
    """Clamp a volume to its range, replacing null with the default."""
    return clamp(or_default(volume, DEFAULT_VOLUME), VOLUME_RANGE).cast("int")


def controls_in_range(speed: Column, pitch: Column, volume: Column) -> Column:
    """Return false if any control is out of range, else null if any is null, else true."""
    factors_in_range = speed.between(*FACTOR_RANGE) & pitch.between(*FACTOR_RANGE)
    return factors_in_range & volume.between(*VOLUME_RANGE)


def speech_rate(speed: Column) -> Column:
    """Convert a clamped speed to words per minute. The result is truncated, so 1.15 gives 229."""
    return (speed * NORMAL_WORDS_PER_MINUTE).cast("int")


def speed_label(speed: Column) -> Column:
    """Format a clamped speed to match the UI slider: ``1x``, ``0.5x``, ``1.15x``."""
    return concat(regexp_replace(speed.cast("string"), r"\.0\z", ""), lit("x"))


def pitch_label(pitch: Column) -> Column:
    """Label a pitch as ``Low``, ``Normal`` or ``High``."""
    return (
        when(pitch < DEFAULT_FACTOR, "Low")
        .when(pitch > DEFAULT_FACTOR, "High")
        .otherwise("Normal")
    )


def volume_label(volume: Column) -> Column:
    """Format a volume as a percentage."""
    return concat(volume.cast("string"), lit("%"))


def playback_gain(volume: Column) -> Column:
    """Convert a volume to a playback gain between 0 and 1."""
    return volume / VOLUME_RANGE[1]


def breakdown_label(setting: Column, value: Column) -> Column:
    """Format a dashboard label: icons for known emotions, uppercase for voices and languages."""
    icon = coalesce(lookup_value(value, EMOTION_ICONS), value)
    return when(setting == "emotion", icon).otherwise(upper(value))
