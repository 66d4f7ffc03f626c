"""Column expressions for event analytics: event time and defaults for missing fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from speechlog.functions import clock
from speechlog.functions.settings import (
    DEFAULT_EMOTION,
    DEFAULT_FACTOR,
    DEFAULT_LANGUAGE,
    or_default,
)

UNKNOWN = "unknown"
BUCKET_WIDTH = 50


def second() -> Column:
    """Return the synthesis end time in whole epoch seconds."""
    return clock.epoch_second(col("timestamp")).alias("second")


def time() -> Column:
    """Return the synthesis end timestamp. The timezone-naive ``datetime`` field is never used."""
    return clock.event_time(col("timestamp")).alias("event_time")


def day() -> Column:
    """Return the UTC date on which synthesis ended."""
    return clock.utc_date(second()).alias("day")


def recency_sort_key() -> Column:
    """Return a newest-first sort key that treats a null timestamp as the Unix epoch."""
    return (0.0 - or_default(col("timestamp"), 0.0)).alias("age")


def voice() -> Column:
    """Return the selected voice, or `UNKNOWN` if null."""
    return or_default(col("voice_selection"), UNKNOWN).alias("voice")


def emotion() -> Column:
    """Return the selected emotion, or the default if null."""
    return or_default(col("emotion_selected"), DEFAULT_EMOTION).alias("emotion")


def language() -> Column:
    """Return the selected language, or the default if null."""
    return or_default(col("language_selected"), DEFAULT_LANGUAGE).alias("language")


def speed() -> Column:
    """Return the speed as logged, or the default if null."""
    return or_default(col("speed"), DEFAULT_FACTOR).alias("speed")


def pitch() -> Column:
    """Return the pitch as logged, or the default if null."""
    return or_default(col("pitch"), DEFAULT_FACTOR).alias("pitch")


def provider() -> Column:
    """Return the provider that synthesized the audio, or `UNKNOWN` if null."""
    return or_default(col("voice_provider"), UNKNOWN).alias("provider")


def host() -> Column:
    """Return the host that served the request, or `UNKNOWN` if null."""
    return or_default(col("hostname"), UNKNOWN).alias("host")


def audio_name() -> Column:
    """Return the event's file name in the audio store, or null if ``filename`` is null."""
    extension = or_default(col("output_format"), "mp3")
    return concat("filename", lit("."), extension).alias("name")


def length_bucket(width: int = BUCKET_WIDTH) -> Column:
    """Return the bucket index (not its boundary): ``length / width``, truncated toward zero."""
    return (col("length") / width).cast("int").alias("length_bucket")
