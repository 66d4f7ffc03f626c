"""Request text analytics: word frequencies, rankings and writing systems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, desc, explode, lag, when

from speechlog.functions import event
from speechlog.functions.settings import EMOTIONS, lookup_value
from speechlog.functions.text import NO_SCRIPT, dominant_script, words
from speechlog.operators.events import (
    deduplicate_events_with_counts,
    filter_timestamped_events,
    deduplicate_events,
)
from speechlog.plans.ordered import top_per_group, top_ranked

# Expected writing system for each supported language.
LANGUAGE_SCRIPTS = {
    "en": "latin",
    "hi": "devanagari",
    "te": "telugu",
    "es": "latin",
    "fr": "latin",
    "de": "latin",
    "ja": "cjk",
    "zh": "cjk",
}


def word_frequency(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences of each word, optionally by ``group_cols``. Supports streaming input."""
    occurrences = events.select(*group_cols, explode(words(col("text"))).alias("word"))
    return occurrences.groupBy(*group_cols, "word").agg(count("*").alias("frequency"))


def top_words(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent words, breaking ties by code point order."""
    ranked_df = top_ranked(word_frequency(events), [desc("frequency"), "word"], limit)
    return ranked_df.select("rank", "word", "frequency")


def distinctive_words(
    events: DataFrame, limit: int = 10, min_occurrences: int = 20
) -> DataFrame:
    """Return the top words per emotion, ranked by that emotion's share of their occurrences.

    Words below ``min_occurrences`` are excluded because they can have high shares by chance.
    """
    supported_df = events.filter(col("emotion_selected").isin(*EMOTIONS))
    shares = (
        word_frequency(
            deduplicate_events_with_counts(supported_df, event.emotion(), "text"),
            "emotion",
        )
        .withColumn("overall", F.sum("frequency").over(Window.partitionBy("word")))
        .filter(col("overall") >= min_occurrences)
        .withColumn("share", col("frequency") / col("overall"))
    )
    order = [desc("share"), desc("frequency"), "word"]
    ranked_df = top_per_group(shares, ["emotion"], order, limit)
    return ranked_df.select("emotion", "rank", "word", "frequency", "share")


def trending_words(events: DataFrame, limit: int = 10, smoothing: int = 5) -> DataFrame:
    """Return the words with the highest day-over-day growth for each UTC day.

    ``smoothing`` is added to both counts so that an increase from zero to one does not dominate.
    """
    daily_counts = word_frequency(
        deduplicate_events_with_counts(
            filter_timestamped_events(events), event.day(), "text"
        ),
        "day",
    )
    window = Window.partitionBy("word").orderBy("day")
    has_prior_day = lag("day").over(window) == date_sub("day", 1)
    frequency = col("frequency")
    previous_frequency = col("previous_frequency")
    growth_df = (
        daily_counts.withColumn(
            "previous_frequency",
            when(has_prior_day, lag(frequency).over(window)).otherwise(0),
        )
        .filter(frequency > previous_frequency)
        .withColumn(
            "growth", (frequency + smoothing) / (previous_frequency + smoothing)
        )
    )
    ranked_df = top_per_group(growth_df, ["day"], [desc("growth"), "word"], limit)
    return ranked_df.select(
        "day", "rank", "word", frequency, previous_frequency, "growth"
    )


def script_mismatch(events: DataFrame) -> DataFrame:
    """Count requests by supported language and script. A ``mismatch`` produces incorrect speech."""
    supported_df = events.filter(col("language_selected").isin(*LANGUAGE_SCRIPTS))
    counts = (
        deduplicate_events(
            supported_df, event.language(), dominant_script(col("text")).alias("script")
        )
        .groupBy("language", "script")
        .agg(count("*").alias("requests"))
    )
    expected_script = lookup_value(col("language"), LANGUAGE_SCRIPTS)
    return counts.withColumns(
        {
            "share": col("requests")
            / F.sum("requests").over(Window.partitionBy("language")),
            "mismatch": ~col("script").isin(expected_script, NO_SCRIPT),
        }
    )
