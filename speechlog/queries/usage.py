"""Service usage queries: request volume, word frequency, text length and client behavior."""

from pyspark.sql import DataFrame, SparkSession

from speechlog.jobs import rollups
from speechlog.operators import clients, metrics, words
from speechlog.sources.datasets import load, get_table_path
from speechlog.sources.workspace import new_temp_path


def window_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored request metrics per minute, hour and day."""
    events_path = get_table_path(data_dir, "speech_events")
    return rollups.backfill_metrics(spark, events_path, new_temp_path(spark, "metrics"))


def daily_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incremental load into the daily usage table and return its final state."""
    events_path = get_table_path(data_dir, "speech_events")
    return rollups.update_daily_usage(
        spark, events_path, new_temp_path(spark, "daily-usage")
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text and client counts per day and trailing week."""
    events_path = get_table_path(data_dir, "speech_events")
    return rollups.estimate_distincts(
        spark, events_path, new_temp_path(spark, "distincts")
    )


def length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sorted histogram of all stored text lengths in buckets of 50."""
    return metrics.length_distribution(load(spark, data_dir, "speech_events"))


def length_profile_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length histograms with cumulative shares to assess the impact of a length limit."""
    return metrics.length_profile(load(spark, data_dir, "speech_events"))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all stored texts."""
    return words.word_frequency(load(spark, data_dir, "speech_events"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently synthesized words."""
    return words.top_words(load(spark, data_dir, "speech_events"))


def typical_words_by_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words for each selected emotion."""
    return words.distinctive_words(load(spark, data_dir, "speech_events"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten words by day-over-day growth in usage."""
    return words.trending_words(load(spark, data_dir, "speech_events"))


def language_script_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose text is in a script that does not match the selected language."""
    return words.script_mismatch(load(spark, data_dir, "speech_events"))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by client and return each session's size and distinct text count."""
    return clients.client_sessions(load(spark, data_dir, "speech_events"))


def client_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for client cohorts grouped by first-seen date."""
    events = load(spark, data_dir, "speech_events")
    calls = load(spark, data_dir, "api_calls")
    return clients.client_cohorts(events, calls)


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of rapid client retries and report whether each eventually returned audio."""
    calls = load(spark, data_dir, "api_calls")
    replies = load(spark, data_dir, "engine_replies")
    return clients.retry_chains(calls, replies)


def synthesis_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily synthesis calls and engine time that a one-day audio cache would save."""
    return clients.cache_savings(load(spark, data_dir, "speech_events"))
