"""Queries that fit models to the input tables. Predictions use the last week as a holdout set."""

from pyspark.sql import DataFrame, SparkSession

from speechlog.models import (
    demand,
    failure_risk,
    presets,
    robust_fit,
    synthesis_time,
    topics,
)
from speechlog.models.suggestions import EMOTION_SUGGESTER, LANGUAGE_SUGGESTER
from speechlog.sources.datasets import load, get_table_path
from speechlog.sources.workspace import new_temp_path


def robust_latency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed overhead and per-character latency for each provider and language."""
    return robust_fit.fit_robust_latency(load(spark, data_dir, "speech_events"))


def control_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster speed, pitch and volume settings into six presets and assign each to the nearest."""
    return presets.cluster_control_presets(load(spark, data_dir, "speech_events"))


def request_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the request texts, with their top terms and share of requests."""
    return topics.discover_topics(load(spark, data_dir, "speech_events"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly request counts for the holdout week."""
    return demand.backtest_demand(load(spark, data_dir, "speech_events"))


def latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual synthesis latency for each request in the holdout week."""
    events_path = get_table_path(data_dir, "speech_events")
    return synthesis_time.backtest_time_model(
        spark, events_path, new_temp_path(spark, "time-model")
    )


def engine_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted failure risk and actual outcome for answered calls in the holdout week."""
    calls_path = get_table_path(data_dir, "api_calls")
    replies_path = get_table_path(data_dir, "engine_replies")
    return failure_risk.backtest_risk_model(
        spark, calls_path, replies_path, new_temp_path(spark, "risk-model")
    )


def emotion_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggested and selected emotion for each request in the holdout week."""
    events_path = get_table_path(data_dir, "speech_events")
    return EMOTION_SUGGESTER.backtest(
        spark, events_path, new_temp_path(spark, "emotion-model")
    )


def language_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggested and selected language for each request in the holdout week."""
    events_path = get_table_path(data_dir, "speech_events")
    return LANGUAGE_SUGGESTER.backtest(
        spark, events_path, new_temp_path(spark, "language-model")
    )
