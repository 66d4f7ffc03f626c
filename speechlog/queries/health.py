"""Service health queries: latency, failures, load and late data."""

from pyspark.sql import DataFrame, SparkSession

from speechlog.operators import latency, traffic
from speechlog.sources.datasets import load


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles and characters per second by provider and language."""
    return latency.latency_percentiles(load(spark, data_dir, "speech_events"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily synthesis latency percentiles per provider."""
    return latency.approx_latency_percentiles(load(spark, data_dir, "speech_events"))


def slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-latency outliers among requests of the same provider, language and size."""
    return latency.find_slow_requests(load(spark, data_dir, "speech_events"))


def engine_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engine outcomes by day and host."""
    calls = load(spark, data_dir, "api_calls")
    replies = load(spark, data_dir, "engine_replies")
    return latency.engine_failure_rates(calls, replies)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly peak synthesis concurrency and the number of replicas it requires."""
    calls = load(spark, data_dir, "api_calls")
    replies = load(spark, data_dir, "engine_replies")
    return traffic.peak_concurrency(calls, replies)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request counts with surges and outages flagged."""
    return traffic.traffic_anomalies(load(spark, data_dir, "speech_events"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events a stream would drop at each watermark delay."""
    return traffic.arrival_lateness(load(spark, data_dir, "speech_events"))
