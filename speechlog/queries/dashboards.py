"""Queries for the current and legacy dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, try_element_at

from speechlog.jobs import snapshots
from speechlog.operators import events, logs, snapshot
from speechlog.sources.datasets import load, get_table_path
from speechlog.sources.workspace import new_temp_path


def analytics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event files' snapshot and return its metrics, breakdowns and ten latest files."""
    events_path = get_table_path(data_dir, "event_files")
    store = snapshots.publish_snapshot(
        spark, events_path, new_temp_path(spark, "snapshot")
    )
    return store.rows("file_name")


def legacy_log_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each log's snapshot and return its metrics and tail, or its first invalid line."""
    snapshots_df = snapshots.publish_log_snapshots(
        spark,
        get_table_path(data_dir, "event_log_lines"),
        new_temp_path(spark, "log-snapshots"),
    )
    tail_cols = {
        "tail_lines": array_join(col("tail.line_no").cast("array<string>"), ","),
        "last_timestamp": try_element_at("tail.event.timestamp", lit(-1)),
    }
    return snapshots_df.withColumns(tail_cols).drop("tail")


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise events in one row: count, mean length, speed and pitch, and last request time."""
    return snapshot.request_summary(
        snapshot.aggregate_events(load(spark, data_dir, "speech_events"))
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest events with all columns and their rank."""
    return events.recent_events(
        events.prune_to_recent_range(load(spark, data_dir, "speech_events"))
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics and labelled voice, emotion and language panels."""
    return snapshot.dashboard_panels(
        snapshot.aggregate_events(load(spark, data_dir, "speech_events"))
    )


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest events with previews, numbered in descending order from the total."""
    return snapshot.activity_feed(load(spark, data_dir, "speech_events"))


def legacy_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten events of each valid log in file order, with short previews."""
    return logs.log_activity_feed(load(spark, data_dir, "event_log_lines"))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage for every combination of voice, emotion and language, with subtotals."""
    return snapshot.usage_cube(load(spark, data_dir, "speech_events"))
