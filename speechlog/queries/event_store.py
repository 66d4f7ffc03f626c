"""Queries that read, maintain and audit the event stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from speechlog.functions import event
from speechlog.functions.text import is_blank
from speechlog.jobs import event_store
from speechlog.jobs.erasure import erase_clients
from speechlog.operators import audits, events, logs
from speechlog.sources.datasets import load, get_table_path
from speechlog.sources.events import read_events
from speechlog.sources.workspace import new_temp_path


def read_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event folder into a typed DataFrame, skipping unreadable files."""
    return read_events(spark, get_table_path(data_dir, "event_files"))


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the JSON Lines logs and return the events from valid logs, numbered in file order."""
    imported = event_store.import_logs(
        spark,
        get_table_path(data_dir, "event_log_lines"),
        new_temp_path(spark, "log-import"),
    )
    return imported.select(
        "log_name",
        "position",
        "line_no",
        "timestamp",
        "request_id",
        "text",
        "length",
        "filename",
    )


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the analytics columns, with event time and a display time at UTC+05:30."""
    return events.project_events(load(spark, data_dir, "speech_events"), zone="+05:30")


def export_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event table to a new JSON store and read it back."""
    events_path = get_table_path(data_dir, "speech_events")
    return event_store.export_events(spark, events_path, new_temp_path(spark, "export"))


def merge_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event folder into the event table and return each request with its source."""
    merged = event_store.merge_event_files(
        spark,
        get_table_path(data_dir, "speech_events"),
        get_table_path(data_dir, "event_files"),
        new_temp_path(spark, "merge"),
    )
    return merged.select(
        "request_id",
        "source_file",
        "arrived_at",
        "timestamp",
        "text",
        "length",
        "voice_provider",
    )


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event table by day and return daily stats, including duplicates removed."""
    events_path = get_table_path(data_dir, "speech_events")
    return event_store.compact_events(
        spark, events_path, new_temp_path(spark, "compaction")
    )


def migrate_legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy logs and label every line as migrated, quarantined or blank."""
    migrated, quarantined = event_store.migrate_logs(
        spark,
        get_table_path(data_dir, "event_log_lines"),
        new_temp_path(spark, "migration"),
    )
    blank = load(spark, data_dir, "event_log_lines").filter(is_blank(col("line")))

    def label_lines(lines: DataFrame, disposition: str, *extra_cols: str) -> DataFrame:
        label = lit(disposition).alias("disposition")
        return lines.select("log_name", "line_no", label, *extra_cols)

    timestamped = migrated.withColumn("event_time", event.time())
    skipped = label_lines(quarantined, logs.QUARANTINED).union(
        label_lines(blank, logs.BLANK)
    )
    return label_lines(
        timestamped, logs.MIGRATED, "request_id", "event_time", "length"
    ).unionByName(skipped, allowMissingColumns=True)


def erase_client_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all stores without three clients and report erased and retained rows per store."""
    client_ips = ["192.0.2.10", "10.0.0.3", "2001:db8:1::5"]
    return erase_clients(spark, client_ips, data_dir, new_temp_path(spark, "erased"))


def event_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit result for every file in the event folder."""
    return audits.audit_event_files(load(spark, data_dir, "event_files"))


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged keys and value types with the declared schema."""
    return audits.detect_schema_drift(load(spark, data_dir, "event_files"))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that fail the data quality rules and report violations per rule."""
    events_path = get_table_path(data_dir, "speech_events")
    return event_store.check_event_quality(
        spark, events_path, new_temp_path(spark, "quality")
    )


def writer_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the UTC offsets of each host's local timestamps and when they applied."""
    return audits.infer_utc_offsets(load(spark, data_dir, "speech_events"))
