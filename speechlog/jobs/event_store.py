"""Event store maintenance jobs: ingestion, export, compaction and data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from speechlog import schemas
from speechlog.functions import event
from speechlog.functions.settings import or_default
from speechlog.operators import audits, logs
from speechlog.plans.ordered import first_per_group
from speechlog.session import run_concurrently
from speechlog.sources.datasets import read_table
from speechlog.sources.events import read_events, write_events
from speechlog.sources.folders import read_event_folder, read_log_lines
from speechlog.sources.tables import AppendTable, bloom_filter_options, publish
from speechlog.sources.workspace import materialize

UNDATED = "undated"

_LINE_KEYS = ("log_name", "line_no")


def export_events(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Append an event table to a JSON Lines store and return the store's contents.

    Events with settings and events with audit details are appended separately, so that each file
    contains only one event type.
    """
    events_df = read_table(spark, events, schemas.EVENT)
    is_audit_event = isnotnull("service")
    write_events(events_df.filter(~is_audit_event), output)
    write_events(events_df.filter(is_audit_event), output)
    return read_events(spark, output, "lines")


def merge_event_files(
    spark: SparkSession, events: str, event_folder: str, output: str
) -> DataFrame:
    """Merge stored events and new event files into one table, deduplicated by request ID.

    Events are immutable: a stored event takes precedence over any file, and among files the
    earliest is kept. The merge therefore only appends events missing from ``events.parquet`` and
    never rewrites history. Invalid files are written to ``quarantine`` with a reason.
    """
    bloom_options = bloom_filter_options("request_id")
    merged = AppendTable(
        spark, f"{output}/events.parquet", schemas.SOURCED_EVENT, **bloom_options
    )
    stored_events = read_table(spark, events, schemas.SOURCED_EVENT)
    merged.append(merged.unseen(stored_events, ["request_id"]).distinct())

    raw_files = read_event_folder(spark, event_folder, keep_empty=True)
    validated_files = materialize(audits.validate_event_files(raw_files))
    quarantine = AppendTable(spark, f"{output}/quarantine")
    invalid_files = validated_files.filter(isnotnull("reason")).drop("event")
    quarantine.append(quarantine.unseen(invalid_files, ["file_name", "modified_at"]))

    file_events = validated_files.filter(isnull("reason")).select(
        "event.*",
        col("modified_at").alias("arrived_at"),
        col("file_name").alias("source_file"),
    )
    new_events = merged.unseen(file_events, ["request_id"])
    merged.append(
        first_per_group(new_events, ["request_id"], ["arrived_at", "source_file"])
    )
    return merged.read()


def compact_events(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Deduplicate an event table, rewrite it partitioned by UTC day, and return daily statistics.

    Rebalancing writes small partitions as one file and splits large ones by the advisory size.
    """
    source = read_table(spark, events, schemas.STORED_EVENT)
    deduplicated = (
        source.distinct().withColumn("day", _day_label()).hint("rebalance", "day")
    )
    compacted = publish(deduplicated, output, partition_by=["day"])

    source_counts = source.groupBy(_day_label()).agg(count("*").alias("rows"))
    daily_stats = compacted.groupBy("day").agg(
        count("*").alias("events"),
        or_default(F.sum("length"), 0).alias("total_length"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return daily_stats.join(source_counts, "day").select(
        "day",
        "events",
        (col("rows") - col("events")).alias("repeats_removed"),
        "total_length",
        "first_timestamp",
        "last_timestamp",
    )


def import_logs(spark: SparkSession, log_folder: str, output: str) -> DataFrame:
    """Write the ``events`` of valid JSON Lines logs in file order; list the ``rejected`` logs."""
    lines = read_log_lines(spark, log_folder)
    rejected = publish(logs.find_rejected_logs(lines), f"{output}/rejected")
    return publish(logs.parse_log_events(lines, rejected), f"{output}/events")


def migrate_logs(
    spark: SparkSession, log_folder: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Copy the old logs' good lines to ``events.parquet`` and their broken ones to ``quarantine``.

    Lines are known by log and number, so a rerun adds only the lines written since the last run.
    """
    lines = logs.classify_log_lines(read_log_lines(spark, log_folder))

    def append_new_lines(table_name: str, disposition: str, columns: str) -> DataFrame:
        table = AppendTable(spark, f"{output}/{table_name}")
        rows = lines.filter(col("disposition") == disposition).select(
            *_LINE_KEYS, columns
        )
        table.append(table.unseen(rows, _LINE_KEYS))
        return table.read()

    migrated, quarantined = run_concurrently(
        spark,
        lambda: append_new_lines("events.parquet", logs.MIGRATED, "event.*"),
        lambda: append_new_lines("quarantine", logs.QUARANTINED, "line"),
    )
    return migrated, quarantined


def check_event_quality(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write events that fail validation to ``offenders`` and per-rule counts to ``violations``."""
    invalid_events = audits.find_invalid_events(
        read_table(spark, events, schemas.STORED_EVENT)
    )
    stored_invalid_events = publish(invalid_events, f"{output}/offenders")
    return publish(
        audits.count_rule_violations(stored_invalid_events), f"{output}/violations"
    )


def _day_label() -> Column:
    return or_default(event.day().cast("string"), UNDATED).alias("day")
