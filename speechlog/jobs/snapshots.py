"""Jobs that publish snapshot documents for the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from speechlog import schemas
from speechlog.operators import logs, snapshot
from speechlog.operators.events import prune_to_recent_range, recent_events
from speechlog.session import run_concurrently
from speechlog.sources.events import Layout, parse_event_files, read_events
from speechlog.sources.folders import read_event_folder, read_log_lines
from speechlog.sources.tables import SnapshotTable, publish
from speechlog.sources.workspace import cached

_RANKED_FIELDS = StructType([schemas.EVENT["request_id"], *snapshot.AGGREGATED_FIELDS])


class SnapshotStore:
    """An analytics snapshot in a folder: ``tallies``, ``recent`` events and a JSON ``document``."""

    def __init__(
        self, spark: SparkSession, output: str, event_schema: StructType
    ) -> None:
        ranked_schema = StructType([*event_schema, StructField("rank", schemas.INT)])
        self.tallies = SnapshotTable(
            spark, f"{output}/tallies", snapshot.SNAPSHOT_AGGREGATE
        )
        self.recent = SnapshotTable(spark, f"{output}/recent", ranked_schema)
        self.document = SnapshotTable(spark, f"{output}/document", file_format="json")

    def replace(
        self, aggregates: DataFrame, recent: DataFrame, commit_number: int | None = None
    ) -> None:
        """Write a new snapshot. The document is built from the stored tables and committed last."""
        run_concurrently(
            aggregates.sparkSession,
            lambda: self.tallies.replace(aggregates, commit_number),
            lambda: self.recent.replace(recent, commit_number),
        )
        document = snapshot.snapshot_document(self.tallies.read(), self.recent.read())
        self.document.replace(document, commit_number)

    def rows(self, label: str) -> DataFrame:
        """Return ``(section, item, value)`` rows, identifying recent events by ``label``."""
        metrics = snapshot.snapshot_rows(self.tallies.read())
        return metrics.union(snapshot.recent_rows(self.recent.read(), label))


def publish_snapshot(
    spark: SparkSession, events: str, output: str, layout: Layout = "file"
) -> SnapshotStore:
    """Publish totals, averages, three breakdowns and the ten latest events of an event folder.

    Unreadable files are skipped, and a missing or empty folder yields zeros and empty collections.
    The folder is listed and read once; only the ten latest files are reparsed with the full schema.
    """

    def write_snapshot(
        all_events: DataFrame, recent_candidates: DataFrame
    ) -> SnapshotStore:
        store = SnapshotStore(spark, output, recent_candidates.schema)
        store.replace(
            snapshot.aggregate_events(all_events), recent_events(recent_candidates)
        )
        return store

    if layout != "file":
        events_df = read_events(spark, events, layout)
        return write_snapshot(events_df, prune_to_recent_range(events_df))
    files = read_event_folder(spark, events)
    with cached(parse_event_files(files, _RANKED_FIELDS)) as projected:
        latest_files = [row.file_name for row in recent_events(projected).collect()]
        return write_snapshot(
            projected,
            parse_event_files(files.filter(files["file_name"].isin(latest_files))),
        )


def publish_log_snapshots(
    spark: SparkSession, log_folder: str, output: str
) -> DataFrame:
    """Publish one JSON document per log with its metrics and last ten events, or its error."""
    lines = read_log_lines(spark, log_folder, keep_empty=True)
    snapshots = publish(logs.log_snapshot(lines), f"{output}/snapshots")
    publish(logs.log_documents(snapshots), f"{output}/documents", "json")
    return snapshots
