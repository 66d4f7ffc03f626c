"""Sinks that write running aggregates to the console, to tables, or to both."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from speechlog.sources.tables import COMMIT, AppendTable, KeyedTable, SnapshotTable
from speechlog.sources.workspace import cached
from speechlog.streaming.runner import consume_batch, idempotent_batch_writer

TOP_ROWS = 10
PAGE_ROWS = 100


@dataclass(frozen=True)
class Report:
    """A running aggregate with one row per ``keys``, emitted every ``interval``.

    Each trigger emits the changed rows in ``update`` mode and all rows in ``complete`` mode. A
    large report can set ``ranked_by`` to display only its top rows by that column.
    """

    name: str
    rows: DataFrame
    keys: tuple[str, ...]
    mode: str
    interval: str
    ranked_by: str | None = None

    def in_reading_order(self, df: DataFrame) -> DataFrame:
        """Sort report rows by ``ranked_by`` descending, if set, and then by key."""
        rank_order = [desc(self.ranked_by)] if self.ranked_by else []
        return df.orderBy(*rank_order, *self.keys)

    def for_people(self, output: str) -> Callable[[DataFrame, int], DataFrame]:
        """Return a function that maps a micro-batch and its ID to the rows to display.

        The ranking value never decreases, so the new top rows come from the previous top rows and
        the updated rows. They are persisted under ``output`` to avoid re-ranking the full report.
        """
        if self.ranked_by is None:
            return lambda batch, _: batch
        spark = self.rows.sparkSession
        schema = self.rows.schema
        top_table = SnapshotTable(spark, f"{output}/leaders/{self.name}", schema)
        latest = max_by(struct(*schema.names), self.ranked_by).alias("row")

        def merge_top_rows(batch: DataFrame, batch_id: int) -> DataFrame:
            candidates = (
                batch.union(top_table.read())
                .groupBy(*self.keys)
                .agg(latest)
                .select("row.*")
            )
            if batch_id in top_table.commits:
                consume_batch(batch)
            top_table.replace(
                self.in_reading_order(candidates).limit(TOP_ROWS), batch_id
            )
            return top_table.read()

        return merge_top_rows


def print_pages(title: str, df: DataFrame) -> None:
    """Print all rows untruncated with a header per page, fetching one partition at a time."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns)).fillna(
        "NULL"
    )
    row_iter = string_df.toLocalIterator()
    while page := list(islice(row_iter, PAGE_ROWS)):
        cells = [df.columns, *page]
        widths = [max(map(len, column)) for column in zip(*cells)]
        print(
            "\n".join(
                [title, *(" | ".join(map(str.ljust, row, widths)) for row in cells), ""]
            )
        )


class Sink(Protocol):
    """A destination for reports. Implementations can wrap any Spark stream writer."""

    def writer(self, report: Report, output: str) -> DataStreamWriter:
        """Return the stream writer for a report. ``output`` is where the job stores its progress."""

    def read(self, report: Report) -> DataFrame:
        """Read the rows written so far."""


class ConsoleSink:
    """A sink that prints each trigger's rows in full."""

    def writer(self, report: Report, output: str) -> DataStreamWriter:
        """Return a writer that prints paginated output without truncating values or rows."""
        get_display_rows = report.for_people(output)

        def print_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(get_display_rows(batch, batch_id)) as df:
                print_pages(
                    f"{report.name}, trigger {batch_id}", report.in_reading_order(df)
                )

        return report.rows.writeStream.outputMode(report.mode).foreachBatch(print_batch)

    def read(self, report: Report) -> DataFrame:
        """Raise ``ValueError``, since console output is not persisted."""
        raise ValueError(
            f"{report.name} went to the console; a TableSink would have kept it"
        )


@dataclass(frozen=True)
class TableSink:
    """A sink that stores each report's current rows in a table named after the report."""

    folder: str

    def writer(self, report: Report, output: str) -> DataStreamWriter:
        """Return a writer that upserts changed rows, or overwrites the table in complete mode."""
        table = self._table(report)
        write = table.upsert if isinstance(table, KeyedTable) else table.replace
        return idempotent_batch_writer(report.rows, write, table.commits, report.mode)

    def read(self, report: Report) -> DataFrame:
        """Read the latest version of every row."""
        return self._table(report).read()

    def _table(self, report: Report) -> KeyedTable | SnapshotTable:
        spark = report.rows.sparkSession
        path = f"{self.folder}/{report.name}"
        if report.mode == "update":
            return KeyedTable(spark, path, report.rows.schema, report.keys)
        return SnapshotTable(spark, path, report.rows.schema)


@dataclass(frozen=True)
class TranscriptSink:
    """A sink that prints each trigger's rows in full and persists them for later review."""

    folder: str

    def writer(self, report: Report, output: str) -> DataStreamWriter:
        """Return a writer that appends each trigger's rows to the transcript, then prints from it."""
        get_display_rows = report.for_people(output)
        transcript = self._transcript(report)

        def append_and_print(batch: DataFrame, batch_id: int) -> None:
            transcript.append(get_display_rows(batch, batch_id), batch_id)
            committed_df = transcript.read_commits([batch_id]).drop(COMMIT)
            print_pages(
                f"{report.name}, trigger {batch_id}",
                report.in_reading_order(committed_df),
            )

        return idempotent_batch_writer(
            report.rows, append_and_print, transcript.commits, report.mode
        )

    def read(self, report: Report) -> DataFrame:
        """Read every emitted row, with its batch ID in the ``trigger`` column."""
        transcript = self._transcript(report)
        df = transcript.read_commits(sorted(transcript.commits))
        return df.withColumnRenamed(COMMIT, "trigger")

    def _transcript(self, report: Report) -> AppendTable:
        df = report.rows
        return AppendTable(df.sparkSession, f"{self.folder}/{report.name}", df.schema)
