"""Replay historical data through a streaming job, to backfill its tables or to test it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, unix_micros
from pyspark.sql.types import StructType

from speechlog.session import SHUFFLE_PARTITIONS, shuffle_partitions
from speechlog.sources import filesystem
from speechlog.sources.datasets import watch_table
from speechlog.sources.events import stream_events
from speechlog.sources.workspace import new_temp_path
from speechlog.streaming.runner import RunOptions, StreamJob

DEFAULT_NUM_SLICES = 3

_SLICE_COLUMN = "slice"
_ROWS_PER_PARTITION = 25_000


@dataclass(frozen=True)
class History:
    """Historical rows and the name of the timestamp column that defines their arrival order."""

    rows: DataFrame
    arrived: str

    def stage(self, folder: str, num_slices: int) -> int:
        """Write the rows partitioned into time slices of similar size, and return the row count."""
        arrival_micros = unix_micros(self.arrived)
        quantiles = [i / num_slices for i in range(1, num_slices + 1)]
        row_count, upper_bounds = self.rows.agg(
            count("*"), percentile_approx(arrival_micros, quantiles, 100)
        ).first()
        slice_id = sum(
            (
                (arrival_micros > bound).cast("int")
                for bound in (upper_bounds or [])[:-1]
            ),
            lit(0),
        )
        self._write(self.rows.withColumn(_SLICE_COLUMN, slice_id), folder)
        return row_count

    def watch(self, folder: str) -> DataFrame:
        """Stream the staged rows as they arrive in ``folder``."""
        return watch_table(self.rows.sparkSession, folder, self.rows.schema)

    def _write(self, sliced_df: DataFrame, folder: str) -> None:
        sliced_df.write.partitionBy(_SLICE_COLUMN).parquet(folder)


@dataclass(frozen=True)
class FolderHistory(History):
    """Packed event files, replayed as JSON text and parsed with an event ``schema``."""

    schema: StructType

    def watch(self, folder: str) -> DataFrame:
        """Stream the events parsed from the text files that arrive in ``folder``."""
        return stream_events(self.rows.sparkSession, folder, self.schema)

    def _write(self, sliced_df: DataFrame, folder: str) -> None:
        sliced_df.select(_SLICE_COLUMN, "content").write.partitionBy(
            _SLICE_COLUMN
        ).text(folder)


def replay(
    spark: SparkSession,
    start_job: Callable[..., StreamJob],
    histories: Sequence[History],
    output: str | None = None,
    num_slices: int = DEFAULT_NUM_SLICES,
) -> StreamJob:
    """Run ``start_job(*streams, output=..., options=...)`` over all the data in ``histories``.

    The data is replayed one slice at a time. For each slice the job resumes from its checkpoints,
    processes the available data and stops, as a scheduled run would. ``output`` must be new, and
    defaults to a folder in the shared scratch space. Returns the last run, which holds the result.
    """
    folder = new_temp_path(spark, "replay")
    feed_paths = [f"{folder}/feed-{i}" for i in range(len(histories))]
    streams, row_count = [], 0
    for history, feed_path in zip(histories, feed_paths):
        row_count += history.stage(f"{feed_path}/staged", num_slices)
        filesystem.create_folder(spark, f"{feed_path}/inbox")
        streams.append(history.watch(f"{feed_path}/inbox"))

    for slice_id in range(num_slices):
        for feed_path in feed_paths:
            if filesystem.exists(
                spark, slice_path := f"{feed_path}/staged/{_SLICE_COLUMN}={slice_id}"
            ):
                filesystem.move(spark, slice_path, f"{feed_path}/inbox/{slice_id}")
        options = _build_run_options(spark, row_count, last=slice_id == num_slices - 1)
        job = start_job(*streams, output=output or f"{folder}/output", options=options)
        job.wait()
    return job


def _build_run_options(spark: SparkSession, row_count: int, last: bool) -> RunOptions:
    """Build run options sized for the replay's known row count.

    Spark never coalesces state partitions, and each writes several files per batch, so a small
    replay uses fewer than the session default. The no-data micro-batch that only advances the
    watermark is enabled for the last run alone: in earlier runs, the next slice advances it.
    """
    settings = {
        SHUFFLE_PARTITIONS: str(
            min(shuffle_partitions(spark), 2 + row_count // _ROWS_PER_PARTITION)
        ),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(last).lower(),
    }
    return RunOptions(drain=True, settings=settings)
