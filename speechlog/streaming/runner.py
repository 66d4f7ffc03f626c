"""Start, monitor and stop streaming queries."""

import re
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent import futures
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from speechlog.session import session_settings
from speechlog.sources.datasets import warn_of_hidden_files
from speechlog.sources.tables import CommitDirectory

BatchHandler = Callable[[DataFrame, int], object]

_START_LOCK = threading.Lock()

_FILE_SOURCE_PATTERN = re.compile(r"FileStreamSource\[(.*)\]")

# RocksDB keeps state on disk instead of the JVM heap; changelog checkpointing saves only deltas.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    ``drain`` processes all available data and then stops. Otherwise the job runs until stopped,
    using each query's trigger interval unless ``interval`` overrides it. ``settings`` are Spark
    settings for this job only; its shuffle partitions and state store (RocksDB by default) are
    fixed on the first run. Source directories are scanned every ``hidden_check_seconds`` for hidden
    files, which Spark ignores.
    """

    drain: bool = False
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    hidden_check_seconds: int = 300


@dataclass(frozen=True)
class QuerySpec:
    """An unstarted streaming query with its default trigger interval and required settings."""

    name: str
    writer: DataStreamWriter
    interval: str = "10 seconds"
    settings: Mapping[str, str] = field(default_factory=dict)


class StreamJob:
    """A group of queries that start and stop together. ``result()`` reads their output."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        specs: Iterable[QuerySpec],
        options: RunOptions,
        result: Callable[..., DataFrame],
    ) -> None:
        self.queries: list[StreamingQuery] = []
        self.result = result
        self._spark = spark
        self._options = options
        try:
            for spec in specs:
                checkpoint = checkpoint_folder(output, spec.name)
                self.queries.append(_start_query(spark, spec, checkpoint, options))
        except BaseException:
            self.stop()
            raise

    def wait(self) -> None:
        """Block until all queries finish in drain mode, or until any query terminates otherwise.

        Query failures are re-raised. All queries are stopped on exit, including on interrupt.
        Outside drain mode, periodically warn about hidden files in the source directories.
        """
        # Block in worker threads, since an interrupt would break this thread's JVM connection.
        with futures.ThreadPoolExecutor(len(self.queries)) as pool:
            try:
                query_futures = [
                    pool.submit(query.awaitTermination) for query in self.queries
                ]
                if self._options.drain:
                    futures.wait(query_futures, return_when=futures.FIRST_EXCEPTION)
                else:
                    self._supervise(query_futures)
            finally:
                self.stop()
        for future in query_futures:
            future.result()

    def stop(self) -> None:
        """Stop all queries. They resume from their checkpoints when the job is restarted."""
        for query in self.queries:
            query.stop()

    def _supervise(self, query_futures: list[futures.Future]) -> None:
        poll_interval = self._options.hidden_check_seconds
        while not futures.wait(
            query_futures, poll_interval, futures.FIRST_COMPLETED
        ).done:
            for source_dir in self._watched_folders():
                warn_of_hidden_files(self._spark, source_dir)

    def _watched_folders(self) -> set[str]:
        progress_updates = filter(None, (query.lastProgress for query in self.queries))
        sources = (
            source.description
            for update in progress_updates
            for source in update.sources
        )
        return {
            match[1] for match in map(_FILE_SOURCE_PATTERN.fullmatch, sources) if match
        }


def checkpoint_folder(output: str, query_name: str) -> str:
    """Return a query's checkpoint location. Batch IDs couple it to the tables under ``output``."""
    return f"{output}/checkpoints/{query_name}"


def get_eviction_watermark_ms(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> int:
    """Return the watermark, in epoch milliseconds, used to evict state before ``batch_id``."""
    if batch_id == 0:
        return 0
    offset_log = spark.read.json(
        f"{checkpoint}/offsets/{batch_id - 1}", "batchWatermarkMs long"
    )
    [(watermark,)] = offset_log.dropna().collect()
    return watermark


def idempotent_batch_writer(
    df: DataFrame, handler: BatchHandler, commits: CommitDirectory, mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each micro-batch whose ID is not in ``commits``.

    The query must be the only writer to the table that owns ``commits``. If batch jobs also write
    to it, batch IDs cannot identify replays, and the handler must filter out existing rows instead.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in commits:
            consume_batch(batch)
        else:
            handler(batch, batch_id)

    return df.writeStream.outputMode(mode).foreachBatch(process_batch)


def consume_batch(batch: DataFrame) -> None:
    """Evaluate and discard a micro-batch. Spark commits state only if the batch is evaluated."""
    batch.write.format("noop").mode("append").save()


def _start_query(
    spark: SparkSession, spec: QuerySpec, checkpoint: str, options: RunOptions
) -> StreamingQuery:
    writer = spec.writer.option("checkpointLocation", checkpoint)
    if options.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval or spec.interval)
    # A query copies the session settings on start, so they can be restored immediately.
    settings = {**_STATE_SETTINGS, **spec.settings, **options.settings}
    with _START_LOCK, session_settings(spark, settings):
        return writer.start()
