"""Streaming ingestion: synthesise incoming requests and load logged events into a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, monotonically_increasing_id
from pyspark.sql.types import StructType

from speechlog import schemas
from speechlog.engines import SynthesizerFactory
from speechlog.jobs.synthesis import (
    REQUEST_KEY,
    create_queue_publisher,
    synthesize_and_publish,
)
from speechlog.operators.outcomes import QUEUE, Service
from speechlog.operators.synthesis import prepare_hosted
from speechlog.plans.ordered import first_per_group
from speechlog.sources.datasets import empty_dataframe
from speechlog.sources.events import with_parsed_event
from speechlog.sources.tables import AppendTable, bloom_filter_options
from speechlog.sources.workspace import IntermediateTables, cached
from speechlog.streaming.runner import QuerySpec, RunOptions, StreamJob

_ARRIVAL_ORDER = ("arrived_at", "source_file", "split", "read_order")


def start_synthesis(
    requests: DataFrame,
    styles: DataFrame,
    engine: SynthesizerFactory,
    output: str,
    options: RunOptions = RunOptions(),
    service: Service = QUEUE,
) -> StreamJob:
    """Validate, synthesise, store and log each request once as it arrives.

    Rejected and failed requests get a response with status and reason, and never stop the stream.
    Requests that already have a response in ``output``, from a bulk job or a replayed batch, are
    skipped. The result is the logged events, each with its request number and stored clip size.
    """
    spark = requests.sparkSession
    publisher = create_queue_publisher(spark, output, service)

    def synthesize_batch(batch_df: DataFrame, _: int) -> None:
        with IntermediateTables() as tables:
            prepared_requests = prepare_hosted(
                publisher.unfinished(batch_df, tables), styles
            )
            synthesize_and_publish(prepared_requests, engine, publisher, output)

    def read_result() -> DataFrame:
        request_keys = empty_dataframe(
            spark,
            StructType([schemas.REQUEST[REQUEST_KEY], schemas.EVENT["request_id"]]),
        )
        if publisher.responses.commits:
            request_keys = publisher.responses.read().select(*request_keys.columns)
        return publisher.with_stored_clips(
            request_keys.join(publisher.events.read(), "request_id")
        )

    writer = requests.writeStream.foreachBatch(synthesize_batch)
    return StreamJob(
        spark,
        output,
        [QuerySpec("synthesis", writer, "0 seconds")],
        options,
        read_result,
    )


def start_event_landing(
    lines: DataFrame, output: str, options: RunOptions = RunOptions()
) -> StreamJob:
    """Land the lines of a watched event folder in ``events.parquet``, each request once.

    The first occurrence of an id wins, by file time, file name and line, however much later a
    repeat comes. The landed table itself is the memory of ids, so the stream can follow a merge
    into the same table, and a replayed batch adds nothing. Lines without an identifiable event go
    to ``quarantined_lines``.
    """
    spark = lines.sparkSession
    write_options = bloom_filter_options("request_id")
    events_table = AppendTable(
        spark, f"{output}/events.parquet", schemas.SOURCED_EVENT, **write_options
    )
    quarantine_table = AppendTable(spark, f"{output}/quarantined_lines")
    has_request_id = isnotnull("event.request_id")

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        indexed_lines = batch_df.withColumn("read_order", monotonically_increasing_id())
        with cached(
            with_parsed_event(indexed_lines, "line")
        ) as parsed_lines, IntermediateTables() as tables:
            invalid_lines = parsed_lines.filter(~has_request_id).select(
                "source_file", "arrived_at", "line"
            )
            if not invalid_lines.isEmpty():
                quarantine_table.append(
                    quarantine_table.unseen(
                        invalid_lines, invalid_lines.columns, tables.write
                    )
                )
            events = parsed_lines.filter(has_request_id).select(
                "event.*", *_ARRIVAL_ORDER
            )
            new_events = events_table.unseen(events, ["request_id"], tables.write)
            deduplicated_events = first_per_group(
                new_events, ["request_id"], _ARRIVAL_ORDER
            )
            events_table.append(
                deduplicated_events.select(*schemas.SOURCED_EVENT.names)
            )

    writer = lines.writeStream.foreachBatch(ingest_batch)
    return StreamJob(
        spark, output, [QuerySpec("landing", writer)], options, events_table.read
    )
