"""Queries that replay a table's history through a streaming job, restarting it between batches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from speechlog import engines, schemas
from speechlog.functions import event
from speechlog.functions.clock import minute_label
from speechlog.functions.settings import or_default
from speechlog.sources.datasets import load
from speechlog.sources.folders import explode_event_lines
from speechlog.sources.workspace import new_temp_path
from speechlog.streaming import calls, intake, reports, summaries
from speechlog.streaming.replay import FolderHistory, History, replay
from speechlog.streaming.runner import RunOptions, StreamJob
from speechlog.streaming.sinks import TableSink, TranscriptSink


def stream_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event folder and return the final minute, word and length reports."""
    start_job = partial(
        reports.start_analytics, sink=TableSink(new_temp_path(spark, "reports"))
    )
    return _union_reports(
        replay(spark, start_job, [_folder(spark, data_dir, schemas.STREAMED_EVENT)])
    )


def stream_console_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each trigger's updated minutes, top ten words and histogram, and return the output."""
    start_job = partial(
        reports.start_analytics, sink=TranscriptSink(new_temp_path(spark, "transcript"))
    )
    return _union_reports(
        replay(spark, start_job, [_folder(spark, data_dir, schemas.STREAMED_EVENT)])
    )


def legacy_stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event folder with the four-field schema and count requests per minute."""
    start_job = partial(
        reports.start_minute_counts, sink=TableSink(new_temp_path(spark, "reports"))
    )
    return replay(
        spark, start_job, [_folder(spark, data_dir, schemas.MINIMAL_EVENT)]
    ).result()


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request count, text length and processing time per minute."""
    events = _event_history(spark, data_dir, "timestamp", "length", "processing_time")
    return replay(spark, reports.start_minute_metrics, [events]).result()


def stream_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of every word sent for synthesis."""
    return replay(
        spark, reports.start_word_frequency, [_event_history(spark, data_dir, "text")]
    ).result()


def stream_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running histogram of text lengths in buckets of 50."""
    job = replay(
        spark,
        reports.start_length_distribution,
        [_event_history(spark, data_dir, "length")],
    )
    return job.result().orderBy("length_bucket")


def stream_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's load over five-minute windows that slide every minute."""
    events = _event_history(
        spark, data_dir, "timestamp", "voice_provider", "length", "processing_time"
    )
    return replay(spark, reports.start_sliding_load, [events]).result()


def stream_metrics_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics over deduplicated events that arrived within ten minutes."""
    events = _event_history(spark, data_dir, *schemas.EVENT.names)
    return (
        replay(spark, reports.start_punctual_metrics, [events])
        .result()
        .drop("window_end")
    )


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's analytics snapshot after the last event."""
    events = _event_history(spark, data_dir, *schemas.EVENT.names)
    return replay(spark, summaries.start_live_snapshot, [events]).result()


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words above 0.1% of all occurrences) using fixed-size state."""
    return replay(
        spark, summaries.start_heavy_words, [_event_history(spark, data_dir, "text")]
    ).result()


def stream_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming synthesis with the stub engine and return the logged events."""
    start_job = partial(
        intake.start_synthesis,
        styles=load(spark, data_dir, "emotion_styles"),
        engine=engines.hosted_stand_in,
    )
    job = replay(
        spark,
        start_job,
        [History(load(spark, data_dir, "speech_requests"), "submitted_at")],
    )
    return job.result().select(
        "request_no",
        "voice_selection",
        "language_selected",
        "emotion_selected",
        "speed",
        "pitch",
        "volume",
        "length",
        "size_bytes",
    )


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event folder and return events deduplicated by request, with their source file."""

    def start_job(files: DataFrame, output: str, options: RunOptions) -> StreamJob:
        return intake.start_event_landing(explode_event_lines(files), output, options)

    file_history = History(load(spark, data_dir, "event_files"), "modified_at")
    ingested = replay(spark, start_job, [file_history]).result()
    return ingested.select("request_id", "source_file", event.time(), "text", "length")


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the call stream by client, including sessions still open at the end."""
    return replay(
        spark, calls.start_client_sessions, [_call_history(spark, data_dir)]
    ).result()


def stream_reply_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each call as served, failed or timed out after 120 seconds."""
    replies = History(load(spark, data_dir, "engine_replies"), "finished_at")
    return replay(
        spark, calls.start_reply_matching, [_call_history(spark, data_dir), replies]
    ).result()


def stream_host_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect host incidents (three or more consecutive failed calls) and their recovery times."""
    api_calls = load(spark, data_dir, "api_calls").select(
        "call_id", "received_at", "hostname", "body"
    )
    replies = History(load(spark, data_dir, "engine_replies"), "finished_at")
    job = replay(
        spark, calls.start_host_incidents, [History(api_calls, "received_at"), replies]
    )
    return job.result()


def stream_client_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each client and minute with more than ten calls."""
    return replay(
        spark, calls.start_rate_alerts, [_call_history(spark, data_dir)]
    ).result()


def _event_history(spark: SparkSession, data_dir: str, *fields: str) -> History:
    events = load(spark, data_dir, "speech_events").select(*fields, "arrived_at")
    return History(events, "arrived_at")


def _call_history(spark: SparkSession, data_dir: str) -> History:
    api_calls = load(spark, data_dir, "api_calls").select(
        "call_id", "client_ip", "received_at"
    )
    return History(api_calls, "received_at")


def _folder(spark: SparkSession, data_dir: str, schema: StructType) -> History:
    return FolderHistory(load(spark, data_dir, "event_files"), "modified_at", schema)


def _union_reports(job: StreamJob) -> DataFrame:
    """Union the three analytics reports into ``report``, ``item``, ``total`` and metric columns."""
    report_columns = {
        "minute": (minute_label(col("window_start")), "requests_per_minute"),
        "word": (col("word"), "frequency"),
        "length": (or_default(col("length_bucket").cast("string"), "null"), "count"),
    }
    report_dfs = [
        job.result(name)
        .select(
            lit(name).alias("report"),
            item.alias("item"),
            col(total).alias("total"),
            "*",
        )
        .drop(total, "window_start", "window_end", "word", "length_bucket")
        for name, (item, total) in report_columns.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs)
