"""Running aggregates over the event stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from speechlog.functions import event
from speechlog.functions.clock import MICROS_PER_SECOND, micros_between
from speechlog.operators import metrics
from speechlog.operators.words import word_frequency
from speechlog.plans.copies import deduplicate_stream
from speechlog.sources.tables import AppendTable
from speechlog.streaming.runner import (
    QuerySpec,
    RunOptions,
    StreamJob,
    idempotent_batch_writer,
)
from speechlog.streaming.sinks import ConsoleSink, Report, Sink, TableSink

LATENESS_SECONDS = 600


def minute_report(events: DataFrame, watermark: str | None = None) -> Report:
    """Build an update-mode report of requests, text lengths and processing time per minute."""
    return _minute_report(metrics.with_event_time(events, watermark))


def word_report(events: DataFrame) -> Report:
    """Build a running word count report. Tables get updated rows; the console shows the top ten."""
    counts = word_frequency(events)
    return Report(
        "word", counts, ("word",), "update", "30 seconds", ranked_by="frequency"
    )


def length_report(events: DataFrame) -> Report:
    """Build a complete-mode report with the sorted histogram of text lengths."""
    histogram = metrics.length_distribution(events)
    return Report("length", histogram, ("length_bucket",), "complete", "15 seconds")


def count_report(events: DataFrame) -> Report:
    """Build a complete-mode report of requests per minute, triggered as soon as data arrives."""
    counts = metrics.window_counts(metrics.with_event_time(events))
    return Report("count", counts, ("window_start",), "complete", "0 seconds")


def load_report(events: DataFrame, watermark: str | None = None) -> Report:
    """Build a report of load per provider over five-minute windows that slide every minute."""
    load = metrics.sliding_load(metrics.with_event_time(events, watermark))
    return Report("load", load, ("window_start", "provider"), "update", "1 minute")


def start_reports(
    reports: Sequence[Report],
    sink: Sink,
    output: str,
    options: RunOptions = RunOptions(),
) -> StreamJob:
    """Start one query per report. ``result(name)`` reads a report back, by default the first."""
    reports_by_name = {report.name: report for report in reports}
    specs = [
        QuerySpec(report.name, sink.writer(report, output), report.interval)
        for report in reports
    ]

    def read_result(name: str = reports[0].name) -> DataFrame:
        return sink.read(reports_by_name[name])

    return StreamJob(reports[0].rows.sparkSession, output, specs, options, read_result)


def start_analytics(
    events: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    sink: Sink = ConsoleSink(),
) -> StreamJob:
    """Start the ``minute``, ``word`` and ``length`` reports as a single job."""
    reports = [minute_report(events), word_report(events), length_report(events)]
    return start_reports(reports, sink, output, options)


def start_minute_counts(
    events: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    sink: Sink = ConsoleSink(),
) -> StreamJob:
    """Start the legacy streaming job, which emits all per-minute request counts on each trigger."""
    return start_reports([count_report(events)], sink, output, options)


def start_minute_metrics(
    events: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    watermark: str | None = None,
) -> StreamJob:
    """Start a job that maintains a table of per-minute metrics."""
    return start_reports(
        [minute_report(events, watermark)], TableSink(output), output, options
    )


def start_word_frequency(
    events: DataFrame, output: str, options: RunOptions = RunOptions()
) -> StreamJob:
    """Start a job that maintains a table of running word counts."""
    return start_reports([word_report(events)], TableSink(output), output, options)


def start_length_distribution(
    events: DataFrame, output: str, options: RunOptions = RunOptions()
) -> StreamJob:
    """Start a job that maintains a table with the sorted histogram of text lengths."""
    return start_reports([length_report(events)], TableSink(output), output, options)


def start_sliding_load(
    events: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    watermark: str | None = None,
) -> StreamJob:
    """Start a job that maintains a provider load table (five-minute window, one-minute slide)."""
    return start_reports(
        [load_report(events, watermark)], TableSink(output), output, options
    )


def start_punctual_metrics(
    events: DataFrame,
    output: str,
    options: RunOptions = RunOptions(),
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamJob:
    """Maintain per-minute metrics of deduplicated events in bounded state; quarantine late events.

    An event is late if its ``arrived_at`` differs from its event time by more than
    ``lateness_seconds``, so the classification does not depend on batch boundaries. Events must be
    in arrival order. One event may be early by the full threshold and the next equally late, so the
    watermark delay is twice the threshold and never drops an on-time event.
    """
    spark = events.sparkSession
    delay = F.abs(micros_between(event.time(), col("arrived_at")))
    is_on_time = coalesce(delay <= lateness_seconds * MICROS_PER_SECOND, lit(False))

    on_time_events = events.filter(is_on_time).select(
        "request_id", event.time(), "length", "processing_time"
    )
    watermark = ("event_time", f"{2 * lateness_seconds + 1} seconds")
    report = _minute_report(deduplicate_stream(on_time_events, "request_id", watermark))
    sink = TableSink(output)

    late_table = AppendTable(spark, f"{output}/set_aside", events.schema)
    late_writer = idempotent_batch_writer(
        events.filter(~is_on_time),
        lambda batch, batch_id: late_table.append(batch.distinct(), batch_id),
        late_table.commits,
    )
    minute_writer = sink.writer(report, output)
    specs = [QuerySpec(report.name, minute_writer), QuerySpec("set_aside", late_writer)]
    return StreamJob(spark, output, specs, options, lambda: sink.read(report))


def _minute_report(timestamped_events: DataFrame) -> Report:
    minute_metrics = metrics.window_metrics(timestamped_events)
    return Report("minute", minute_metrics, ("window_start",), "update", "10 seconds")
