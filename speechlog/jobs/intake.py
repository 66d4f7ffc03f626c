"""Batch intake jobs that turn raw calls and engine replies into clips, events and responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from speechlog import schemas
from speechlog.functions.audio import clip_name, human_size
from speechlog.jobs.publishing import ClipSupplier, Publisher
from speechlog.operators import outcomes, snapshot
from speechlog.operators.audio_store import describe_clips
from speechlog.operators.outcomes import AuditContext, Service
from speechlog.operators.requests import (
    SERVER_RULE,
    TextValidationRule,
    validate_requests,
)
from speechlog.plans.broadcasting import semi_join_by_key
from speechlog.sources.datasets import read_table
from speechlog.sources.events import read_events
from speechlog.sources.tables import AppendTable, publish
from speechlog.sources.workspace import IntermediateTables

_REPLY_COLUMNS = ("call_id", "engine_error")


def run_intake(
    spark: SparkSession,
    calls: str,
    replies: str,
    output: str,
    service: Service = outcomes.ENDPOINT,
) -> Publisher:
    """Write a response for every call, and store audio and log an event for each successful one.

    An invalid call does not fail the batch. Calls with a response in ``output`` are skipped.
    """
    replies_df = read_table(spark, replies, schemas.REPLY)
    publisher = Publisher(
        spark,
        output,
        "call_id",
        service,
        respond=lambda df: outcomes.build_responses(df, service, _REPLY_COLUMNS),
        log=lambda df: outcomes.build_events(df, service),
        supply_clips=_make_clip_supplier(replies_df, service),
    )
    with IntermediateTables() as tables:
        pending_calls = publisher.unfinished(
            read_table(spark, calls, schemas.CALL), tables
        )
        publisher.record(outcomes.call_outcomes(pending_calls, replies_df, service))
    return publisher


def run_legacy_intake(
    spark: SparkSession,
    calls: str,
    replies: str,
    output: str,
    service: Service = outcomes.LEGACY_ENDPOINT,
    context: AuditContext = AuditContext(),
) -> Publisher:
    """Run the legacy intake: accept text only, store WAV audio, log events with client details."""
    replies_df = read_table(spark, replies, schemas.REPLY)
    publisher = Publisher(
        spark,
        output,
        "call_id",
        service,
        respond=lambda df: outcomes.build_responses(
            df, service, _REPLY_COLUMNS, echo=()
        ),
        log=lambda df: outcomes.build_audit_events(df, service, context),
        supply_clips=_make_clip_supplier(replies_df, service),
    )
    with IntermediateTables() as tables:
        pending_calls = publisher.unfinished(
            read_table(spark, calls, schemas.CALL), tables
        )
        publisher.record(
            outcomes.legacy_call_outcomes(pending_calls, replies_df, service)
        )
    return publisher


def run_intake_and_summarize(
    spark: SparkSession, calls: str, replies: str, output: str
) -> DataFrame:
    """Run the intake, then compute analytics metrics from the event folder it wrote."""
    event_folder = run_intake(spark, calls, replies, output).events.path
    events = read_events(spark, event_folder, "lines", snapshot.AGGREGATED_FIELDS)
    return publish(
        snapshot.snapshot_rows(snapshot.aggregate_events(events)), f"{output}/figures"
    )


def answer_failures(
    spark: SparkSession, calls: str, replies: str, output: str
) -> DataFrame:
    """Write the error responses of the current and legacy endpoints for their failed calls."""
    inputs = read_table(spark, calls, schemas.CALL), read_table(
        spark, replies, schemas.REPLY
    )
    error_prefix = f"{outcomes.GENERATION_FAILED}: "
    current = outcomes.error_responses(outcomes.call_outcomes(*inputs), error_prefix)
    legacy = outcomes.error_responses(outcomes.legacy_call_outcomes(*inputs), lead="")
    labeled_current = current.withColumn("service", lit("current"))
    return publish(
        labeled_current.union(legacy.withColumn("service", lit("legacy"))), output
    )


def store_reply_audio(
    spark: SparkSession, replies: str, output: str, service: Service = outcomes.ENDPOINT
) -> DataFrame:
    """Store usable audio from engine replies and return the stored clip metadata for each reply."""
    outcomes_df = outcomes.reply_outcomes(
        read_table(spark, replies, schemas.REPLY), service
    )
    store = AppendTable(spark, f"{output}/audio.parquet", schemas.CLIP)
    store.append(store.unseen(outcomes.build_clips(outcomes_df, service), ["name"]))

    expected_name = clip_name(col("request_id"), service.extension).alias("expected")
    return (
        outcomes_df.select("call_id", expected_name)
        .join(describe_clips(store.read()), col("expected") == col("name"), "left")
        .select(
            "call_id",
            isnotnull("name").alias("stored"),
            "name",
            "mime",
            "size_bytes",
            human_size(col("size_bytes")).alias("file_size"),
            "content_sha256",
        )
    )


def screen_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    rule: TextValidationRule = SERVER_RULE,
) -> tuple[DataFrame, DataFrame]:
    """Validate queued requests and write each to ``accepted`` or, with a reason, ``rejected``."""
    accepted, rejected = validate_requests(
        read_table(spark, requests, schemas.REQUEST), rule
    )
    return publish(accepted, f"{output}/accepted"), publish(
        rejected, f"{output}/rejected"
    )


def _make_clip_supplier(replies: DataFrame, service: Service) -> ClipSupplier:
    """Build a callback that copies the audio of successful calls to the audio store.

    Outcomes are resolved from sizes alone, so the audio is read only once, by this callback.
    """

    def copy_clips(
        store: AppendTable, successes: DataFrame, commit_number: int
    ) -> None:
        usable_replies = outcomes.reply_outcomes(replies, service).filter("success")
        accepted_replies = semi_join_by_key(usable_replies, successes, "call_id")
        store.append(outcomes.build_clips(accepted_replies, service), commit_number)

    return copy_clips
