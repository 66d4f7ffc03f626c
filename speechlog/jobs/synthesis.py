"""Batch synthesis of queued requests with a caller-supplied engine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from speechlog import schemas
from speechlog.engines import SynthesizerFactory
from speechlog.functions.audio import clip_name, is_usable, request_id
from speechlog.functions.settings import SETTINGS
from speechlog.jobs.publishing import Publisher
from speechlog.jobs.spool import Spool
from speechlog.operators import outcomes
from speechlog.operators.audio_store import describe_clips
from speechlog.operators.downloads import filter_clips_by_name
from speechlog.operators.outcomes import Service
from speechlog.operators.synthesis import (
    prepare_hosted,
    prepare_offline,
    prepare_shared,
)
from speechlog.operators.voices import voice_catalog
from speechlog.plans.broadcasting import lookup_join
from speechlog.sources.datasets import read_table
from speechlog.sources.folders import write_audio_files
from speechlog.sources.tables import AppendTable, publish
from speechlog.sources.workspace import IntermediateTables, materialize

REQUEST_KEY = "request_no"


def create_queue_publisher(
    spark: SparkSession,
    output: str,
    service: Service,
    settings: Sequence[str] = SETTINGS,
    log_events: bool = True,
) -> Publisher:
    """Create a queue job's publisher. Responses include the ``settings`` and raw engine error."""
    response_columns = [REQUEST_KEY, *settings, "engine_error"]

    def commit_spooled_clips(
        store: AppendTable, successes: DataFrame, commit_number: int
    ) -> None:
        Spool(spark, output, commit_number).hand_over(store, successes)

    return Publisher(
        spark,
        output,
        REQUEST_KEY,
        service,
        respond=lambda df: outcomes.build_responses(
            df, service, response_columns, echo=()
        ),
        log=(lambda df: outcomes.build_events(df, service)) if log_events else None,
        supply_clips=commit_spooled_clips,
    )


def synthesize_and_publish(
    prepared: DataFrame, engine: SynthesizerFactory, publisher: Publisher, output: str
) -> None:
    """Synthesize prepared requests into a spool and publish their outcomes."""
    service = publisher.service
    requests_df = prepared.withColumn("name", _clip_name(REQUEST_KEY, service))
    spool = Spool(prepared.sparkSession, output, publisher.next_number())
    spool.speak(requests_df, engine)
    attempts = requests_df.join(spool.attempts(), "name", "left").drop(
        "name", "utterance"
    )
    publisher.record(outcomes.resolve_outcomes(attempts, REQUEST_KEY, service))


def run_bulk_synthesis(
    spark: SparkSession,
    requests: str,
    styles: str,
    output: str,
    engine: SynthesizerFactory,
    service: Service = outcomes.QUEUE,
) -> Publisher:
    """Synthesize a request table, writing audio, events and a response for every request.

    Tasks checkpoint their results in small batches. After an interruption, only in-flight batches
    are synthesized again, and no duplicate events are logged.
    """
    styles_df = read_table(spark, styles, schemas.EMOTION_STYLE)
    publisher = create_queue_publisher(spark, output, service)
    requests_df = read_table(spark, requests, schemas.REQUEST)
    with IntermediateTables() as tables:
        prepared = prepare_hosted(publisher.unfinished(requests_df, tables), styles_df)
        synthesize_and_publish(prepared, engine, publisher, output)
    return publisher


def run_offline_synthesis(
    spark: SparkSession,
    requests: str,
    styles: str,
    voices: str,
    output: str,
    engine: SynthesizerFactory,
    service: Service = outcomes.OFFLINE_QUEUE,
) -> Publisher:
    """Synthesize each request with a host voice and a speaking rate, storing WAV clips."""
    styles_df = read_table(spark, styles, schemas.EMOTION_STYLE)
    catalog = voice_catalog(read_table(spark, voices, schemas.HOST_VOICE))
    settings = ["voice_index", "gender", "rate", "speed", "pitch", "emotion"]
    publisher = create_queue_publisher(
        spark, output, service, settings, log_events=False
    )
    requests_df = read_table(spark, requests, schemas.REQUEST)
    with IntermediateTables() as tables:
        prepared = prepare_offline(
            publisher.unfinished(requests_df, tables), styles_df, catalog
        )
        synthesize_and_publish(prepared, engine, publisher, output)
    return publisher


def render_speech(
    spark: SparkSession,
    requests: str,
    styles: str,
    voices: str,
    output: str,
    engine: SynthesizerFactory,
) -> Publisher:
    """Run offline synthesis with a real engine and write playable clips to ``files``."""
    publisher = run_offline_synthesis(spark, requests, styles, voices, output, engine)
    write_audio_files(publisher.audio.read(), f"{output}/files")
    return publisher


def run_cached_synthesis(
    spark: SparkSession,
    requests: str,
    styles: str,
    output: str,
    engine: SynthesizerFactory,
    service: Service = outcomes.CACHE,
) -> DataFrame:
    """Synthesize each distinct (text, language, emotion) once, caching clips across runs.

    Clips for cache misses are appended to ``cache.parquet``. Failures are not cached, so the next
    run retries them. ``assignments`` maps requests to clips. Returns one row per distinct input.
    """
    requests_df = read_table(spark, requests, schemas.REQUEST)
    prepared = prepare_shared(
        requests_df, read_table(spark, styles, schemas.EMOTION_STYLE)
    )
    inputs = materialize(
        prepared.filter(isnull("refusal"))
        .groupBy("input_key", "utterance", "refusal", "language", "emotion")
        .agg(F.min(REQUEST_KEY).alias("first_request_no"), count("*").alias("requests"))
        .withColumn("name", _clip_name("input_key", service))
    )
    cache = AppendTable(spark, f"{output}/cache.parquet", schemas.CLIP)
    spool = Spool(spark, output, cache.commits.next_number())
    spool.speak(cache.unseen(inputs, ["name"]), engine)
    spool.hand_over(cache, spool.attempts().filter(is_usable(col("size_bytes"))))

    clips = describe_clips(filter_clips_by_name(cache.read(), inputs))
    results = materialize(
        inputs.drop("utterance", "refusal").join(clips, "name", "left")
    )
    is_cached = isnotnull("size_bytes").alias("cached")
    hits = results.filter(is_cached).select("input_key", col("name").alias("clip"))
    assignments = lookup_join(
        prepared.select(REQUEST_KEY, "input_key"),
        hits,
        ["input_key"],
        REQUEST_KEY,
        "left",
    )
    publish(assignments.select(REQUEST_KEY, "clip"), f"{output}/assignments")
    return results.select(
        "first_request_no",
        "language",
        "emotion",
        "requests",
        is_cached,
        "size_bytes",
        col("content_sha256").alias("audio_sha256"),
    )


def _clip_name(key: str, service: Service) -> Column:
    return clip_name(request_id(service.origin, col(key)), service.extension)
