"""Synthesis of arbitrarily long texts using an engine with a limited input length."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from speechlog import schemas
from speechlog.engines import SynthesizerFactory
from speechlog.functions.audio import clip_name
from speechlog.functions.settings import SETTINGS
from speechlog.functions.text import split_into_chunks
from speechlog.jobs.synthesis import REQUEST_KEY
from speechlog.operators import outcomes
from speechlog.operators.audio_store import describe_clips
from speechlog.operators.outcomes import (
    BAD_REQUEST,
    TEXT_REQUIRED,
    Service,
    build_rejection,
)
from speechlog.operators.requests import (
    LEGACY_PAGE_RULE,
    normalize_requests,
    with_style,
)
from speechlog.operators.synthesis import synthesize_requests
from speechlog.sources.datasets import read_table
from speechlog.sources.tables import publish
from speechlog.sources.workspace import IntermediateTables


def narrate(
    spark: SparkSession,
    requests: str,
    styles: str,
    output: str,
    engine: SynthesizerFactory,
    service: Service = outcomes.NARRATION,
    piece_length: int = LEGACY_PAGE_RULE.max_length,
) -> DataFrame:
    """Split texts into chunks, synthesize them and concatenate the audio into one clip per request.

    Chunks are synthesized in parallel across tasks. A clip is written to ``audio.parquet`` only if
    all its chunks succeed; otherwise the error is recorded in ``failures``. Returns ``seek_index``,
    which holds the byte offset of each chunk within its clip, joined with the clip checksums.
    """
    requests_df = read_table(spark, requests, schemas.REQUEST)
    chunks = _split_into_utterances(
        requests_df, read_table(spark, styles, schemas.EMOTION_STYLE), piece_length
    )
    with IntermediateTables() as tables:
        attempts = tables.write(synthesize_requests(chunks, engine, "piece_key"))
        outcomes_df = tables.write(
            outcomes.resolve_outcomes(
                _merge_chunk_attempts(attempts), REQUEST_KEY, service
            )
        )
        failures = outcomes_df.filter(~col("success")).select(
            REQUEST_KEY, "status", "error", "engine_error"
        )
        publish(failures, f"{output}/failures")

        merged_audio = expr("listagg(content) WITHIN GROUP (ORDER BY piece_no)").alias(
            "content"
        )
        clips = outcomes.build_clips(
            attempts.groupBy(REQUEST_KEY)
            .agg(merged_audio)
            .join(outcomes_df, REQUEST_KEY),
            service,
        )
        clip_metadata = describe_clips(publish(clips, f"{output}/audio.parquet"))

        size = col("size_bytes")
        offset = (
            F.sum(size).over(Window.partitionBy(REQUEST_KEY).orderBy("piece_no")) - size
        )
        name = clip_name(col("request_id"), service.extension)
        index = attempts.join(
            outcomes_df.select(REQUEST_KEY, "request_id", "success"), REQUEST_KEY
        ).select(
            REQUEST_KEY,
            "piece_no",
            "piece",
            when(col("success"), offset).alias("audio_offset"),
            name.alias("name"),
        )
        index = publish(index.dropna(subset="piece"), f"{output}/seek_index")
    checksum = col("content_sha256").alias("clip_sha256")
    return index.join(clip_metadata, "name", "left").select(
        *index.drop("name").columns, checksum
    )


def _split_into_utterances(
    requests: DataFrame, styles: DataFrame, piece_length: int
) -> DataFrame:
    """Return one row per chunk, adding the style prefix to the first and the suffix to the last.

    A request without text yields one row with a null chunk.
    """
    is_first = col("piece_no") == 1
    is_last = col("piece_no") == col("count")
    text = concat_ws(
        "",
        when(is_first, col("chosen.prefix")),
        "piece",
        when(is_last, col("chosen.suffix")),
    )
    utterance = struct(text.alias("text"), *SETTINGS)
    chunks = split_into_chunks(col("text"), piece_length).alias("pieces")
    return (
        with_style(requests, styles)
        .transform(normalize_requests)
        .select(REQUEST_KEY, *SETTINGS, "chosen", chunks)
        .withColumn("count", F.size("pieces"))
        .select("*", posexplode_outer("pieces").alias("at", "piece"))
        .withColumn("piece_no", col("at") + 1)
        .select(
            REQUEST_KEY,
            "piece_no",
            "piece",
            xxhash64(REQUEST_KEY, "piece_no").alias("piece_key"),
            when(isnotnull("piece"), utterance).alias("utterance"),
        )
    )


def _merge_chunk_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate chunks into one attempt per request, failing it if any raised or has no audio."""
    no_audio_error = when(
        coalesce("size_bytes", lit(0)) == 0, "the engine returned no audio"
    )
    error = coalesce("engine_error", no_audio_error)
    return attempts.groupBy(REQUEST_KEY).agg(
        when(count("piece_no") == 0, build_rejection(BAD_REQUEST, TEXT_REQUIRED)).alias(
            "refusal"
        ),
        min_by(error, when(error.isNotNull(), col("piece_no"))).alias("engine_error"),
        F.max("finished_at").alias("finished_at"),
        F.sum("size_bytes").alias("size_bytes"),
    )
