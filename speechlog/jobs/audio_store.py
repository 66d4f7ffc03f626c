"""Download, repair and retention jobs for the audio store. No job modifies its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from speechlog import schemas
from speechlog.functions.audio import mime_type
from speechlog.operators.audio_store import (
    RETENTION_HOURS,
    describe_clips,
    plan_restoration,
    plan_retention,
)
from speechlog.operators.downloads import filter_clips_by_name, fetch_audio
from speechlog.plans.broadcasting import broadcast_if_small, lookup_join
from speechlog.sources.datasets import read_table
from speechlog.sources.folders import read_audio
from speechlog.sources.tables import publish
from speechlog.sources.workspace import IntermediateTables


def serve_downloads(
    spark: SparkSession,
    downloads: str,
    audio: str,
    output: str,
    mime: str | None = None,
) -> DataFrame:
    """Write each requested clip once to ``audio.parquet``, and all downloads' ``answers``.

    A clip's name decides its type, unless ``mime`` gives one for all, as the older endpoint did.
    """
    requests = read_table(spark, downloads, schemas.DOWNLOAD)
    clips = filter_clips_by_name(read_audio(spark, audio), requests)
    if mime is not None:
        clips = clips.withColumn("mime", lit(mime))
    published_clips = publish(clips, f"{output}/audio.parquet")
    return publish(fetch_audio(requests, published_clips), f"{output}/answers")


def restore_audio(
    spark: SparkSession, events: str, audio: str, output: str
) -> DataFrame:
    """Write a new ``audio.parquet`` in which equal requests' clips replace lost and damaged ones.

    Names that only the engine can restore go to ``queue`` with their text and settings. Files
    without an event are kept. Returns the action for each name, with its clip as read back.
    """
    events_df = read_table(spark, events, schemas.EVENT)
    clips = read_audio(spark, audio)
    action = col("action")
    with IntermediateTables() as tables:
        plan = publish(plan_restoration(events_df, clips, tables), f"{output}/actions")
        copy_plan = plan.filter(action == "copied").select("name", "source_name")
        source_clips = filter_clips_by_name(
            clips, copy_plan.select(col("source_name").alias("name"))
        )
        source_clips = tables.write(
            source_clips.withColumnRenamed("name", "source_name")
        )
        copied_clips = lookup_join(
            copy_plan, source_clips, ["source_name"], "name"
        ).drop("source_name")
        corrupt_names = (
            plan.filter(action != "kept")
            .join(clips, "name", "left_semi")
            .select("name")
        )
        retained_clips = clips.join(
            broadcast_if_small(corrupt_names), "name", "left_anti"
        )
        output_clips = retained_clips.unionByName(
            copied_clips.withColumn("mime", mime_type(col("name")))
        )
        published_clips = publish(output_clips, f"{output}/audio.parquet")

    queued_keys = plan.filter(action == "queued").select("name", "request_id")
    queued_requests = events_df.join(
        broadcast_if_small(queued_keys), "request_id"
    ).withColumnsRenamed(
        {
            "voice_selection": "voice",
            "language_selected": "language",
            "emotion_selected": "emotion",
        }
    )
    queue_columns = [
        *queued_keys.columns,
        *schemas.REQUEST.names[2:],
        "voice_provider",
        "output_format",
    ]
    publish(queued_requests.select(*queue_columns).distinct(), f"{output}/queue")
    return plan.join(describe_clips(published_clips).drop("mime"), "name", "left")


def apply_retention(
    spark: SparkSession,
    audio: str,
    downloads: str,
    output: str,
    hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Write a new ``audio.parquet`` without the clips unused for ``hours``; list the ``expired``.

    Returns the ``decisions`` on all clips, which are stored as well.
    """
    clips = read_audio(spark, audio)
    plan = plan_retention(clips, read_table(spark, downloads, schemas.DOWNLOAD), hours)
    decisions = publish(plan, f"{output}/decisions")
    publish(decisions.filter("expired").select("name"), f"{output}/expired")
    publish(filter_unexpired_clips(clips, decisions), f"{output}/audio.parquet")
    return decisions


def filter_unexpired_clips(clips: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the clips that have not expired.

    Clips modified after the latest ``last_used`` of any expired clip need only a filter. Only older
    clips require a join, against the names of unexpired clips that have been downloaded.
    """
    cutoff_micros = (
        decisions.filter("expired").agg(F.max(unix_micros("last_used"))).first()[0]
    )
    if cutoff_micros is None:
        return clips
    is_recent = col("modified_at") > timestamp_micros(lit(cutoff_micros))
    downloaded = decisions.filter(~col("expired") & (col("downloads") > 0))
    return clips.filter(is_recent).unionByName(
        filter_clips_by_name(clips.filter(~is_recent), downloaded)
    )
