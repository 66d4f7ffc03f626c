"""Queries and jobs for audio storage and downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechlog.functions.audio import is_usable
from speechlog.jobs.audio_store import apply_retention, restore_audio, serve_downloads
from speechlog.operators import audio_store, downloads
from speechlog.sources.datasets import load, get_table_path
from speechlog.sources.folders import read_audio
from speechlog.sources.workspace import new_temp_path


def read_audio_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audio file's type, size, checksum and whether it is large enough to be speech."""
    metadata_df = audio_store.describe_clips(_clips(spark, data_dir))
    return metadata_df.withColumn("usable", is_usable(col("size_bytes")))


def download_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requested audio and return the response to each download request."""
    return serve_downloads(
        spark,
        get_table_path(data_dir, "audio_downloads"),
        get_table_path(data_dir, "audio_files"),
        new_temp_path(spark, "downloads"),
    )


def audio_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store excluding audio unused for a week and return each file's retention decision."""
    return apply_retention(
        spark,
        get_table_path(data_dir, "audio_files"),
        get_table_path(data_dir, "audio_downloads"),
        new_temp_path(spark, "retention"),
    )


def restore_lost_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore audio from the clips of identical requests and return the action per filename."""
    events_path = get_table_path(data_dir, "speech_events")
    audio_path = get_table_path(data_dir, "audio_files")
    return restore_audio(
        spark, events_path, audio_path, new_temp_path(spark, "restored")
    )


def filename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that share an audio filename and identify whose audio was overwritten."""
    return audio_store.filename_collisions(load(spark, data_dir, "speech_events"))


def audio_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile events with stored audio to find missing, orphaned, unusable or mis-sized files."""
    events = load(spark, data_dir, "speech_events")
    return audio_store.reconcile_audio(events, _clips(spark, data_dir))


def duplicate_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clips stored under multiple filenames and the space that deduplication would free."""
    return audio_store.find_duplicate_clips(_clips(spark, data_dir))


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audio bytes generated per provider and day, with a running total."""
    return audio_store.storage_growth(load(spark, data_dir, "speech_events"))


def download_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failed downloads by cause: lost audio, misspelt name, path or unknown name."""
    download_requests = load(spark, data_dir, "audio_downloads")
    events = load(spark, data_dir, "speech_events")
    return downloads.download_failures(
        download_requests, _clips(spark, data_dir), events
    )


def download_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download conversion, download counts and time to download per day and language."""
    events = load(spark, data_dir, "speech_events")
    return downloads.download_conversion(
        events, load(spark, data_dir, "audio_downloads")
    )


def audio_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that downloaded the same files to show how widely links are shared."""
    download_requests = load(spark, data_dir, "audio_downloads")
    return downloads.sharing_groups(download_requests, _clips(spark, data_dir))


def _clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_audio(spark, get_table_path(data_dir, "audio_files"))
