"""Audio store reports: missing, overwritten, duplicate and unused clips, and storage growth.

Clips are reduced to their size or checksum as they are scanned, so no audio is shuffled here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    struct,
    to_json,
    trim,
    when,
)

from speechlog.functions import audio, clock, event
from speechlog.functions.numeric import stable_sum
from speechlog.functions.settings import or_default
from speechlog.functions.text import fingerprint
from speechlog.operators.events import filter_timestamped_events, deduplicate_events
from speechlog.plans.broadcasting import lookup_join
from speechlog.plans.salting import with_group_summary
from speechlog.sources.workspace import IntermediateTables

RETENTION_HOURS = 168

# The event fields that determine the synthesised audio.
_SYNTHESIS_KEY_COLUMNS = (
    "text",
    "voice_provider",
    "output_format",
    "language_selected",
    "emotion_selected",
)


def describe_clips(clips: DataFrame) -> DataFrame:
    """Return each clip's ``name``, ``mime``, ``size_bytes`` and ``content_sha256``."""
    checksum = audio.checksum(col("content")).alias("content_sha256")
    return clips.select("name", "mime", _size_bytes(), checksum)


def filename_collisions(events: DataFrame) -> DataFrame:
    """Find events that share an audio filename. The latest event's audio overwrites the others."""
    latest_request_id = F.min(struct("age", "request_id"))["request_id"]
    collisions = with_group_summary(
        _events_with_audio_name(events),
        keys=["name"],
        spread_by="request_id",
        summary=[
            count("*").alias("events_with_name"),
            latest_request_id.alias("surviving_request_id"),
        ],
        having=col("events_with_name") > 1,
    )
    return collisions.select(
        "request_id",
        "name",
        "events_with_name",
        "surviving_request_id",
        (col("request_id") != col("surviving_request_id")).alias("overwritten"),
    )


def reconcile_audio(events: DataFrame, clips: DataFrame) -> DataFrame:
    """Reconcile events with stored clips, returning a ``state`` for every filename in either.

    The state is ``missing``, ``orphan``, ``unusable``, or else ``ok`` or ``size_mismatch``
    depending on the size logged by the latest event for that filename.
    """
    latest_event = F.min(struct("age", "request_id", "file_size"))
    logged_files = (
        _events_with_audio_name(events, "file_size")
        .groupBy("name")
        .agg(count("*").alias("events"), latest_event["file_size"].alias("file_size"))
    )
    size = col("size_bytes")
    state = (
        when(size.isNull(), "missing")
        .when(isnull("events"), "orphan")
        .when(~audio.is_usable(size), "unusable")
        .when(col("file_size") == audio.human_size(size), "ok")
        .otherwise("size_mismatch")
    )
    return logged_files.join(
        clips.select("name", _size_bytes()), "name", "full"
    ).select(
        "name", or_default(col("events"), 0).alias("events"), size, state.alias("state")
    )


def find_duplicate_clips(clips: DataFrame) -> DataFrame:
    """Return the oldest file and the reclaimable bytes for each group of identical usable clips."""
    return (
        clips.withColumn("digest", audio.checksum(col("content")))
        .select("name", "modified_at", "digest", _size_bytes())
        .filter(audio.is_usable(col("size_bytes")))
        .groupBy("digest", "size_bytes")
        .agg(
            F.min(struct("modified_at", "name"))["name"].alias("keep_name"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select(
            "keep_name",
            "copies",
            "size_bytes",
            (col("size_bytes") * (col("copies") - 1)).alias("reclaimable_bytes"),
        )
    )


def storage_growth(events: DataFrame) -> DataFrame:
    """Estimate daily and cumulative audio bytes per provider from the logged display sizes."""
    size = audio.displayed_bytes(col("file_size")).alias("size")
    daily_totals = (
        deduplicate_events(
            filter_timestamped_events(events), event.provider(), event.day(), size
        )
        .groupBy("provider", "day")
        .agg(
            count("*").alias("clips"),
            count_if(isnull("size")).alias("unreadable"),
            or_default(stable_sum(col("size")), 0.0).alias("bytes"),
        )
    )
    cumulative_window = Window.partitionBy("provider").orderBy("day")
    return daily_totals.withColumn(
        "cumulative_bytes", F.sum("bytes").over(cumulative_window)
    )


def plan_retention(
    clips: DataFrame, downloads: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Flag clips as expired if their last write or download is more than ``retention_hours`` old.

    The latest timestamp in the two tables serves as the current time, so results are deterministic.
    """
    download_stats = (
        downloads.select("download_id", "name", "requested_at")
        .distinct()
        .groupBy("name")
        .agg(count("*").alias("downloads"), F.max("requested_at").alias("requested_at"))
    )
    timestamps = clips.select("modified_at").union(downloads.select("requested_at"))
    as_of = timestamps.agg(F.max("modified_at")).scalar()
    last_used = greatest("modified_at", "requested_at")
    retention_micros = retention_hours * clock.HOUR * clock.MICROS_PER_SECOND
    return (
        clips.select("name", "modified_at", _size_bytes())
        .join(download_stats, "name", "left")
        .select(
            "name",
            "size_bytes",
            or_default(col("downloads"), 0).alias("downloads"),
            last_used.alias("last_used"),
            (clock.micros_between(last_used, as_of) > retention_micros).alias(
                "expired"
            ),
        )
    )


def plan_restoration(
    events: DataFrame, clips: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Choose a restore ``action`` for each ``name`` based on its latest event, ``request_id``.

    A usable clip within 1% of its logged size is intact and ``kept``. Any other clip is
    ``unrecoverable`` if the event has no text, ``copied`` from ``source_name`` if a request with
    the same synthesis key has an intact clip, and otherwise ``queued``.
    """
    synthesis_key = fingerprint(to_json(struct(*_SYNTHESIS_KEY_COLUMNS))).alias("sound")
    logged_size = audio.displayed_bytes(col("file_size")).alias("logged")
    has_text = (trim("text") != "").alias("has_text")
    event_fields = struct(
        event.recency_sort_key(), "request_id", logged_size, synthesis_key, has_text
    )
    size = col("size_bytes")
    size_matches = (100 * size).between(99 * col("logged"), 101 * col("logged"))
    clip_status = tables.write(
        events.filter(isnotnull("filename"))
        .groupBy(event.audio_name())
        .agg(F.min(event_fields).alias("owner"))
        .select("name", "owner.*")
        .join(clips.select("name", _size_bytes()), "name", "left")
        .withColumn("intact", audio.is_usable(size) & size_matches)
    )
    sources = (
        clip_status.filter("intact")
        .groupBy("sound")
        .agg(F.min("name").alias("source_name"))
    )
    action = (
        when(col("intact"), "kept")
        .when(~or_default(col("has_text"), False), "unrecoverable")
        .when(isnotnull("source_name"), "copied")
        .otherwise("queued")
    )
    return lookup_join(clip_status, sources, ["sound"], "name", "left").select(
        "name",
        "request_id",
        action.alias("action"),
        when(action == "copied", col("source_name")).alias("source_name"),
    )


def _size_bytes() -> Column:
    return audio.byte_size(col("content")).alias("size_bytes")


def _events_with_audio_name(events: DataFrame, *columns: str) -> DataFrame:
    with_filename = events.filter(isnotnull("filename"))
    return deduplicate_events(
        with_filename, event.audio_name(), event.recency_sort_key(), *columns
    )
