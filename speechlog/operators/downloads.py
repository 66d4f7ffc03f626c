"""Audio download requests: responses, failure causes, conversion and file sharing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    last,
    lit,
    lower,
    struct,
    substring_index,
    unix_seconds,
    when,
)

from speechlog.functions import clock, event
from speechlog.functions.text import is_blank, trim_form_field
from speechlog.operators.audio_store import describe_clips
from speechlog.operators.events import filter_timestamped_events
from speechlog.operators.outcomes import FILE_NOT_FOUND, NOT_FOUND, OK
from speechlog.plans.broadcasting import broadcast_if_small, lookup_join
from speechlog.plans.components import connected_components
from speechlog.plans.salting import with_group_summary
from speechlog.sources.workspace import materialize


def filter_clips_by_name(clips: DataFrame, names: DataFrame) -> DataFrame:
    """Keep clips whose ``name`` is listed. A small list is broadcast to avoid shuffling audio."""
    return clips.join(
        broadcast_if_small(names.select("name").distinct()), "name", "left_semi"
    )


def fetch_audio(downloads: DataFrame, clips: DataFrame) -> DataFrame:
    """Return the clip's MIME type, size and checksum for each distinct download, or status 404.

    Names must match exactly and are never interpreted as paths. Responses reference a clip instead
    of embedding its content, so a popular file is not copied once per download.
    """
    requests = downloads.select("download_id", "name").distinct()
    clip_metadata = materialize(describe_clips(clips))
    is_found = isnotnull("mime")
    return lookup_join(requests, clip_metadata, ["name"], "download_id", "left").select(
        "download_id",
        "name",
        when(is_found, OK).otherwise(NOT_FOUND).alias("status"),
        when(~is_found, FILE_NOT_FOUND).alias("error"),
        "mime",
        "size_bytes",
        "content_sha256",
    )


def download_failures(
    downloads: DataFrame, clips: DataFrame, events: DataFrame
) -> DataFrame:
    """Count not-found downloads by UTC day and cause, to separate service and client errors.

    The ``cause`` is ``lost`` if an event shows the file was generated, ``misspelt`` if one matches
    ignoring case, padding and extension, ``path`` for a path traversal attempt, and otherwise
    ``no_name`` or ``unknown``. Downloads are pre-aggregated by name and day before any join.
    """
    name = col("name")
    stem = substring_index(lower(trim_form_field(name)), ".", 1).alias("stem")
    day = clock.utc_date(unix_seconds("requested_at")).alias("day")
    failures = materialize(
        downloads.select("download_id", name, day)
        .distinct()
        .groupBy(name, "day")
        .agg(count("*").alias("downloads"))
        .join(clips.select(name), "name", "left_anti")
    )
    missing_names = failures.select(name).distinct()
    name_error = when(is_blank(name), "no_name").when(name.rlike(r"[/\\]"), "path")
    # Paths and other names that begin with a dot all have the same empty stem.
    name_stems = materialize(
        missing_names.filter(name_error.isNull()).select(name, stem)
    )
    generated_names = events.select(event.audio_name()).distinct()
    lost = generated_names.join(broadcast_if_small(missing_names), "name", "left_semi")
    stems = broadcast_if_small(name_stems.select("stem").distinct())
    known_stems = materialize(
        generated_names.select(stem).join(stems, "stem", "left_semi").distinct()
    )
    misspelt = lookup_join(name_stems, known_stems, ["stem"], "name", "left_semi")
    cause = coalesce("lost", name_error, "misspelt", lit("unknown"))
    return (
        failures.join(lost.select(name, lit("lost").alias("lost")), "name", "left")
        .join(misspelt.select(name, lit("misspelt").alias("misspelt")), "name", "left")
        .groupBy("day", cause.alias("cause"))
        .agg(F.sum("downloads").alias("downloads"), count(name).alias("names"))
    )


def download_conversion(events: DataFrame, downloads: DataFrame) -> DataFrame:
    """Report clips generated and fetched, downloads and mean time to first download.

    Results are grouped by generation day and language.
    """
    generated_at = col("owner.second")
    return (
        _attribute_downloads(_timeline(events, downloads))
        .groupBy(clock.utc_date(generated_at).alias("day"), "owner.language")
        .agg(
            F.sum("events").alias("events"),
            count("first_download").alias("fetched_events"),
            F.sum("downloads").alias("downloads"),
            avg(col("first_download") - generated_at).alias("avg_wait_seconds"),
        )
    )


def sharing_groups(downloads: DataFrame, clips: DataFrame) -> DataFrame:
    """Group clients into connected components, linking those that downloaded the same file.

    A file's clients are linked only to its minimum ``client_ip``. This gives the same components
    as linking every pair, with one edge per download instead of a quadratic number.
    """
    file_clients = materialize(
        downloads.filter(isnotnull("client_ip"))
        .select("name", "client_ip")
        .distinct()
        .transform(
            lookup_join, clips.select("name"), ["name"], "client_ip", "left_semi"
        )
    )
    edges = with_group_summary(
        file_clients,
        keys=["name"],
        spread_by="client_ip",
        summary=[F.min("client_ip").alias("first_client"), count("*").alias("clients")],
        having=col("clients") > 1,
    ).select(col("client_ip").alias("a"), col("first_client").alias("b"))

    # Attribute each file to its minimum client IP so it is counted exactly once in its group.
    attributed_files = file_clients.groupBy("name").agg(
        F.min("client_ip").alias("client_ip")
    )
    clients = (
        attributed_files.unionByName(
            file_clients.select("client_ip"), allowMissingColumns=True
        )
        .groupBy("client_ip")
        .agg(count("name").alias("files"))
    )
    components = connected_components(edges).toDF("client_ip", "component")
    members = materialize(
        clients.join(components, "client_ip", "left").withColumn(
            "component", coalesce("component", "client_ip")
        )
    )
    groups = with_group_summary(
        members,
        keys=["component"],
        spread_by="client_ip",
        summary=[
            F.min("client_ip").alias("group_ip"),
            count("*").alias("group_clients"),
            F.sum("files").alias("group_files"),
        ],
        having=lit(True),
    )
    return groups.select("client_ip", "group_ip", "group_clients", "group_files")


def _timeline(events: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count events and downloads by name, second and language. Downloads have a null language."""
    event_rows = filter_timestamped_events(events).select(
        "request_id", event.audio_name(), event.second(), event.language()
    )
    download_rows = downloads.select(
        "download_id", "name", unix_seconds("requested_at").alias("second")
    )
    return (
        event_rows.unionByName(download_rows, allowMissingColumns=True)
        .filter(isnotnull("name"))
        .distinct()
        .groupBy("name", "second", "language")
        .agg(
            count("request_id").alias("events"),
            F.min("request_id").alias("least_id"),
            count("download_id").alias("downloads"),
        )
    )


def _attribute_downloads(timeline: DataFrame) -> DataFrame:
    """Attribute each download to the latest preceding event with the same name, as ``owner``.

    This as-of join forward-fills the latest event along the timeline, which stays linear where
    a range join would pair every event for a name with every download. Each (name, day) partition
    is resolved independently. At most two of its rows then enter the name's cross-day window: its
    last event, and the downloads that precede its first event.
    """
    totals = [F.sum(name).alias(name) for name in ("events", "downloads")]
    event_key = when(col("events") > 0, struct("second", "language"))
    latest = last(event_key, ignorenulls=True)
    day_window = Window.partitionBy("name", "day").orderBy(
        "second", desc_nulls_last("least_id")
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = (
        timeline.withColumn("day", clock.utc_date(col("second")))
        .withColumns(
            {
                "owner": latest.over(day_window),
                "last_owner": latest.over(full_day_window),
            }
        )
        .withColumn("closed_in", when(col("owner") != col("last_owner"), col("day")))
        .groupBy("name", "day", "closed_in", "owner")
        .agg(
            *totals,
            F.min(when(event_key.isNull(), col("second"))).alias("first_download")
        )
    )
    cross_day_window = Window.partitionBy("name", "closed_in").orderBy(
        "day", asc_nulls_first("owner")
    )
    return (
        intervals.withColumn(
            "owner", last("owner", ignorenulls=True).over(cross_day_window)
        )
        .filter(isnotnull("owner"))
        .groupBy("name", "closed_in", "owner")
        .agg(*totals, F.min("first_download").alias("first_download"))
    )
