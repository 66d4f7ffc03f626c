"""Request intake queries: parsing, validation, synthesis, storage and logging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechlog import engines
from speechlog.functions.settings import SETTINGS
from speechlog.jobs import intake, narration, synthesis
from speechlog.operators import intake_reports, outcomes, requests, voices
from speechlog.sources.datasets import load, get_table_path
from speechlog.sources.workspace import new_temp_path


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct call's body into a typed request, or report the invalid field."""
    calls = load(spark, data_dir, "api_calls").select("call_id", "body").distinct()
    return requests.parse_requests(calls).select(
        "call_id", "bad_field", "text", *SETTINGS
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued requests against the server's text rule and compare with the page rules."""
    accepted, rejected = intake.screen_requests(
        spark,
        get_table_path(data_dir, "speech_requests"),
        new_temp_path(spark, "screening"),
    )
    comparison = requests.compare_text_rules(
        accepted.unionByName(rejected.drop("reason"))
    )
    return comparison.select(
        "request_no",
        "trimmed_length",
        "server_verdict",
        "page_verdict",
        "legacy_verdict",
    )


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults and range limits to each queued request's six settings."""
    queue = load(spark, data_dir, "speech_requests")
    return requests.normalize_requests(queue).select("request_no", *SETTINGS)


def control_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert queued request controls to display labels, playback gain and words per minute."""
    return requests.control_labels(load(spark, data_dir, "speech_requests")).select(
        "request_no",
        "speed_label",
        "pitch_label",
        "volume_label",
        "gain",
        "words_per_minute",
    )


def apply_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each queued request's emotion style to build the engine's input text."""
    styled = requests.apply_emotion(
        load(spark, data_dir, "speech_requests"),
        load(spark, data_dir, "emotion_styles"),
    )
    return styled.select("request_no", "style", "styled_text", "speed_multiplier")


def voice_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offline engine's voices with ID, name, gender, provider and cost."""
    return voices.voice_catalog(load(spark, data_dir, "host_voices"))


def resolve_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each queued request to a host voice, both by substring and by exact gender."""
    queue = load(spark, data_dir, "speech_requests")
    return voices.match_voices(queue, voice_catalog(spark, data_dir)).select(
        "request_no",
        "loose.voice_index",
        col("loose.name").alias("voice_name"),
        "loose.gender",
        col("strict.voice_index").alias("strict_voice_index"),
    )


def call_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls rejected before synthesis by client application and reason."""
    return intake_reports.call_rejections(load(spark, data_dir, "api_calls"))


def setting_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each queued request setting is kept, defaulted or silently overridden."""
    return intake_reports.setting_adjustments(load(spark, data_dir, "speech_requests"))


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16-field event for every successful call."""
    call_outcomes = outcomes.call_outcomes(
        load(spark, data_dir, "api_calls"), load(spark, data_dir, "engine_replies")
    )
    return outcomes.build_events(call_outcomes, outcomes.ENDPOINT, keep=["call_id"])


def store_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the engine's valid audio and return the storage metadata for each reply."""
    replies_path = get_table_path(data_dir, "engine_replies")
    return intake.store_reply_audio(
        spark, replies_path, new_temp_path(spark, "reply-audio")
    )


def synthesis_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake job and return each call's response with its logged text length."""
    stores = intake.run_intake(
        spark, *_call_table_paths(data_dir), new_temp_path(spark, "intake")
    )
    lengths = stores.events.read().select("request_id", "length")
    responses = stores.responses.read().join(lengths, "request_id", "left")
    return responses.select(
        "call_id", "status", "error", *SETTINGS, "length", "cost", "audio_url"
    )


def legacy_synthesis_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy intake job and return each call's status and audit event."""
    stores = intake.run_legacy_intake(
        spark, *_call_table_paths(data_dir), new_temp_path(spark, "intake")
    )
    responses = stores.responses.read().select(
        "call_id", "status", col("request_id").alias("id")
    )
    return responses.join(
        stores.events.read(), col("id") == col("request_id"), "left"
    ).select(
        "call_id",
        "status",
        "request_id",
        "datetime",
        "length",
        "file_size",
        "processing_time",
        *outcomes.CALL_CONTEXT,
        "output_format",
    )


def error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and legacy endpoints' error responses for each failed call."""
    responses = intake.answer_failures(
        spark, *_call_table_paths(data_dir), new_temp_path(spark, "errors")
    )
    return responses.select("call_id", "service", "status", "error", "engine_error")


def requests_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake job on raw calls and return the analytics snapshot of the logged events."""
    output_path = new_temp_path(spark, "intake")
    return intake.run_intake_and_summarize(
        spark, *_call_table_paths(data_dir), output_path
    )


def bulk_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bulk synthesis with the stub engine and return each request's status and clip."""
    stores = synthesis.run_bulk_synthesis(
        spark,
        *_queue_table_paths(data_dir),
        new_temp_path(spark, "synthesis"),
        engines.hosted_stand_in,
    )
    return stores.with_stored_clips(stores.responses.read()).select(
        "request_no",
        "status",
        "language",
        "emotion",
        "size_bytes",
        "audio_sha256",
        "error",
    )


def offline_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run offline synthesis with the stub engine and return each request's voice, rate and clip."""
    stores = synthesis.run_offline_synthesis(
        spark,
        *_queue_table_paths(data_dir),
        get_table_path(data_dir, "host_voices"),
        new_temp_path(spark, "synthesis"),
        engines.offline_stand_in,
    )
    return stores.with_stored_clips(stores.responses.read()).select(
        "request_no",
        "voice_index",
        "gender",
        "rate",
        "success",
        "size_bytes",
        "audio_sha256",
    )


def cached_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cached synthesis with the stub engine and return the clip for each distinct input."""
    return synthesis.run_cached_synthesis(
        spark,
        *_queue_table_paths(data_dir),
        new_temp_path(spark, "synthesis"),
        engines.hosted_stand_in,
    )


def narrate_long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize texts in chunks with the stub engine and return the seek index."""
    return narration.narrate(
        spark,
        *_queue_table_paths(data_dir),
        new_temp_path(spark, "narration"),
        engines.hosted_stand_in,
    )


def _call_table_paths(data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, "api_calls"), get_table_path(
        data_dir, "engine_replies"
    )


def _queue_table_paths(data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, "speech_requests"), get_table_path(
        data_dir, "emotion_styles"
    )
