"""Resolve request outcomes and build the resulting clips, events and responses.

An *attempt* is a request with its ``refusal``, if it was rejected, and the engine's reply:
``started_at``, ``finished_at``, ``engine_error`` and ``size_bytes``. Without reading any audio,
`resolve_outcomes` converts attempts to *outcomes*, which add ``request_id``, ``status``, ``error``
and ``success``.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)

from speechlog.functions import audio, clock
from speechlog.functions.settings import SETTINGS
from speechlog.operators.requests import (
    normalize_requests,
    parse_requests,
    parse_text_only,
)

# Status codes and error messages that clients of the endpoint rely on.
OK = 200
BAD_REQUEST = 400
NOT_FOUND = 404
SERVER_ERROR = 500
INVALID_REQUEST = "Invalid request"
TEXT_REQUIRED = "Text required"
GENERATION_FAILED = "Speech generation failed"
NOT_CREATED = "MP3 file not created"
CONVERSION_FAILED = "Audio conversion failed"
NO_REPLY = "no reply"
FILE_NOT_FOUND = "File not found"

CALL_CONTEXT = ("method", "endpoint", "client_ip", "user_agent", "hostname", "platform")


@dataclass(frozen=True)
class Service:
    """Output metadata for a deployment. ``origin`` namespaces IDs to avoid cross-source collisions."""

    origin: str
    provider: str = "Hosted Speech"
    extension: str = "mp3"
    cost: str = "$0.00"
    zone: str = "UTC"
    no_audio_error: str = NOT_CREATED


@dataclass(frozen=True)
class AuditContext:
    """Metadata about the software that wrote an audit event."""

    service: str = "speechlog"
    version: str = "1"
    conversion_tool: str = "none"


ENDPOINT = Service("call")
LEGACY_ENDPOINT = Service(
    "legacy-call", "Desk Voice", "wav", no_audio_error=CONVERSION_FAILED
)
QUEUE = Service("request")
CACHE = Service("cache")
NARRATION = Service("narration")
OFFLINE_QUEUE = Service(
    "offline-request", "Desk Voice", "wav", no_audio_error="WAV file not created"
)


def build_rejection(status: int, error: str) -> Column:
    """Build the ``(status, error)`` struct for a rejected request."""
    return struct(lit(status).alias("status"), lit(error).alias("error"))


def resolve_outcomes(
    attempts: DataFrame, key_column: str, service: Service
) -> DataFrame:
    """Resolve each attempt to an outcome.

    Failure precedence is: rejection, then engine error or missing reply, then unusable audio.
    """
    engine_failed = isnull("finished_at") | isnotnull("engine_error")
    no_audio_failure = build_rejection(SERVER_ERROR, service.no_audio_error)
    failure = coalesce(
        "refusal",
        when(engine_failed, build_rejection(SERVER_ERROR, GENERATION_FAILED)),
        when(~audio.is_usable(col("size_bytes")), no_audio_failure),
    )
    outcome_columns = {
        "request_id": audio.request_id(service.origin, col(key_column)),
        "status": coalesce("refusal.status", lit(OK)),
        "error": col("refusal.error"),
        "success": isnull("refusal"),
    }
    return (
        attempts.withColumn("refusal", failure)
        .withColumns(outcome_columns)
        .drop("refusal")
    )


def reply_outcomes(replies: DataFrame, service: Service = ENDPOINT) -> DataFrame:
    """Resolve the outcome of each engine reply independently of its call."""
    null_rejection = lit(None).cast("struct<status:int,error:string>")
    return resolve_outcomes(
        _replies_to_attempts(replies).withColumn("refusal", null_rejection),
        "call_id",
        service,
    )


def call_outcomes(
    calls: DataFrame, replies: DataFrame, service: Service = ENDPOINT
) -> DataFrame:
    """Deduplicate calls and resolve their outcomes using the external engine's replies."""
    requests = normalize_requests(parse_requests(calls.dropDuplicates(["call_id"])))
    return _resolve_call_outcomes(requests, replies, service)


def legacy_call_outcomes(
    calls: DataFrame, replies: DataFrame, service: Service = LEGACY_ENDPOINT
) -> DataFrame:
    """Like `call_outcomes`, but for the legacy endpoint, which does not support settings."""
    return _resolve_call_outcomes(
        parse_text_only(calls.dropDuplicates(["call_id"])), replies, service
    )


def build_clips(outcomes: DataFrame, service: Service) -> DataFrame:
    """Build one audio store row per successful outcome."""
    clip_name = audio.clip_name(col("request_id"), service.extension)
    return outcomes.filter("success").select(
        clip_name.alias("name"),
        audio.mime_type(clip_name).alias("mime"),
        col("finished_at").alias("modified_at"),
        "content",
    )


def build_events(
    outcomes: DataFrame, service: Service, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one 16-field event per successful outcome, preceded by the ``keep`` columns.

    Events record the original text, without emotion styling.
    """
    return outcomes.filter("success").select(
        *keep,
        *_common_event_fields(service),
        col("voice").alias("voice_selection"),
        col("language").alias("language_selected"),
        col("emotion").alias("emotion_selected"),
        "speed",
        "pitch",
        "volume",
        _processing_time(),
        "success",
    )


def build_audit_events(
    outcomes: DataFrame, service: Service, context: AuditContext
) -> DataFrame:
    """Build one 20-field event per success, with client and host details instead of settings."""
    constants = {**asdict(context), "output_format": service.extension}
    return outcomes.filter("success").select(
        *_common_event_fields(service),
        _processing_time(),
        "success",
        *CALL_CONTEXT,
        *[lit(value).alias(name) for name, value in constants.items()],
    )


def build_responses(
    outcomes: DataFrame,
    service: Service,
    keep: Sequence[str],
    echo: Sequence[str] = SETTINGS,
) -> DataFrame:
    """Build one response per outcome with the ``keep`` columns, status, and error or audio URL.

    Successful responses also include the provider, the cost and the ``echo`` columns.
    """
    clip_name = audio.clip_name(col("request_id"), service.extension)
    success_fields = {
        "audio_url": concat(lit("/download/"), clip_name),
        "provider": lit(service.provider),
        "cost": lit(service.cost),
        **{name: col(name) for name in echo},
    }
    return outcomes.select(
        *keep,
        "request_id",
        "status",
        "success",
        "error",
        *[
            when(col("success"), value).alias(name)
            for name, value in success_fields.items()
        ],
    )


def error_responses(outcomes: DataFrame, lead: str) -> DataFrame:
    """Return the ``status``, ``error`` and JSON ``response`` body of each failed call.

    For engine failures, the error is ``engine_error`` prefixed with ``lead``.
    """
    engine_error = when(
        col("error") == GENERATION_FAILED, coalesce("engine_error", lit(NO_REPLY))
    )
    error = coalesce(concat(lit(lead), engine_error), "error").alias("error")
    return outcomes.filter(~col("success")).select(
        "call_id",
        "status",
        error,
        engine_error.alias("engine_error"),
        to_json(struct("success", error)).alias("response"),
    )


def _replies_to_attempts(replies: DataFrame) -> DataFrame:
    """Map replies to attempt columns. Size is computed here so a join can prune the audio."""
    return replies.select(
        "call_id",
        "finished_at",
        col("error").alias("engine_error"),
        col("audio").alias("content"),
        audio.byte_size(col("audio")).alias("size_bytes"),
    )


def _resolve_call_outcomes(
    requests: DataFrame, replies: DataFrame, service: Service
) -> DataFrame:
    rejection = when(
        isnotnull("bad_field"), build_rejection(SERVER_ERROR, INVALID_REQUEST)
    ).when(col("text") == "", build_rejection(BAD_REQUEST, TEXT_REQUIRED))
    attempts = (
        requests.withColumn("refusal", rejection)
        .withColumnRenamed("received_at", "started_at")
        .join(_replies_to_attempts(replies), "call_id", "left")
    )
    return resolve_outcomes(attempts, "call_id", service)


def _common_event_fields(service: Service) -> list[Column | str]:
    finished_at = col("finished_at")
    return [
        clock.fractional_seconds(finished_at).alias("timestamp"),
        clock.local_datetime(finished_at, service.zone).alias("datetime"),
        "request_id",
        "text",
        length("text").alias("length"),
        audio.clip_stem(col("request_id")).alias("filename"),
        audio.human_size(col("size_bytes")).alias("file_size"),
        lit(service.provider).alias("voice_provider"),
    ]


def _processing_time() -> Column:
    return clock.elapsed_seconds(col("started_at"), col("finished_at")).alias(
        "processing_time"
    )
