"""Explicit schemas for every table and record the library reads. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
INSTANT = TimestampType()
VARIANT = VariantType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Superset of the fields logged by all writer versions, so one reader can handle them all.
EVENT = record(
    request_id=STRING,
    timestamp=DOUBLE,
    datetime=STRING,
    text=STRING,
    length=INT,
    filename=STRING,
    file_size=STRING,
    voice_provider=STRING,
    voice_selection=STRING,
    language_selected=STRING,
    emotion_selected=STRING,
    speed=DOUBLE,
    pitch=DOUBLE,
    volume=INT,
    processing_time=DOUBLE,
    success=BOOLEAN,
    service=STRING,
    version=STRING,
    method=STRING,
    endpoint=STRING,
    client_ip=STRING,
    user_agent=STRING,
    output_format=STRING,
    conversion_tool=STRING,
    hostname=STRING,
    platform=STRING,
)


def event_fields(*names: str) -> StructType:
    """Return a subset of the event schema so readers can skip parsing unused fields."""
    return StructType([EVENT[name] for name in names])


STREAMED_EVENT = event_fields(
    "timestamp",
    "datetime",
    "request_id",
    "text",
    "length",
    "filename",
    "file_size",
    "voice_provider",
    "processing_time",
    "success",
)
MINIMAL_EVENT = event_fields("timestamp", "text", "length", "filename")
STORED_EVENT = StructType([*EVENT, StructField("arrived_at", INSTANT)])
SOURCED_EVENT = StructType([*STORED_EVENT, StructField("source_file", STRING)])

EVENT_FILE = record(file_name=STRING, modified_at=INSTANT, content=STRING)
LOG_LINE = record(log_name=STRING, line_no=LONG, line=STRING)
CALL = record(
    call_id=LONG,
    received_at=INSTANT,
    method=STRING,
    endpoint=STRING,
    client_ip=STRING,
    user_agent=STRING,
    hostname=STRING,
    platform=STRING,
    body=STRING,
)
REPLY = record(call_id=LONG, finished_at=INSTANT, error=STRING, audio=BINARY)
REQUEST = record(
    request_no=LONG,
    submitted_at=INSTANT,
    text=STRING,
    voice=STRING,
    language=STRING,
    emotion=STRING,
    speed=DOUBLE,
    pitch=DOUBLE,
    volume=INT,
)
AUDIO_FILE = record(name=STRING, modified_at=INSTANT, content=BINARY)
CLIP = record(name=STRING, mime=STRING, modified_at=INSTANT, content=BINARY)
DOWNLOAD = record(download_id=LONG, requested_at=INSTANT, client_ip=STRING, name=STRING)
EMOTION_STYLE = record(
    emotion=STRING, prefix=STRING, suffix=STRING, speed_multiplier=DOUBLE
)
HOST_VOICE = record(
    voice_index=LONG, voice_id=STRING, name=STRING, provider=STRING, cost=STRING
)

TABLES = {
    "speech_events": STORED_EVENT,
    "event_files": EVENT_FILE,
    "event_log_lines": LOG_LINE,
    "api_calls": CALL,
    "engine_replies": REPLY,
    "speech_requests": REQUEST,
    "audio_files": AUDIO_FILE,
    "audio_downloads": DOWNLOAD,
    "emotion_styles": EMOTION_STYLE,
    "host_voices": HOST_VOICE,
}
