"""Column expressions for audio clip names, MIME types and sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    lit,
    md5,
    octet_length,
    sha2,
    substring_index,
    when,
)

from speechlog.functions.settings import lookup_value

# Files up to this size are header-only or stubs and contain no speech.
MAX_STUB_BYTES = 100

# Bytes per unit for human-readable sizes.
SIZE_UNITS = {"B": 1, "KB": 1_024, "MB": 1_048_576}
_DISPLAY_SIZE_PATTERN = r"\A[0-9]+(\.[0-9]+)? (B|KB|MB)\z"


def byte_size(content: Column) -> Column:
    """Return a clip's size in bytes."""
    return octet_length(content).cast("long")


def checksum(content: Column) -> Column:
    """Return a clip's SHA-256 digest as lowercase hex."""
    return sha2(content, 256)


def is_usable(size_bytes: Column) -> Column:
    """Check whether a clip exists and is large enough to contain speech. Never null."""
    return coalesce(size_bytes > MAX_STUB_BYTES, lit(False))


def is_synthesis_successful(error: Column, audio: Column) -> Column:
    """Check whether an engine reply has no error and contains usable audio. Never null."""
    return error.isNull() & is_usable(byte_size(audio))


def mime_type(name: Column) -> Column:
    """Infer the MIME type from the file extension alone (case-sensitive)."""
    return when(name.endswith(".wav"), "audio/wav").otherwise("audio/mpeg")


def human_size(size_bytes: Column) -> Column:
    """Format a byte count as a human-readable size: ``812 B``, ``75.0 KB``, ``1.12 MB``."""

    def format_in_unit(unit: str) -> Column:
        amount = bround(size_bytes / SIZE_UNITS[unit], 2)
        return concat(amount.cast("string"), lit(f" {unit}"))

    return (
        when(size_bytes >= SIZE_UNITS["MB"], format_in_unit("MB"))
        .when(size_bytes >= SIZE_UNITS["KB"], format_in_unit("KB"))
        .otherwise(concat(size_bytes.cast("string"), lit(" B")))
    )


def is_display_size(text: Column) -> Column:
    """Check whether a string matches the `human_size` format."""
    return text.rlike(_DISPLAY_SIZE_PATTERN)


def displayed_bytes(text: Column) -> Column:
    """Parse a human-readable size into bytes, returning null if it is malformed."""
    amount = substring_index(text, " ", 1).try_cast("double")
    bytes_per_unit = lookup_value(substring_index(text, " ", -1), SIZE_UNITS)
    return when(is_display_size(text), amount * bytes_per_unit)


def request_id(namespace: str, key: Column) -> Column:
    """Derive a 32-character hex id from an input key, deterministic across retries and reruns.

    ``namespace`` prevents collisions between sources that number their rows independently.
    """
    return md5(concat(lit(f"{namespace}:"), key.cast("string")))


def clip_stem(identifier: Column) -> Column:
    """Build a clip's file name without the extension, using the full id to avoid collisions."""
    return concat(lit("tts_"), identifier)


def clip_name(identifier: Column, extension: str) -> Column:
    """Build a clip's file name in the audio store."""
    return concat(clip_stem(identifier), lit(f".{extension}"))
