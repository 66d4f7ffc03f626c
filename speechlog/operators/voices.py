"""Build an offline engine's voice catalogue and match requested voices against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    flatten,
    lit,
    lower,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from speechlog.functions.settings import DEFAULT_VOICE, or_default
from speechlog.plans.broadcasting import broadcast_if_small


def voice_catalog(host_voices: DataFrame) -> DataFrame:
    """Fill missing voice IDs and names. Gender comes from the index, as the engine reports none."""
    index = col("voice_index")
    return host_voices.select(
        index,
        coalesce("voice_id", index.cast("string")).alias("id"),
        coalesce("name", concat(lit("Voice"), index.cast("string"))).alias("name"),
        when(index % 2 == 0, "female").otherwise("male").alias("gender"),
        "provider",
        "cost",
    )


def resolve_voice(
    requests: DataFrame,
    catalog: DataFrame,
    exact_gender: bool = False,
    output_col: str = "host_voice",
) -> DataFrame:
    """Add a struct with the first voice whose gender or name contains the requested voice.

    Matching is case-insensitive and falls back to the first voice in the catalogue. Since
    ``female`` contains ``male``, a request for ``male`` gets a female voice unless
    ``exact_gender`` is set.
    """
    selected_voice = col("strict" if exact_gender else "loose").alias(output_col)
    return match_voices(requests, catalog).select(*requests.columns, selected_voice)


def match_voices(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``loose`` and ``strict`` columns with the voice for each `resolve_voice` matching rule.

    The catalogue is exploded into every substring it can match, which turns the substring search
    into a hash join with one lookup per request.
    """
    voice = struct("voice_index", "id", "name", "gender")
    match_keys = concat(_substrings(col("gender")), _substrings(lower("name")))
    is_strict_match = (col("wish") == col("gender")) | lower("name").contains(
        col("wish")
    )
    voice_lookup = (
        catalog.withColumn("wish", explode(match_keys))
        .groupBy("wish")
        .agg(
            F.min(voice).alias("loose"),
            F.min(when(is_strict_match, voice)).alias("strict"),
        )
    )
    fallback_voice = catalog.agg(F.min(voice)).scalar()
    voice_cols = [
        coalesce(rule, fallback_voice).alias(rule) for rule in ("loose", "strict")
    ]
    return (
        requests.withColumn("wish", lower(or_default(col("voice"), DEFAULT_VOICE)))
        .join(broadcast_if_small(voice_lookup), "wish", "left")
        .select(*requests.columns, *voice_cols)
    )


def _substrings(text: Column) -> Column:
    """Return all substrings of a short string, including the empty string."""
    text_length = F.length(text)

    def get_substrings_at(offset: Column) -> Column:
        lengths = sequence(lit(0), text_length - offset)
        return transform(lengths, lambda length: substring(text, offset + 1, length))

    return flatten(transform(sequence(lit(0), text_length), get_substrings_at))
