"""Tokenization, whitespace handling, previews and script detection for request text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

_WORD_PATTERN = r"(?<![^ ])[a-z]{3,}+(?:\r\n|[\n\r\u0085\u2028\u2029])?(?![^ ])"

# Whitespace that browsers trim from both ends of a form field.
_FORM_WHITESPACE_PATTERN = r"[\t-\r\u2028\u2029\uFEFF\p{Zs}]"

# Unicode ranges of the scripts used by the supported languages.
SCRIPT_RANGES = {
    "cjk": r"\u3040-\u30FF\u4E00-\u9FFF",
    "devanagari": r"\u0900-\u097F",
    "latin": r"A-Za-z\u00C0-\u024F",
    "telugu": r"\u0C00-\u0C7F",
}
NO_SCRIPT = "none"


def words(text: Column) -> Column:
    """Extract lowercased words for word counts.

    A word is a space-delimited token of three or more letters a-z. One trailing line break is
    allowed and kept in the token. Tokens containing any other character are dropped, not cleaned.
    """
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def trim_form_field(text: Column) -> Column:
    """Trim whitespace like a browser. Spark's ``trim`` leaves tabs, line breaks and wide spaces."""
    # The lookbehind tries each interior whitespace run only once, which keeps matching linear.
    return regexp_replace(
        text,
        rf"\A{_FORM_WHITESPACE_PATTERN}++|(?<!{_FORM_WHITESPACE_PATTERN}){_FORM_WHITESPACE_PATTERN}++\z",
        "",
    )


def text_preview(text: Column, width: int = 50, always_mark: bool = False) -> Column:
    """Truncate to ``width`` code points, adding ``...`` if truncated or ``always_mark`` is set."""
    needs_ellipsis = lit(always_mark) | (length(text) > width)
    return concat(substring(text, 1, width), when(needs_ellipsis, "...").otherwise(""))


def split_into_chunks(text: Column, limit: int) -> Column:
    """Split text losslessly into chunks of at most ``limit`` code points.

    Splits after the last sentence or line ending that fits, falling back to the last space and then
    to a hard split at the limit.
    """
    sentence_end = r"[.!?\u3002\n]"
    prefix = f".{{0,{limit - 1}}}"
    chunk_pattern = (
        rf"(?s).{{1,{limit}}}+\z|{prefix}{sentence_end}|{prefix} |.{{{limit}}}"
    )
    return regexp_extract_all(text, lit(chunk_pattern), 0)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fingerprint(*texts: Column) -> Column:
    """Compute a 32-byte hash for comparing texts without shuffling them; null if any is null.

    Each text is length-prefixed so that inputs with the same concatenation do not collide.
    """
    parts = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return unhex(sha2(concat(*parts), 256))


def dominant_script(text: Column) -> Column:
    """Return the script with the most code points in the text, breaking ties alphabetically."""
    script_counts = [(NO_SCRIPT, lit(0))] + [
        (name, length(text) - length(regexp_replace(text, f"[{ranges}]+", "")))
        for name, ranges in sorted(SCRIPT_RANGES.items())
    ]
    ranked = [
        struct(
            count.alias("count"),
            lit(-index).alias("priority"),
            lit(name).alias("script"),
        )
        for index, (name, count) in enumerate(script_counts)
    ]
    return greatest(*ranked)["script"]


def terms(text: Column) -> Column:
    """Tokenize text in any language into model features: words, emoji and emphatic punctuation.

    Chinese and Japanese are written without spaces, so each of their characters is a term.
    """
    cjk = SCRIPT_RANGES["cjk"]
    term_pattern = rf"[{cjk}]|[\p{{L}}\p{{M}}&&[^{cjk}]]++|\p{{So}}|[!?]|\.{{3}}"
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(term_pattern), 0)
