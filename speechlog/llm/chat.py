"""Chat template rendering from each participant's perspective, using only built-in functions.

In a participant's rendering, their turns take the assistant role and contribute to the training
loss. All other participants become named users, and system turns keep their role. Conversations
can be arbitrarily long, so each is rendered as an ordered sequence of bounded-size segments.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from speechlog.functions.numeric import floor_div
from speechlog.plans.broadcasting import lookup_join
from speechlog.sources.workspace import materialize

SYSTEM = "system"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``start``, a header, a newline, the text, ``end`` and a newline.

    The header is ``assistant``, ``system``, or ``user`` followed by the speaker's name.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    user: str = "user name="
    system: str = "system"


def render_per_role(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) for each role other than ``system``.

    Returns one row per ``conv_id``, ``perspective`` and ``segment``, with ``n_turns``, ``text`` and
    ``loss_spans``: the ``start`` and ``end`` code point offsets of each of the participant's texts,
    including its end token. A segment covers ``turns_per_segment`` turn numbers. If duplicate turn
    numbers push it over that many turns, it is split into several rows, ordered by ``part``.

    Duplicate rows count as one turn. Distinct turns with the same number are ordered by a hash, and
    turns with a null number come first, in a null segment. Null text is treated as empty, a null or
    blank role becomes ``unknown``, and rows with a null ``conv_id`` form one conversation. Special
    tokens in a text or name are escaped with a space to prevent turn injection. A conversation with
    only system turns has no participants and, like an empty table, yields no rows. Other columns
    are ignored.
    """
    speaker = trim(regexp_replace("role", r"\s+", " "))
    messages = turns.select(
        # Wrap the ID in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        struct(floor_div(col("turn"), turns_per_segment).alias("number")).alias(
            "segment"
        ),
        "turn",
        coalesce(nullif(speaker, lit("")), lit(UNKNOWN)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    keys = ["conversation", "segment"]
    speaker_counts = materialize(messages.groupBy(*keys, "speaker").count())
    segment_sizes = materialize(
        speaker_counts.groupBy(*keys).agg(F.sum("count").alias("rows"))
    )
    speakers = speaker_counts.select(
        "conversation", col("speaker").alias("perspective")
    )
    participants = materialize(speakers.filter(col("perspective") != SYSTEM).distinct())

    with_parts = _assign_parts(messages, segment_sizes, turns_per_segment)
    sorted_turns = sort_array(collect_set(struct("turn", "lot", "speaker", "text")))
    # Join perspectives on the grouping keys so that the text is shuffled only once.
    perspectives = materialize(with_parts.select(*keys, "part").distinct()).join(
        participants, "conversation"
    )
    return (
        with_parts.groupBy(*keys, "part")
        .agg(sorted_turns.alias("turns"))
        .join(perspectives, [*keys, "part"])
        .withColumn(
            "turns", transform("turns", lambda turn: _render_turn(turn, template))
        )
        .select(
            "conversation.conv_id",
            "perspective",
            col("segment.number").alias("segment"),
            "part",
            size("turns").alias("n_turns"),
            array_join("turns.text", "").alias("text"),
            _loss_spans(col("turns")).alias("loss_spans"),
        )
    )


def _assign_parts(
    messages: DataFrame, segment_sizes: DataFrame, turns_per_segment: int
) -> DataFrame:
    """Add a tie-breaker hash, ``lot``, and a ``part`` number that is monotonic in (turn, lot)."""
    oversized_segments = segment_sizes.filter(col("rows") > turns_per_segment)
    hashed = messages.withColumn("lot", pmod(xxhash64("speaker", "text"), lit(1 << 30)))
    num_buckets = ceil(col("rows") / turns_per_segment)
    turn_offset = coalesce(pmod("turn", lit(turns_per_segment)), lit(0))
    part = turn_offset * num_buckets + shiftright(col("lot") * num_buckets, 30)
    with_sizes = lookup_join(
        hashed, oversized_segments, ["conversation", "segment"], "lot", "left"
    )
    return with_sizes.withColumn("part", coalesce(part, lit(0)))


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.start, template.end):
        text = replace(text, lit(token), lit(f"{token[:1]} {token[1:]}"))
    return text


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Return a turn's rendered ``text`` and, for assistant turns, its prefix length (``lead``)."""
    is_assistant = turn["speaker"] == col("perspective")
    header = (
        when(is_assistant, template.assistant)
        .when(turn["speaker"] == SYSTEM, template.system)
        .otherwise(
            concat(
                lit(template.user), _escape_special_tokens(turn["speaker"], template)
            )
        )
    )
    body = concat(
        _escape_special_tokens(turn["text"], template), lit(f"{template.end}\n")
    )
    prefix_length = when(
        is_assistant, len(template.start) + len(template.assistant) + 1
    )
    text = concat(lit(template.start), header, lit("\n"), body)
    return struct(text.alias("text"), prefix_length.alias("lead"))


def _loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end_offset = acc["at"] + length(turn["text"])
        span = struct(
            (acc["at"] + turn["lead"]).alias("start"), (end_offset - 1).alias("end")
        )
        spans = when(turn["lead"].isNotNull(), array_append(acc["spans"], span))
        return struct(
            end_offset.alias("at"), coalesce(spans, acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_state = struct(lit(0).cast("long").alias("at"), empty_spans.alias("spans"))
    return aggregate(rendered_turns, initial_state, accumulate_spans)["spans"]
