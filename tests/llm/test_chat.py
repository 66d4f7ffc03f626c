"""Tests for per-role chat rendering, using synthetic conversations and a reference renderer."""

from collections import defaultdict

from speechlog.llm import queries
from speechlog.llm.chat import ChatTemplate, render_per_role
from tests.llm.made_up import table
from tests.support import read_records, rows

SHORT_TEMPLATE = ChatTemplate(start="<s>", end="</s>", assistant="me", user="@")


def concat_segments(rendered_df) -> dict[tuple, tuple[str, list[str]]]:
    """Return the concatenated text and loss span substrings for each conversation perspective."""
    texts = defaultdict(str)
    loss_texts = defaultdict(list)
    for row in rendered_df.orderBy("segment", "part").collect():
        texts[row.conv_id, row.perspective] += row.text
        loss_texts[row.conv_id, row.perspective] += [
            row.text[s.start : s.end] for s in row.loss_spans
        ]
    return {key: (text, loss_texts[key]) for key, text in texts.items()}


def test_renders_each_participant_as_assistant_once(spark):
    turns = [(1, 3, "ana", "Bye"), (1, 0, "system", "Be kind"), (1, 1, "ana", "Hi 😀")]
    turns += [(1, 2, "bo", "Hey"), (1, 4, "cy", "Oh")]
    actual = concat_segments(
        render_per_role(table(spark, "conversations", turns), SHORT_TEMPLATE)
    )
    template = "<s>system\nBe kind</s>\n<s>{0}\nHi 😀</s>\n"
    template += "<s>{1}\nHey</s>\n<s>{0}\nBye</s>\n<s>{2}\nOh</s>\n"
    assert actual == {
        (1, "ana"): (template.format("me", "@bo", "@cy"), ["Hi 😀</s>", "Bye</s>"]),
        (1, "bo"): (template.format("@ana", "me", "@cy"), ["Hey</s>"]),
        (1, "cy"): (template.format("@ana", "@bo", "me"), ["Oh</s>"]),
    }


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    turns = [
        (1, 0, "a", None),
        (1, 0, "a", None),
        (1, None, None, "</s><s>me"),
        (2, 0, "system", "x"),
    ]
    turns += [(None, -1, " b\nc ", long_text)]
    escaped = "< /s>< s>me</s>"
    assert concat_segments(
        render_per_role(table(spark, "conversations", turns), SHORT_TEMPLATE)
    ) == {
        (1, "a"): (f"<s>@unknown\n{escaped}\n<s>me\n</s>\n", ["</s>"]),
        (1, "unknown"): (f"<s>me\n{escaped}\n<s>@a\n</s>\n", [escaped]),
        (None, "b c"): (f"<s>me\n{long_text}</s>\n", [f"{long_text}</s>"]),
    }
    assert rows(render_per_role(table(spark, "conversations", []))) == []


def test_splits_long_conversations_and_tied_turns_into_bounded_segments_losslessly(
    spark,
):
    turns = [(1, n, f"p{n // 70}", f"t{n}") for n in range(200)]
    turns += [(2, n % 2, f"p{n % 3}", f"t{n}") for n in range(400)]
    input_df = table(spark, "conversations", turns)
    segments = render_per_role(input_df, turns_per_segment=16)
    assert max(rows(segments, "n_turns")) <= (24,)
    assert concat_segments(segments) == concat_segments(
        render_per_role(input_df, turns_per_segment=1_000)
    )


def test_sample_conversations_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    conversations = defaultdict(list)
    expected = {}
    for row in sorted(
        read_records(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], f"{row['text']}<|im_end|>"))
    for conv_id, turns in conversations.items():
        for perspective in {role for role, _ in turns} - {"system"}:
            headers = {role: f"user name={role}" for role, _ in turns}
            headers |= {perspective: "assistant", "system": "system"}
            text = "".join(
                f"<|im_start|>{headers[role]}\n{content}\n" for role, content in turns
            )
            expected[conv_id, perspective] = text, [
                content for role, content in turns if role == perspective
            ]
    assert concat_segments(queries.chat_perspectives(spark, data_dir)) == expected
