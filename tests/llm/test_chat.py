"""Test chat formatting with hand-computed results and round trips. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.llm.corpora import random_text, make_dataframe
from tillhouse.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    PartVisitor,
    conversation_digests,
    format_conversations,
    placeholder,
    text_messages,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_text_messages(spark, rows):
    return text_messages(
        make_dataframe(
            spark, rows, conv_id="int64", turn="int64", role="string", text="string"
        )
    )


def make_messages(spark, rows):
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
    )
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<struct<{fields}>>"
    )


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_digest, len(assistant_text), assistant_digest


def test_renders_attachments_as_ordered_placeholders(spark):
    question = [
        {"type": "image", "uri": "shelf.png", "width": 1025, "height": 512},
        {"type": "text", "text": "é?"},
        {"type": "audio", "uri": "note.wav", "seconds": 2.5},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "a.pdf", "pages": 2},
        {"text": "<|image|>"},
    ]
    (row,) = format_conversations(
        make_messages(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    ).collect()
    assert row.formatted == (
        "<s><|role|>user<|content|><|image|>é?<|audio|></s>"
        "<|role|>assistant<|content|>See <|document|>&#60;|image|></s>"
    )
    assert list(map(tuple, row.attachments)) == [
        (26, 0, "image", "shelf.png", 768),
        (38, 0, "audio", "note.wav", 75),
        (83, 1, "document", "a.pdf", 1024),
    ]
    assert row.attachment_tokens == 1867
    assert [row.formatted.encode()[start:end] for start, end in row.loss_spans] == [
        b"See ",
        b"&#60;|image|>",
    ]


def test_handles_missing_parts_invalid_sizes_and_custom_visitor(spark):
    @dataclass(frozen=True)
    class VideoVisitor(PartVisitor):
        def visit_video(self, part):
            return placeholder("video", part, F.lit(7))

    parts = [
        None,
        {"type": "image", "width": -4},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video"},
    ]
    messages = make_messages(
        spark, [(1, 0, "user", None), (1, 1, "user", []), (1, 2, "user", parts)]
    )
    (row,) = format_conversations(messages, visitor=VideoVisitor()).collect()
    assert [(attachment.type, attachment.tokens) for attachment in row.attachments] == [
        ("image", 256),
        ("audio", 25),
        ("video", 7),
    ]
    assert row.formatted.count("</s>") == 3


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("", "[INST]", "[/INST]", "{end}")]
)
def test_special_tokens_in_text_round_trip(shuffling_spark, template):
    rng = random.Random(0)
    fragments = [
        *"<[|/>]&;\\$\n😀é",
        *"</s> s> [INST] [/INST] <|role|> <|content|> &#60; &amp; {end}".split(),
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", random_string()]),
            [{"text": random_string()} for _ in range(3)],
        )
        for conv_id in range(100)
        for turn in range(4)
    ]
    formatted = format_conversations(
        make_messages(shuffling_spark, rng.sample(rows, len(rows))), template
    )
    turns = [
        (role, "".join(part["text"] for part in parts)) for *_, role, parts in rows
    ]
    expected = [
        expected_digests(conv_id, turns[4 * conv_id : 4 * conv_id + 4])
        for conv_id in range(100)
    ]
    assert [
        row[:5] for row in to_sorted_rows(conversation_digests(formatted, template))
    ] == expected


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 40_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, "c"),
    ]
    rows += [
        (2, 0, "assistant", None),
        (2, 1, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    rows += [(3, turn, "assistant", f"é{turn}") for turn in range(5_000)]
    assert [
        row[:5]
        for row in to_sorted_rows(
            conversation_digests(format_conversations(make_text_messages(spark, rows)))
        )
    ] == [
        expected_digests(None, [("user", "")]),
        expected_digests(
            1,
            [("user", "a"), ("user", "a"), ("user", "b"), ("", "c"), ("user", "last")],
        ),
        expected_digests(2, [("assistant", ""), ("assistant", long_text)]),
        expected_digests(3, [("assistant", f"é{turn}") for turn in range(5_000)]),
    ]


def test_splits_only_long_conversations_into_sections(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)] + [
        (2, 0, "user", "a"),
        (2, 10**12, "user", "b"),
    ]
    sections = format_conversations(make_text_messages(spark, rows), section_messages=2)
    texts = F.array_join(ChatTemplate().parse(F.col("formatted"))["text"], "").alias(
        "texts"
    )
    expected = [(1, 0, "01"), (1, 1, "23"), (1, 2, "4"), (2, None, "ab")]
    assert to_sorted_rows(sections.select("conv_id", "section", texts)) == expected


@pytest.mark.parametrize("conv_id, step", [(7, 1), (None, 2**52)])
def test_skewed_conversation_spans_partitions_and_preserves_order(
    shuffling_spark, conv_id, step
):
    rows = [
        (conv_id, n // 2 * step, ("assistant", "user")[n % 2], f"</s>é{n}")
        for n in range(-1000, 1000)
    ]
    rows.append((conv_id, None, "assistant", "last"))
    messages = make_text_messages(
        shuffling_spark, random.Random(0).sample(rows, len(rows))
    )
    sections = format_conversations(messages, section_messages=25)
    turn_count = F.size(ChatTemplate().parse(F.col("formatted")))
    with_partition_id = sections.withColumn("task", F.spark_partition_id())
    num_partitions, max_turns = with_partition_id.agg(
        F.count_distinct("task"), F.max(turn_count)
    ).first()
    assert num_partitions == 8 and max_turns == 25
    assert [row[:5] for row in to_sorted_rows(conversation_digests(sections))] == [
        expected_digests(conv_id, [row[2:] for row in rows])
    ]


def test_section_sizes_are_independent_of_turn_numbering(shuffling_spark):
    conversations = {
        None: [(None, f"{n:03}") for n in range(205)],
        1: [(n, str(n)) for n in range(204)] + [(10**15, "far later")],
        2: [(0, f"{n:03}") for n in range(205)],
        3: [(0, "the same row")] * 205,
    }
    rows = [
        (conv_id, turn, "assistant", text)
        for conv_id, turns in conversations.items()
        for turn, text in turns
    ]
    messages = make_text_messages(
        shuffling_spark, random.Random(0).sample(rows, len(rows))
    )
    sections = format_conversations(messages, section_messages=10)
    sizes = sections.select(
        "conv_id", "section", F.size("loss_spans").alias("messages")
    )
    assert to_sorted_rows(sizes) == [
        (conv_id, n, 10 if n < 20 else 5)
        for conv_id in conversations
        for n in range(21)
    ]
    assert [row[:5] for row in to_sorted_rows(conversation_digests(sections))] == [
        expected_digests(conv_id, [("assistant", text) for _, text in turns])
        for conv_id, turns in conversations.items()
    ]


def test_plan_shuffles_text_once_and_has_no_python_udfs(spark, corpus_dir, capsys):
    formatted = format_conversations(
        text_messages(spark.read.parquet(f"{corpus_dir}/conversations.parquet"))
    )
    formatted.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert [
        bool(re.search("text|parts|pieces", columns)) for columns in shuffle_inputs
    ] == [True]
    conversation_digests(formatted).explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_input(spark):
    assert (
        conversation_digests(
            format_conversations(make_text_messages(spark, []))
        ).count()
        == 0
    )
