"""Tests for building chat training examples by prefix-target expansion. All turns are synthetic."""

import random
import re

from pyspark.sql.functions import col, lit, spark_partition_id

from spinmart.frames import create_small_df
from spinmart.llm import chat
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, make_texts_df
from tests.support import physical_plan


def turns_frame(spark, rows):
    return create_small_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )


def collect_examples(examples_df):
    loss_text = chat.extract_loss_text(col("text"), col("loss_start"), col("loss_end"))
    sorted_df = examples_df.orderBy("conv_id", "example")
    rows = sorted_df.select(chat.parse_turns(col("text")), loss_text).collect()
    return [(list(map(tuple, turns)), reply) for turns, reply in rows]


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    messages = [
        ("system", "S"),
        ("user", "🎵"),
        ("assistant", "A1"),
        ("tool", "T"),
        ("assistant", "A2"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "unanswered")])]
    examples_df = chat.build_training_examples(
        turns_frame(spark, [*rows[::-1], (2, 0, "user", "alone")])
    )
    first = "<s>[SYS]S[/SYS][INST]🎵[/INST][REPLY]A1</s>"
    second = f"{first}[ROLE]tool[TEXT]T[/TEXT][REPLY]A2</s>"
    assert sorted(examples_df.collect()) == [
        (1, 1, first, first.index("A1"), first.index("A1") + 2, False, False),
        (1, 2, second, second.index("A2"), second.index("A2") + 2, False, False),
    ]
    assert not re.search("Python|Pandas|Arrow", physical_plan(examples_df))


def test_keep_unanswered_retains_turns_with_empty_loss_mask(spark):
    rows = [(1, 0, "assistant", "A"), (1, 1, "user", "Q"), (2, 0, "assistant", "B")]
    examples_df = chat.build_training_examples(
        turns_frame(spark, rows), keep_unanswered=True
    )
    assert collect_examples(examples_df.where("is_whole")) == [
        ([("assistant", "A"), ("user", "Q")], ""),
        ([("assistant", "B")], "B"),
    ]


def test_escaping_round_trips_and_leaves_no_special_tokens(spark):
    rng = random.Random(11)
    parts = [
        *chat.SPECIAL_TOKENS,
        *(token[1:] for token in chat.SPECIAL_TOKENS),
        *"[[<<\\\\\\$\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(3000)]
    escaped_col = chat.escape(col("text"))
    rows = (
        make_texts_df(spark, texts)
        .select("text", escaped_col, chat.unescape(escaped_col))
        .collect()
    )
    for text, escaped, unescaped in rows:
        assert unescaped == text and not any(
            token in escaped for token in chat.SPECIAL_TOKENS
        )
    assert (
        make_texts_df(spark, [r"a[0] <b> \n"]).select(escaped_col).first()[0]
        == r"a[0] <b> \n"
    )


def test_adversarial_edge_case_and_long_turns_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "[REPLY",
        "<\\/s>",
        generate_prose(1, 300_000),
    ]
    roles = ["assistant", "user", "[TEXT]", None, "Assistant"]
    messages = [(role, text) for text in texts for role in roles[:2]] + [
        (role, "x") for role in roles
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(messages)]
    examples = collect_examples(
        chat.build_training_examples(turns_frame(spark, rows), keep_unanswered=True)
    )
    assert examples[-1][0] == [(role or "", text or "") for role, text in messages]
    assert [reply for _, reply in examples] == [
        *(text or "" for text in texts),
        "x",
        "",
    ]


def test_handles_ties_duplicates_nulls_and_column_name_collisions(spark):
    rows = [(None, None, "assistant", "last"), (None, 1, "user", "b")]
    rows += [(None, 1, "user", "a")] * 2
    turns_df = turns_frame(spark, rows).withColumns({"end": lit(0), "example": lit(0)})
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert collect_examples(chat.build_training_examples(turns_df)) == [
        (expected_turns, "last")
    ]
    assert chat.build_training_examples(turns_df.limit(0)).collect() == []


def test_long_conversation_is_expanded_across_partitions(spark):
    messages = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(202)]
    turns_df = turns_frame(spark, [(1, n, *turn) for n, turn in enumerate(messages)])
    examples_df = chat.build_training_examples(turns_df, examples_per_task=4)
    assert collect_examples(examples_df) == [
        (messages[: n + 1], f"turn {n}") for n in range(1, 202, 2)
    ]
    assert examples_df.select(spark_partition_id()).distinct().count() > 4
    assert examples_df.where("NOT is_shared").isEmpty()


def test_short_conversations_are_grouped_without_a_second_shuffle(spark):
    rows = [
        (num_turns, n, "assistant", f"turn {n}")
        for num_turns in (1, 4, 5)
        for n in range(num_turns)
    ]
    examples_df = chat.build_training_examples(
        turns_frame(spark, rows), examples_per_task=4
    )
    counts_df = examples_df.where("NOT is_shared").groupBy("conv_id").count()
    assert physical_plan(counts_df).count("Exchange") == 1
    assert sorted(counts_df.collect()) == [(1, 1), (4, 4)]
