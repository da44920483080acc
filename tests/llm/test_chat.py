"""Tests for building chat training examples. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from lapledger.llm.chat import (
    audit_examples,
    expand_prefix_targets,
    masked_text,
    parse_turns,
)
from tests.builders import make_dataframe
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import with_clashes


def make_conversations(spark, rows):
    return with_clashes(
        make_dataframe(spark, "conv_id long, turn long, role string, text string", rows)
    )


def reference_digests(rows) -> dict:
    digests = {}
    for conv_id in {row[0] for row in rows}:
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        digests[conv_id] = (
            len(sorted_turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return digests


def test_creates_one_example_per_reply_with_loss_only_on_that_reply(spark):
    rows = [
        (1, 3, "assistant", "</turn>"),
        (1, 0, "user", "🙂"),
        (1, 1, "assistant", "A"),
        (1, 2, "user", "\\"),
        (1, 4, "user", "x"),
    ]
    first_text = "<turn>user<text>🙂</turn>\n<turn>assistant<text>A</turn>\n"
    second_text = (
        first_text
        + "<turn>user<text>\\\\</turn>\n<turn>assistant<text><\\/turn></turn>\n"
    )
    examples_df = expand_prefix_targets(
        make_conversations(spark, [*rows, (2, 0, "user", "never answered")])
    )
    assert collect_sorted_rows(examples_df.withColumn("reply", masked_text())) == [
        (1, 2, 0, first_text, first_text.index("A<"), 1, False, False, "A"),
        (1, 4, 0, second_text, second_text.index("<\\/"), 8, False, False, "</turn>"),
    ]


def test_long_conversation_parts_reassemble_into_full_examples(spark, like_a_cluster):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(41)
    ]
    examples_df = expand_prefix_targets(
        make_conversations(spark, rows), keep_unanswered=True, turns_per_part=4
    )
    texts = {}
    for n_turns, _, turns in collect_sorted_rows(
        examples_df.select("n_turns", "part", parse_turns("text")["text"])
    ):
        assert len(turns) <= 4
        texts.setdefault(n_turns, []).extend(turns)
    assert texts == {
        n_turns: [row[3] for row in rows[:n_turns]]
        for n_turns in [*range(2, 41, 2), 41]
    }


@pytest.mark.parametrize("turns_per_part", [3, 1_024])
def test_round_trip_preserves_random_turns(spark, turns_per_part):
    rng = Random(0)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "<",
        "/",
        "turn>",
        "text>",
        "\\",
        "\n",
        "\r",
        "\u2028",
        "$1",
        "é🙂",
        " ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "Assistant",
        "a<text>\\",
        "</turn>\n<",
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
            ),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:30],
        (77, 0, "user", "<turn>" * 200_000),
        (77, 1, "assistant", "\\" * 1_000_001),
    ]
    examples_df = expand_prefix_targets(
        make_conversations(spark, rows),
        keep_unanswered=True,
        turns_per_part=turns_per_part,
    )
    actual = collect_sorted_rows(audit_examples(examples_df))
    assert {row[0]: row[1:5] for row in actual} == reference_digests(rows)
    assert (
        sum(row[5] for row in actual)
        == examples_df.agg(F.sum(length("text"))).first()[0]
    )


def test_unsplit_conversations_expand_and_aggregate_in_one_shuffle(spark):
    examples_df = expand_prefix_targets(
        make_conversations(spark, [(1, 0, "user", "a"), (1, 1, "assistant", "b")])
    )
    counts_df = examples_df.where(~col("is_divided")).groupBy("conv_id").count()
    assert get_physical_plan(counts_df).count("hashpartitioning") == 1


def test_stored_example_digests_are_independent_of_row_order(spark, tmp_path):
    rows = [
        (size, turn, ("user", "assistant")[turn % 2], f"t{turn}")
        for size in (5, 6, 7)
        for turn in range(size)
    ]
    examples_df = expand_prefix_targets(
        make_conversations(spark, rows), keep_unanswered=True, turns_per_part=6
    )
    examples_df.repartition(4).write.parquet(str(tmp_path / "examples"))
    actual = collect_sorted_rows(
        audit_examples(spark.read.parquet(str(tmp_path / "examples")))
    )
    assert {row[0]: row[1:5] for row in actual} == reference_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            audit_examples(expand_prefix_targets(make_conversations(spark, [])))
        )
        == []
    )
