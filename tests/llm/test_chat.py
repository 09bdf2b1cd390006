"""Tests for chat templating and conversation expansion. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from landfall.llm.chat import ChatTemplate, expand_conversations, read_back
from landfall.sources.tables import local_table, read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

TEMPLATE = ChatTemplate()


def conversations(spark, rows):
    return with_conflicting_columns(
        local_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def generate_adversarial_text(rng: random.Random) -> str:
    fragments = [
        *TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "<\\/s>",
        "[\\\\END]",
        "$1",
        "\n",
        " ",
        "é",
        "😀",
    ]
    return "".join(rng.choices(fragments, k=rng.randint(0, 6)))


def expected_digests(rows: list[tuple]) -> list[tuple]:
    turns_by_conv, results = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        results.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return results


def test_creates_one_example_per_reply_with_prior_turns_as_context(spark):
    roles = ["system", "user", "assistant", "tool", "assistant", "user"]
    texts = ["s", "u", "😀1", "t", "a2", "bye"]
    turns = conversations(
        spark,
        [
            (1, turn, *message)
            for turn, message in enumerate(zip(roles, texts, strict=True))
        ],
    )
    first, second = expand_conversations(turns).orderBy("n_turns").collect()
    assert first.text == "<s>[SYS]s[/SYS][INST]u[/INST][REPLY]😀1</s>"
    assert second.text == first.text + "[ROLE]tool[/ROLE]t[END][REPLY]a2</s>"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "😀1",
        "a2",
    ]
    last = (
        expand_conversations(turns, keep_unanswered=True)
        .orderBy("n_turns")
        .collect()[-1]
    )
    assert last == (1, 6, True, 0, second.text + "[INST]bye[/INST]", None, None)


def test_escaping_covers_all_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    texts = local_table(
        spark,
        [(generate_adversarial_text(rng),) for _ in range(3000)] + [("a[0] < b \\n",)],
        "text string",
    )
    escaped_col = TEMPLATE.escape(col("text"))
    rows = texts.select("text", escaped_col, TEMPLATE.unescape(escaped_col)).collect()
    assert all(
        text == unescaped
        and not any(control in escaped for control in TEMPLATE.controls)
        for text, escaped, unescaped in rows
    )
    assert rows[-1][1] == rows[-1][0]


@pytest.mark.parametrize("part_turns", [256, 3])
def test_edge_case_conversations_round_trip(spark, both_plans, part_turns):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "", "[END]", "Assistant"]
    turns = [None, *range(-2, 25)]
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2, rng.randint(3, 20)]),
            rng.choice(turns),
            rng.choice(roles),
            text,
        )
        for text in (None, None, *(generate_adversarial_text(rng) for _ in range(90)))
    ]
    rows += [
        *rows[:9],
        (30, 0, "user", "x" * 2_000_000),
        (30, 1, "assistant", "y</s>" * 100_000),
    ]
    rows += [(31, turn, "user", "unanswered") for turn in range(6)]
    examples = expand_conversations(
        conversations(spark, rows), keep_unanswered=True, part_turns=part_turns
    )
    assert_same_rows(
        [row[:5] for row in read_back(examples).collect()], expected_digests(rows)
    )


def test_concatenated_parts_equal_unsplit_example(spark):
    turns = conversations(
        spark,
        [(1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(12)],
    )
    concatenated = defaultdict(str)
    for row in expand_conversations(turns, part_turns=5).orderBy("part").collect():
        concatenated[row.n_turns] += row.text
    assert concatenated == {
        row.n_turns: row.text for row in expand_conversations(turns).collect()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        read_back(
            expand_conversations(conversations(spark, []), keep_unanswered=True)
        ).collect()
        == []
    )


@pytest.mark.parametrize("start", ["<<s>>", "[INST]", "[IN", "x"])
def test_rejects_ambiguous_template(start):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(start=start)


def test_sample_conversations_round_trip(spark, data_root):
    turns = read_table(spark, str(data_root / "sf0.01"), "conversations")
    actual = read_back(expand_conversations(turns, keep_unanswered=True)).collect()
    assert_same_rows([row[:5] for row in actual], expected_digests(turns.collect()))
