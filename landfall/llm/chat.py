"""Convert conversations into training examples using prefix-target expansion.

Each assistant turn produces one example: the preceding turns are the context, and the loss mask covers only that
turn's text. Output size is quadratic in conversation length. Examples are split into parts with a bounded number of
turns, so that no row or task has to hold an arbitrarily long conversation. Nearly all examples fit in one part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, groupby
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.documents import stage, text_or_empty
from landfall.operators.ordering import Ordering, numbered
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ASSISTANT = "assistant"

_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_examples", pa.int64()),
    ]
)
_CUT_CHARS = 24


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close a turn of each role. Any other role is named between ``named``.

    Inside a text, a control string gets a backslash after its first character, and one more if it has some there
    already. So no text can forge a turn, escaping can be undone, and texts without control strings stay as they are.
    """

    start: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        (ASSISTANT, "[REPLY]", "</s>"),
    )
    named: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")

    def __post_init__(self) -> None:
        tokens = self.controls
        reserved = {token[:1] for token in tokens} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and first characters of their own"
            )
        if any(
            sum(other.startswith(token) for other in tokens) > 1 for token in tokens
        ):
            raise ValueError("No control string may equal or begin another")

    @property
    def controls(self) -> list[str]:
        return [
            self.start,
            *(token for _, *pair in self.roles for token in pair),
            *self.named,
        ]

    def escape(self, text: Column) -> Column:
        may_contain_token = reduce(
            or_, map(text.contains, sorted({token[0] for token in self.controls}))
        )
        return when(
            may_contain_token,
            regexp_replace(text, f"({self._first_characters()})", r"$1\\"),
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = regexp_replace(text, rf"({self._first_characters()})\\", "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def render(self, role: Column, text: Column) -> tuple[Column, Column, Column]:
        """Return a turn's prefix, escaped text and suffix."""
        prefix = concat(lit(self.named[0]), self.escape(role), lit(self.named[1]))
        suffix = lit(self.named[2])
        for name, open_token, close_token in self.roles:
            prefix = when(role == name, open_token).otherwise(prefix)
            suffix = when(role == name, close_token).otherwise(suffix)
        return prefix, self.escape(text), suffix

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""
        body = F.replace(formatted, lit(self.start))
        end_token = lit(self.named[2])
        for *_, close_token in self.roles:
            body = F.replace(body, lit(close_token), end_token)

        def split_turn(raw_turn: Column) -> Column:
            role_and_text = substr(raw_turn, lit(len(self.named[0]) + 1))
            separator = lit(self.named[1])
            turn = array(
                *(split_part(role_and_text, separator, lit(part)) for part in (1, 2))
            )
            for name, open_token, _ in self.roles:
                known_role_turn = array(
                    self.escape(lit(name)), substr(raw_turn, lit(len(open_token) + 1))
                )
                turn = when(raw_turn.startswith(open_token), known_role_turn).otherwise(
                    turn
                )
            return turn

        def unescape_turn(turn: Column) -> Column:
            return struct(
                self.unescape(turn[0]).alias("role"),
                self.unescape(turn[1]).alias("text"),
            )

        raw_turns = array_remove(split(body, re.escape(self.named[2])), "")
        return transform(transform(raw_turns, split_turn), unescape_turn)

    def _first_characters(self) -> str:
        """A pattern for the first character of a control string, however often it has been escaped."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    part_turns: int = 256,
) -> DataFrame:
    """Build one example per assistant turn from the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the example's ``n_turns``, ``is_whole`` (whether it contains all turns), the zero-based ``part``
    and its ``text``. In the last part, the loss mask covers code points ``loss_start`` to ``loss_end`` (exclusive).
    Turns after the last reply are dropped unless ``keep_unanswered`` is set, which adds an example with no loss mask.

    A null text or role is treated as empty. Null turns sort last, with ties broken by role and then text. Duplicate rows
    are separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    parts = stage(
        _format_conversation_parts(_with_turn_positions(turns), template, part_turns),
        "parts",
    )
    # Only a full part can be followed by another.
    is_full = size("marks") == part_turns
    non_final_parts = parts.where("part > 0").selectExpr(
        "conversation", "part - 1 AS part", "true AS is_followed"
    )
    full_parts = parts.where(is_full).join(
        non_final_parts, ["conversation", "part"], "left"
    )
    last_turn = when(isnull("is_followed"), element_at("marks", -1)["n_turns"])
    example_ends = full_parts.unionByName(
        parts.where(~is_full), allowMissingColumns=True
    )
    example_ends = example_ends.select(
        "conversation", "part", "text", last_turn.alias("last_turn"), inline("marks")
    )
    example_ends = example_ends.withColumn(
        "is_whole", col("n_turns").eqNullSafe(col("last_turn"))
    )
    example_ends = example_ends.where(
        isnotnull("loss_start") | (col("is_whole") & lit(keep_unanswered))
    )

    preceding_part = explode(sequence(lit(0), col("part") - 1)).alias("part")
    context_keys = example_ends.where("part > 0").select(
        "conversation", "n_turns", "is_whole", preceding_part
    )
    contexts = context_keys.join(
        parts.where(is_full).drop("marks"), ["conversation", "part"]
    )
    examples = example_ends.withColumn("text", left("text", "end")).unionByName(
        contexts, allowMissingColumns=True
    )
    return examples.select(
        "conversation.conv_id",
        "n_turns",
        "is_whole",
        "part",
        "text",
        "loss_start",
        "loss_end",
    )


def read_back(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit examples by computing per-conversation counts and digests from their text and loss masks alone.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline per turn) describe the ``is_whole`` example.
    ``loss_chars`` and ``loss_sha256`` describe all unescaped target text, in order. ``formatted_chars`` is the total
    length of all ``n_examples`` examples. Digests are order-sensitive, so they are computed over a sorted stream of parts.
    """
    target_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parts = examples.withColumn("masked", target_text).select(
        "conv_id",
        "n_turns",
        "part",
        template.unescape(col("masked")).alias("loss"),
        length("text").alias("chars"),
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "part"
    )
    return sorted_parts.mapInArrow(
        _compute_digest_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's one-based position as ``place``. Long conversations are numbered in blocks across tasks."""
    df = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        col("turn").isNull().alias("is_unplaced"),
        col("turn").cast("long"),
        make_valid_utf8(text_or_empty("role")).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    df = df.withColumn("text_start", left("text", lit(_CUT_CHARS)))
    ordering = Ordering.of(
        df, "conversation", "is_unplaced", "turn", "role", "text_start", row_weight=10
    )
    return numbered(
        df,
        ["conversation"],
        replace(ordering, columns=("is_unplaced", "turn", "role", "text")),
        "place",
    )


def _format_conversation_parts(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Render each part's ``text``, with ``marks`` holding each turn's end offset and each reply's loss span."""
    prefix, body, suffix = template.render(col("role"), col("text"))
    prefix = concat(when(col("place") == 1, template.start).otherwise(""), prefix)
    is_reply = (col("role") == ASSISTANT).alias("is_reply")
    turn = struct(
        "place",
        is_reply,
        prefix.alias("opening"),
        body.alias("body"),
        suffix.alias("closing"),
    )
    part = floor((col("place") - 1) / part_turns).alias("part")
    parts = turns.groupBy("conversation", part).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def append_turn_offsets(acc: Column, turn: Column) -> Column:
        start = zeroifnull(try_element_at(acc, lit(-1))["end"]) + length(
            turn["opening"]
        )
        end = start + length(turn["body"])
        turn_offsets = struct(
            turn["place"].alias("n_turns"),
            when(turn["is_reply"], start).alias("loss_start"),
            when(turn["is_reply"], end).alias("loss_end"),
            (end + length(turn["closing"])).alias("end"),
        )
        return concat(acc, array(turn_offsets))

    empty_offsets = array().cast(
        "array<struct<n_turns: long, loss_start: long, loss_end: long, end: long>>"
    )
    text = array_join(
        transform(
            "turns", lambda turn: concat(turn["opening"], turn["body"], turn["closing"])
        ),
        "",
    )
    offsets = aggregate("turns", empty_offsets, append_turn_offsets)
    return parts.select(
        "conversation", "part", text.alias("text"), offsets.alias("marks")
    )


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _compute_conversation_digest(*conversation)
        for conversation in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(digests, 4096):
        yield pa.record_batch(list(zip(*rows, strict=True)), _DIGEST_SCHEMA)


def _compute_conversation_digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_examples = 0
    for part in parts:
        target_text, parsed_turns = part["loss"] or "", part["turns"] or []
        loss_hash.update(target_text.encode())
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in parsed_turns
            ).encode()
        )
        n_turns += len(parsed_turns)
        loss_chars += len(target_text)
        formatted_chars += part["chars"]
        n_examples += part["part"] == 0
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_examples,
    )
