"""Formatting of conversations into training windows within a token budget.

Spans of whole turns are selected using prefix sums of their token counts. Every window starts with the
conversation's system turn and repeats a few earlier turns as context. Repeated turns are excluded from
the loss mask, so each assistant text is a training target exactly once.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.chat_template import parse_turns, render_turn, unescape
from tallyhouse.llm.tasks import map_groups, settle, make_text_udf
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.vocabulary import CHUNKED_BYTES, Vocabulary
from tallyhouse.operators.lookup import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tallyhouse.operators.numbering import add_row_numbers

SYSTEM_ROLE = "system"
TARGET_ROLE = "assistant"

_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated int, n_new int, n_tokens long, over_budget boolean, "
    "text string, loss_spans array<struct<start int, end int>>"
)
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


@dataclass(frozen=True)
class WindowPolicy:
    """A window holds at most ``max_tokens`` and repeats at most ``history_turns`` earlier turns.

    Conversations are split into sections of ``section_turns`` turns, and a window's new turns never
    cross a section boundary. This lets multiple tasks format a very long conversation in parallel.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    section_turns: int = 1024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must lie from 0 to below section_turns")


def format_windows(
    turns_df: DataFrame,
    policy: WindowPolicy = WindowPolicy(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into one row per training window.

    Each window's ``text`` is ``n_tokens`` long and holds ``n_repeated`` context turns, then ``n_new``
    turns starting at position ``first_turn`` of the conversation. ``loss_spans`` are the character
    ranges of the new assistant texts. A conversation's first turn is its system turn if it has the
    system role. History is dropped to fit the budget, but turns are never truncated: a turn that doesn't
    fit alongside the system turn gets its own window, flagged ``over_budget``.

    Turns are ordered by number, nulls last, then by role and text. A null role or text is treated as
    empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    filled_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    sections_df = _assign_sections(
        turns_df.select(F.col("conv_id").cast("long"), "turn", *filled_columns), policy
    )
    vocabulary = turns_df.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_path)
    )
    count_tokens = make_text_udf(
        turns_df.sparkSession,
        partial(_count_turn_tokens, vocabulary),
        "tokens long",
        CHUNKED_BYTES,
    )
    token_counts_df = sections_df.withColumn(
        "tokens", count_tokens("text", "role").tokens
    )
    group_keys = ["conv_id", "section"]
    return map_groups(
        token_counts_df,
        group_keys,
        _turn_order(),
        partial(_format_section, policy),
        _WINDOW_SCHEMA,
    )


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and summarize the training data for each conversation.

    ``n_turns`` and ``turns_sha256`` cover the role and text of each new turn, each followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Both can be
    reconciled with the source. Windows are hashed incrementally and never all held in memory.
    """
    projected_df = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    return map_groups(
        projected_df,
        ["conv_id"],
        ["first_turn"],
        _summarize_conversation,
        _SUMMARY_SCHEMA,
    )


def plan_windows(
    token_counts: Sequence[int],
    first_new_turn: int,
    has_system: bool,
    policy: WindowPolicy,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns."""
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new_turn
    while start < len(token_counts):
        system_turns = [0] if has_system and start else []
        token_budget = policy.max_tokens - prefix_sums[len(system_turns)]
        min_history_start = max(start - policy.history_turns, len(system_turns))
        history_start = bisect_left(
            prefix_sums, prefix_sums[start + 1] - token_budget, min_history_start, start
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + token_budget) - 1,
            start + 1,
        )
        yield [*system_turns, *range(history_start, start)], range(start, end)
        start = end


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]


def _assign_sections(turns_df: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Assign each turn a ``section`` and replicate the turns that later sections need as context."""
    size = policy.section_turns
    columns = turns_df.columns
    long_convs_df = settle(
        turns_df.groupBy("conv_id").count().filter(F.col("count") > size)
    )
    single_section_df = null_safe_anti_join(
        turns_df, long_convs_df, ["conv_id"]
    ).selectExpr("*", "0L AS section", "false AS is_context")
    if long_convs_df.isEmpty():
        return single_section_df

    numbered_df = add_row_numbers(
        null_safe_semi_join(turns_df, long_convs_df, ["conv_id"]),
        ["conv_id", *_turn_order()],
        "number",
    )
    bounds_df = settle(
        numbered_df.groupBy("conv_id").agg(
            F.min("number").alias("first"),
            F.expr(f"(count(*) - 1) div {size}").alias("last_section"),
        )
    )
    joined_df = lookup_join(
        numbered_df, bounds_df, ["conv_id"], null_matches=["conv_id"]
    )
    turn_section = F.expr(f"(number - first) div {size}")
    history_section = F.least(
        F.expr(f"(number - first + {policy.history_turns}) div {size}"), "last_section"
    )
    is_system = (F.col("number") == F.col("first")) & (F.col("role") == SYSTEM_ROLE)
    sections = F.sequence(
        turn_section,
        F.when(is_system, F.col("last_section")).otherwise(history_section),
    )
    exploded_df = joined_df.select(
        *columns, F.posexplode(sections).alias("copy", "section")
    )
    return single_section_df.union(
        exploded_df.select(*columns, "section", F.col("copy") > 0)
    )


def _count_turn_tokens(
    vocabulary: Broadcast, texts: TextBatch, roles: Iterable[str]
) -> list[tuple]:
    """Count the tokens in each rendered turn.

    A turn starts with a marker and ends with a newline, so per-turn counts add up exactly.
    """
    formatted = [
        render_turn(role, text.decode())[0] for role, text in zip(roles, texts)
    ]
    return [
        (len(ids),)
        for ids in vocabulary.value.encode(
            TextBatch.of(pa.array(formatted, pa.string()))
        )
    ]


def _format_section(
    policy: WindowPolicy, key: tuple, rows: Iterable[tuple]
) -> Iterator[tuple]:
    conv_id, section = key
    _, roles, texts, is_context, token_counts = zip(*rows)
    formatted, text_starts, text_ends = zip(*map(render_turn, roles, texts))
    n_context = sum(is_context)
    has_system = (
        n_context > policy.history_turns if section else roles[0] == SYSTEM_ROLE
    )
    for context_turns, new_turns in plan_windows(
        token_counts, n_context, has_system, policy
    ):
        context = "".join(formatted[turn] for turn in context_turns)
        offsets = accumulate(
            (len(formatted[turn]) for turn in new_turns), initial=len(context)
        )
        loss_spans = [
            (offset + text_starts[turn], offset + text_ends[turn])
            for turn, offset in zip(new_turns, offsets)
            if roles[turn] == TARGET_ROLE
        ]
        text = context + "".join(formatted[new_turns.start : new_turns.stop])
        n_tokens = sum(token_counts[turn] for turn in (*context_turns, *new_turns))
        first_turn = section * policy.section_turns + new_turns.start - n_context
        yield conv_id, first_turn, len(context_turns), len(
            new_turns
        ), n_tokens, n_tokens > policy.max_tokens, text, loss_spans


def _summarize_conversation(key: tuple, windows: Iterable[tuple]) -> Iterator[tuple]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for _, n_repeated, formatted, loss_spans in windows:
        new_turns = list(parse_turns(formatted))[n_repeated:]
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(new_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_windows += 1
    yield *key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows
