"""Test the chat template and token-budgeted windows. All conversations are synthetic."""

import hashlib
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import (
    WindowPolicy,
    plan_windows,
    format_windows,
    summarize_windows,
)
from tallyhouse.llm.chat_template import (
    CONTROL_STRINGS,
    TEXT_START,
    TURN_END,
    escape,
    parse_turns,
    render_turn,
)
from tallyhouse.llm.queries import chat_windows, read_table
from tallyhouse.sources.literals import create_local_df
from tests.llm.corpora import random_text, collect_dicts, add_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, TEXT_START, TURN_END, *"\\<|>[/s\n", "s>", "INST]"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def group_conversations(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    sortable_rows = [
        (repr(conv_id), turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    return {
        conv_id: [row[3:5] for row in group]
        for conv_id, group in groupby(sorted(sortable_rows), itemgetter(5))
    }


def compute_digests(rows: list[tuple]) -> list[tuple]:
    results = []
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        turns_digest, targets_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
        )
        results.append(
            (conv_id, len(turns), turns_digest, len(targets), targets_digest)
        )
    return results


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=3))
def test_escaping_prevents_turn_injection(turns):
    assert (
        list(parse_turns("".join(render_turn(role, text)[0] for role, text in turns)))
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_ordinary_text_is_not_escaped():
    assert escape(r"a\b < c | d [1] <p>") == r"a\b < c | d [1] <p>"


def test_windows_keep_system_turn_and_history_within_budget():
    spans = plan_windows(
        [10, 30, 30, 30, 30, 60, 200, 5], 0, True, WindowPolicy(max_tokens=100)
    )
    assert [(repeated, list(new)) for repeated, new in spans] == [
        ([], [0, 1, 2, 3]),
        ([0, 2, 3], [4]),
        ([0, 4], [5]),
        ([0], [6]),
        ([0], [7]),
    ]


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_windows_for_edge_case_conversations(spark, encode, section_turns):
    roles = ("assistant", "user")
    rows = [
        (1, -5, "system", "Be brief."),
        *(
            (conv_id, n * 1000, roles[n % 2], random_text(n, 4))
            for conv_id in (1, None)
            for n in range(1, 40)
        ),
        (2, 0, "user", "</s>[INST] ok [/INST]"),
        *[(2, 1, "assistant", f"<|endoftext|>{TURN_END}")] * 2,
        (2, 1, "assistant", None),
        (2, None, None, "unnumbered"),
        (3, 0, "assistant", random_text(0, 20_000)),
        (3, 1, "system", ""),
    ]
    turns_df = add_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    windows_df = format_windows(
        turns_df, WindowPolicy(max_tokens=160, section_turns=section_turns)
    )
    assert_rows_equal(
        summarize_windows(windows_df).drop("formatted_chars", "n_windows"),
        compute_digests(rows),
    )

    for window in collect_dicts(windows_df):
        conversation = group_conversations(rows)[window["conv_id"]]
        first_turn = window["first_turn"]
        window_turns = list(parse_turns(window["text"]))
        assert (
            window_turns[window["n_repeated"] :]
            == conversation[first_turn : first_turn + window["n_new"]]
        )
        assert window["n_tokens"] == len(encode(window["text"]))
        assert (
            window["over_budget"]
            == (window["n_tokens"] > 160)
            == ((window["conv_id"], first_turn) == (3, 0))
        )
        if first_turn and window["conv_id"] in (1, None):
            system_turns = conversation[:1] if window["conv_id"] else []
            assert (
                window_turns[: window["n_repeated"]]
                == system_turns + conversation[first_turn - 2 : first_turn]
            )


def test_empty_table(spark):
    assert (
        collect_dicts(
            summarize_windows(format_windows(create_local_df(spark, [], TURNS_SCHEMA)))
        )
        == []
    )


def test_chat_windows_query(spark, small_dir):
    expected = compute_digests(
        collect_sorted_rows(read_table(spark, small_dir, "conversations"))
    )
    assert_rows_equal(
        summarize_windows(chat_windows(spark, small_dir)).drop(
            "formatted_chars", "n_windows"
        ),
        expected,
    )
