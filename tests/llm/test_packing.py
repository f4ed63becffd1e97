"""Test deficit round-robin scheduling and sequence packing round trips."""

import zlib
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import TOKEN_ID_DTYPE, PackingConfig, pack_sequences
from tallyhouse.llm.queries import packed_pieces, read_table
from tallyhouse.llm.round_robin import DeficitRoundRobin
from tests.llm.corpora import (
    make_documents,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUEUES = st.tuples(st.integers(0, 200), st.sampled_from([0, 0.1, 1, 7]))


def collect_sorted_sequences(sequences_df) -> list[dict]:
    return sorted(collect_dicts(sequences_df), key=itemgetter("sequence_id"))


def count_tokens_by_source(sequence: dict) -> Counter:
    return Counter(
        piece["source"] for piece in sequence["pieces"] for _ in range(piece["length"])
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(QUEUES, min_size=1, max_size=5), st.integers(1, 30))
def test_schedule_can_start_at_any_window(queues, window_size):
    totals, weights = zip(*queues)
    schedule = DeficitRoundRobin(totals, weights)
    all_rounds = list(schedule.rounds(0, schedule.size, window_size))
    served = np.zeros(len(totals), int)
    for window_index, start in enumerate(range(0, schedule.size, window_size)):
        window_rounds = list(schedule.rounds(start, start + window_size, window_size))
        assert window_rounds == [
            entry for entry in all_rounds if entry[0] == window_index
        ]
        assert schedule.served(start) == served.tolist() and served.sum() == start
        served += np.sum([allocations for _, allocations in window_rounds], axis=0)
    assert tuple(served) == totals


def test_sequences_match_target_mixture_until_a_source_is_exhausted(spark):
    rows = [
        (n, random_text(n, 60), None, ("web", "code", "books", "spam")[n % 4])
        for n in range(40)
    ]
    weights = {"web": 0.7, "code": 0.29, "books": 0.01}
    sequences = collect_sorted_sequences(
        pack_sequences(
            make_documents(spark, rows),
            PackingConfig(length=50, weights=weights, stretch=3),
        )
    )
    assert sequences == collect_sorted_sequences(
        pack_sequences(
            make_documents(spark, rows), PackingConfig(length=50, weights=weights)
        )
    )

    mixtures, cumulative_counts = [
        count_tokens_by_source(sequence) for sequence in sequences
    ], Counter()
    steady_state = [mixture for mixture in mixtures if mixture["web"]][:-1]
    assert len(steady_state) > 50 and mixtures[-1].keys() == {"spam"}
    for count, mixture in enumerate(steady_state, start=1):
        cumulative_counts += mixture
        assert all(
            abs(mixture[source] - 50 * weight) < 2 for source, weight in weights.items()
        )
        assert all(
            abs(cumulative_counts[source] - 50 * weight * count) < 2
            for source, weight in weights.items()
        )


def test_edge_case_documents(spark, encode):
    rows = [
        (1, None, None, "a"),
        (2, "", None, None),
        (3, random_text(1, 20_000), None, "b"),
        *[(4, "twice <|endoftext|> over", None, "a")] * 2,
        (None, "no id", None, "c"),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    sequences = collect_sorted_sequences(
        pack_sequences(docs_df, PackingConfig(max_sources=1, stretch=4))
    )
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(sequence["n_tokens"] == 1024 for sequence in sequences[:-1])
    packed_tokens = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        for piece in sequence["pieces"]:
            piece_tokens = token_ids[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
            packed_tokens.update(
                (piece["doc_id"], *token)
                for token in enumerate(piece_tokens, piece["start"])
            )
    assert packed_tokens == Counter(
        (row[0], *token) for row in rows for token in enumerate([*encode(row[1]), 0])
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(4, [0] * 4), (5, [0] * 5 + [9] * 11), (0, None)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, count, expected):
    docs_df = make_documents(spark, [(doc_id, "") for doc_id in range(count)])
    sequences = collect_dicts(
        pack_sequences(docs_df, PackingConfig(length=16, pad_id=9))
    )
    padded = [
        np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        for sequence in sequences
    ]
    assert padded == ([expected] if count else [])


def test_packed_pieces_query(spark, small_dir, encode):
    docs = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array([*encode(text), 0], TOKEN_ID_DTYPE) for doc_id, text in docs
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(
        collect_dicts(packed_pieces(spark, small_dir)),
        key=itemgetter("sequence_id", "offset"),
    ):
        doc_id, start, length, sequence_id = itemgetter(
            "doc_id", "start", "length", "sequence_id"
        )(piece)
        assert (start, piece["offset"]) == (
            doc_offsets[doc_id],
            sequence_offsets[sequence_id],
        )
        assert piece["doc_tokens"] == len(token_ids[doc_id])
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[doc_id][start : start + length]
        )
        doc_offsets[doc_id] += length
        sequence_offsets[sequence_id] += length
    assert doc_offsets == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in token_ids.items()
    }
    assert set(list(sequence_offsets.values())[:-1]) == {1024}
