"""Tests for suffix array construction and substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import read_table, repeated_passages
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.suffix_order import prefix_free_parse, build_suffix_array
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

FRAGMENTS = st.sampled_from([b"a", b"b", b"ab" * 9, b"\0", b"\xff"])


def brute_force_remove_repeats(
    texts: list[str | None], min_length: int
) -> dict[str | None, tuple[int, bytes]]:
    """Map each text to its number of removed spans and the bytes left after deduplication."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = [True] * min_length
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[text] = (
            sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
            remaining,
        )
    return results


def assert_matches_brute_force(
    actual: list[dict], texts: list[str | None], min_length: int
) -> None:
    expected = brute_force_remove_repeats(texts, min_length)
    assert Counter(row["text"] for row in actual) == Counter(texts)
    for row in actual:
        assert (len(row["removed"]), row["kept"]) == expected[row["text"]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(FRAGMENTS, min_size=1), st.integers(1, 4), st.integers(2, 6))
def test_suffix_array_matches_naive_sort(fragments, width, spacing):
    text = b"".join(fragments) * 2
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert (
        build_suffix_array(text, np.arange(len(text)), width, spacing).tolist()
        == expected
    )


def test_repetitive_text_has_a_small_dictionary():
    passage = random_text(1, 400).encode()
    dictionary, parse, _ = prefix_free_parse(passage * 50, 6, 48)
    assert sum(map(len, dictionary)) < 1.5 * len(passage) and len(parse) > 40 * len(
        dictionary
    )


def test_edge_case_documents(spark):
    passage = random_text(1, 120)
    at_threshold = random_text(2, 200, "abcdefgh")[:400]
    below_threshold = random_text(3, 200, "abcdefgh")[:399]
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(4, 80) + passage + random_text(5, 80)),
        (4, random_text(6, 30_000) + passage + random_text(7, 30_000)),
        (5, f"1{at_threshold}2{below_threshold}3"),
        (6, f"4{below_threshold}5{at_threshold}6"),
        (7, "x" * 400),
        (8, "y" * 401),
        (9, "é" + "period " * 300 + "è"),
        (10, "ê" + "period " * 57 + "p"),
        (11, random_text(8, 100)),
        (11, random_text(8, 100)),
        (11, random_text(9, 100)),
        (None, random_text(10, 100)),
        (None, passage),
        (12, random_text(11, 100)[:250]),
        (13, random_text(11, 100)[250:]),
        (14, random_text(11, 100)),
    ]
    actual = collect_dicts(
        remove_duplicate_substrings(
            add_conflicting_columns(make_documents(spark, rows))
        )
    )
    assert_matches_brute_force(actual, [text for _, text in rows], 400)
    assert preserves_conflicting_columns(actual)


@pytest.mark.parametrize(("length", "shard_bytes"), [(12, 1 << 20), (30, 150)])
def test_random_texts_with_and_without_skewed_anchors(spark, length, shard_bytes):
    rng = random.Random(length)

    def random_string(size: int) -> str:
        return "".join(rng.choices("ab", k=size))

    shared_text = random_string(70)
    texts = [
        random_string(rng.randint(0, 40))
        + shared_text[rng.randint(0, 45) :]
        + random_string(30)
        for _ in range(60)
    ]
    actual = collect_dicts(
        remove_duplicate_substrings(
            make_documents(spark, enumerate(texts)), length, shard_bytes
        )
    )
    assert_matches_brute_force(actual, texts, length)


def test_empty_table(spark):
    assert collect_dicts(remove_duplicate_substrings(make_documents(spark, []))) == []


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    docs = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    results = brute_force_remove_repeats([text for _, text in docs], 400)
    expected = []
    for doc_id, text in docs:
        (n_spans, remaining), n_bytes = results[text], len((text or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                n_spans,
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passages(spark, small_dir), expected)


def test_texts_without_duplicates_skip_span_removal(spark, monkeypatch):
    def fake_remove_spans(texts, ranges):
        for data, spans in zip(texts, ranges):
            assert spans or not data
            yield [(0, len(data))] if spans else [], b""

    monkeypatch.setattr("tallyhouse.llm.repeats._cut_out", fake_remove_spans)
    texts = ["said twice over", "said twice over", "nothing like it", None]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    assert_matches_brute_force(
        remove_duplicate_substrings(docs_df, 8).toArrow().to_pylist(), texts, 8
    )
