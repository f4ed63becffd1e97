"""Test b-bit MinHash estimates and compare near-duplicate groups with a brute-force reference."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.spanning import SpanningForestBuilder
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = {component[a], component[b]}
            component = {
                doc_id: min(merged) if label in merged else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in shingles
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("common", [0, 100, 150, 200])
def test_estimates_are_unbiased(bits, common):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(bits)
    estimates = []
    for _ in range(100):
        union, num_exclusive = (
            rng.integers(0, 1 << 64, 200, np.uint64),
            (200 - common) // 2,
        )
        bit_planes = minhash.planes(
            [
                minhash.signature(minhash.minima(hashes))
                for hashes in (union[num_exclusive:], union[: 200 - num_exclusive])
            ]
        )
        estimates.append(minhash.estimate(bit_planes[0], bit_planes[1:])[0])
    assert bit_planes[0].nbytes == 32 * bits
    assert np.mean(estimates) == pytest.approx(common / 200, abs=0.02)


def test_edge_case_documents(spark):
    words = random_text(1, 60).split()
    long_text = random_text(2, 100_000)
    texts = [
        None,
        None,
        "",
        " \n\t",
        "Few words",
        "few\tWORDS ",
        "few words more",
        "É É",
        "é é",
        "é\xa0é",
        " ".join(words[:44]),
        " ".join(words[:34]),
        " ".join(words[:26]),
        " ".join(words[:57]),
        "la " * 9,
        "la " * 500,
        long_text,
        apply_random_edits(long_text, 1, 500),
    ]
    rows = [(100 - 7 * index, text) for index, text in enumerate(texts)]
    docs_df = add_conflicting_columns(
        make_documents(spark, [*rows, rows[4], (None, "few words")])
    )
    assert_rows_equal(find_near_duplicate_groups(docs_df), brute_force_clusters(rows))


def test_groups_stay_connected_across_blocks(spark):
    original = random_text(3, 100)
    chain_words = random_text(4, 500).split()
    variants = [apply_random_edits(original, seed, 1 + seed % 4) for seed in range(60)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    texts = [*variants, *chain, *[original] * 5]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert 2 < sum(is_representative for *_, is_representative in expected) < 40
    assert_rows_equal(
        find_near_duplicate_groups(make_documents(spark, rows), block_size=8), expected
    )


def test_documents_sharing_only_a_template_skip_tiled_comparison(spark):
    pages = [
        f"{random_text(6, 160)} {random_text(100 + seed, 40)}" for seed in range(150)
    ]
    rows = list(
        enumerate([*pages, *(apply_random_edits(page, 1, 3) for page in pages[:20])])
    )
    with patch.object(
        SpanningForestBuilder,
        "_across_blocks",
        autospec=True,
        side_effect=SpanningForestBuilder._across_blocks,
    ) as across_blocks_spy:
        assert_rows_equal(
            find_near_duplicate_groups(make_documents(spark, rows), block_size=16),
            brute_force_clusters(rows),
        )
    assert all(
        call.args[-1].filter("shares > 1").isEmpty()
        for call in across_blocks_spy.call_args_list
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(5, 200)
    rows = [
        *[(4, text), (2, apply_random_edits(text, 1, 2))] * 2,
        (7, None),
        (None, text),
        (8, "x"),
    ]
    deduplicated = collect_dicts(
        drop_near_duplicates(add_conflicting_columns(make_documents(spark, rows)))
    )
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == [2, 7, 8, None]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_table(spark):
    assert collect_dicts(find_near_duplicate_groups(make_documents(spark, []))) == []
