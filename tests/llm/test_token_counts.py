"""Tests that prefix tables and chunked encoding match tokenizing each full text or prefix directly."""

import os
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.queries import read_table, token_counts
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.token_counts import (
    count_tokens,
    longest_prefix,
    build_prefix_tables,
    tokens_in_prefix,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\0\x85\xa0\u1680\u2003\u2028\u200b\u3000",
    *(
        "  ",
        "\n\n",
        "'",
        "'re",
        "'ll",
        "'s",
        "ve",
        "<|endoftext|>",
        "<|",
        "|>",
        "!",
        "....",
        "====",
        "2024",
    ),
    *(
        "a",
        "aaaa",
        "the",
        "ing",
        "international",
        "ization",
        "é",
        "e\u0301",
        "の",
        "語",
        "😀",
        "©",
        "—",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.mark.parametrize("fewest_together", [1, 4, 400])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_prefix_token_counts_match_tokenizer(
    vocabulary, encode, fewest_together, texts
):
    batch = TextBatch.of(pa.array(texts))
    with patch("tallyhouse.llm.bpe._FEWEST_TOGETHER", fewest_together):
        prefix_tables = list(build_prefix_tables(vocabulary, batch))
        encodings = vocabulary.encode(batch)
    for text, prefix_table, token_ids in zip(
        texts, prefix_tables, encodings, strict=True
    ):
        assert prefix_table.tolist() == [
            len(encode(text[:end])) for end in range(len(text) + 1)
        ]
        assert token_ids.tolist() == encode(text)


def test_shuffled_vocabulary_encoding_matches_tokenizer(vocabulary, encode):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    shuffled_ids = np.random.default_rng(0).permutation(50_257)
    texts = tokenizer.decode_batch(
        [chunk.tolist() for chunk in np.array_split(shuffled_ids, 2000)]
    )
    assert [
        token_ids.tolist()
        for token_ids in vocabulary.encode(TextBatch.of(pa.array(texts)))
    ] == list(map(encode, texts))


def test_edge_case_documents(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 50_001),
        (4, random_text(1, 30_000)),
        (5, " " * 3000),
        *[(None, "twice")] * 2,
    ]
    actual = collect_dicts(
        count_tokens(
            add_conflicting_columns(make_documents(spark, rows)).withColumn(
                "n_tokens", F.lit("old")
            )
        )
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert row["n_tokens"] == len(encode(row["text"]))
        truncated = (row["text"] or "")[: row["fit_chars"]]
        assert row["fit_tokens"] == len(encode(truncated)) == min(row["n_tokens"], 1024)


def test_stored_prefix_table_supports_other_token_budgets(spark, encode, tmp_path):
    text = "They're internationalizing  😀 everything"
    prefix_counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert prefix_counts != sorted(prefix_counts)
    count_tokens(make_documents(spark, [(1, text)]), keep_table=True).write.parquet(
        f"{tmp_path}/tables"
    )
    budgets_df = spark.read.parquet(f"{tmp_path}/tables").withColumn(
        "n", F.explode(F.lit(list(range(50))))
    )
    prefix_table = F.col("prefix_tokens")
    n = F.col("n")
    max_prefix_lengths = [
        max(end for end, n_tokens in enumerate(prefix_counts) if n_tokens <= budget)
        for budget in range(50)
    ]
    assert_rows_equal(
        budgets_df.select(
            n, tokens_in_prefix(prefix_table, n), longest_prefix(prefix_table, n)
        ),
        [(n, len(encode(text[:n])), max_prefix_lengths[n]) for n in range(50)],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_empty_table(spark):
    assert collect_dicts(count_tokens(make_documents(spark, []))) == []


def test_token_counts_query_matches_tokenizer(spark, small_dir, encode):
    docs = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in docs
    ]
    assert_rows_equal(
        token_counts(spark, small_dir).drop("fit_chars"),
        [(*row, row[-1] > 1024) for row in expected_counts],
    )
