"""Exact token counts for every prefix of a text, using dynamic programming over the BPE merges.

Truncating a text changes how its last word is tokenized, so a prefix's token count can't be derived
from the token offsets of the full text. The ``bpe`` module computes the count for every prefix of
every word, and cumulative sums over the words give one lookup table per text. Totals, truncation
and budget checks then use that table without re-encoding the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    make_text_udf,
    restore_input_columns,
    nest_input_columns,
)
from tallyhouse.llm.texts import TextBatch, sizes_to_offsets
from tallyhouse.llm.vocabulary import (
    CHUNKED_BYTES,
    PreTokenizedChunks,
    Vocabulary,
    map_chunks,
)

_TOKEN_COUNTS_SCHEMA = (
    "n_tokens long, fit_chars long, fit_tokens long, prefix_tokens array<int>"
)
_DELTA_DTYPE = np.int16


def count_tokens(
    docs: DataFrame,
    budget: int = 1024,
    tokenizer_path: str | None = None,
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` for each ``text`` and the size of its longest prefix within ``budget`` tokens.

    That prefix has ``fit_chars`` characters and encodes to ``fit_tokens`` tokens. ``keep_table``
    also adds ``prefix_tokens``, the token count for every prefix length from 0, which can be stored
    and queried with ``tokens_in_prefix`` and ``longest_prefix``. Existing columns with these names
    are replaced.

    No special tokens are added, but a special token string within a text counts as that token. Every
    row is returned and counted independently, regardless of length. Null text is treated as empty.
    """
    if budget < 0:
        raise ValueError("the budget can't be negative")
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(tokenizer_path))

    def count_batch(texts: TextBatch) -> Iterator[tuple]:
        for table in build_prefix_tables(vocabulary.value, texts):
            fit_chars = np.flatnonzero(table <= budget)[-1]
            yield table[-1], fit_chars, table[fit_chars], table if keep_table else None

    count_udf = make_text_udf(spark, count_batch, _TOKEN_COUNTS_SCHEMA, CHUNKED_BYTES)
    counts_df = nest_input_columns(docs, counts=count_udf(F.make_valid_utf8("text")))
    output_cols = [
        "n_tokens",
        "fit_chars",
        "fit_tokens",
        *["prefix_tokens"] * keep_table,
    ]
    return restore_input_columns(
        counts_df, **{name: F.col("counts")[name] for name in output_cols}
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Look up the token count of a text's first ``n_chars`` characters in ``prefix_tokens``."""
    return prefix_tokens[F.least(n_chars, F.size(prefix_tokens) - 1).cast("int")]


def longest_prefix(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens.

    Counts are not monotonic: a longer prefix can have fewer tokens than a shorter one.
    """
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, n_chars: F.when(count <= budget, n_chars)
        )
    )


def build_prefix_tables(
    vocabulary: Vocabulary, texts: TextBatch
) -> Iterator[np.ndarray]:
    """Yield token counts indexed by prefix length in characters for each valid UTF-8 text."""
    boundaries = [end for _, end, _ in vocabulary.find_specials(texts)]
    for deltas in map_chunks(
        texts, boundaries, partial(_compute_token_deltas, vocabulary)
    ):
        yield np.cumulative_sum(
            np.frombuffer(deltas, _DELTA_DTYPE), dtype=np.int32, include_initial=True
        )


def _compute_token_deltas(vocabulary: Vocabulary, chunks: TextBatch) -> TextBatch:
    """Compute the change in token count at each character of each chunk."""
    split = vocabulary.split(chunks)
    _, word_prefix_counts = vocabulary.merges.prefixes(split.words)
    offsets = split.words.offsets
    preceding_counts = np.repeat(
        sizes_to_offsets(word_prefix_counts[offsets[1:] - 1])[:-1], np.diff(offsets)
    )
    table = np.append(0, preceding_counts + word_prefix_counts)[split.starts]

    # Correct for prefixes that pre-tokenize differently from the full text: a partial contraction is two
    # words, trailing whitespace is one word, and a special token string is plain text until complete.
    table[split.long_contractions + 2] = table[split.long_contractions] + 2
    whitespace_starts, whitespace_ends, whitespace_counts = _find_whitespace_runs(
        vocabulary, split
    )
    table[whitespace_ends] = table[whitespace_starts] + whitespace_counts
    deltas = np.diff(table).astype(_DELTA_DTYPE)
    for start, end, _ in vocabulary.find_specials(chunks):
        start_char, end_char = np.searchsorted(split.starts, [start, end])
        deltas[end_char - 1] = table[start_char] + 1 - table[end_char - 1]
    return TextBatch(deltas.tobytes(), np.flatnonzero(split.is_first) * deltas.itemsize)


def _find_whitespace_runs(
    vocabulary: Vocabulary, split: PreTokenizedChunks
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and token count (as one word) of each run of 2+ whitespace characters."""
    continues_run = split.is_white[:-1] & split.is_white[1:] & ~split.is_first[1:]
    first_indices, last_indices = (
        np.flatnonzero(np.diff(continues_run, prepend=False)).reshape(-1, 2).T
    )
    spans = zip(
        split.starts[first_indices].tolist(), split.starts[last_indices + 1].tolist()
    )
    runs = [split.words.data[start:end] for start, end in spans]
    offsets = sizes_to_offsets([len(run) for run in runs])
    _, counts = vocabulary.merges.prefixes(TextBatch(b"".join(runs), offsets))
    return first_indices, last_indices + 1, counts[offsets[1:] - 1]
