"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Documents and benchmark items are tokenised into words: runs of digits, lowercased ASCII letters and
non-ASCII characters. The automaton consumes one symbol per word, and its patterns are all sliding
windows of words in each item. A single scan of a document finds every match, and word offsets map
each match back to character offsets in the original text. The scan requires no shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    settle,
    make_text_udf,
    restore_input_columns,
    nest_input_columns,
)
from tallyhouse.llm.texts import CONTINUATION_BYTES, TextBatch, WordBatch, split_words
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.stacking import union_all

SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())

# State transitions are searched linearly, so words map to a small alphabet and matches are then verified.
_ALPHABET_SIZE = 64

_SPAN_TYPE = "struct<first_word int, end_word int, start int, end int>"
_MATCHES_SCHEMA = f"n_words bigint, spans array<{_SPAN_TYPE}>, items array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A window is ``window_words`` consecutive words from one of an item's ``item_columns``, or all of
    its words if there are fewer. A document is contaminated if it has at least one matching window
    and the matches cover at least ``min_percent`` of its words.

    ``automaton_bytes`` limits the benchmark text that is broadcast and compiled into one automaton,
    which uses about 100 times as much memory. A larger benchmark is split into shards, with one scan
    per shard. Sharding does not affect the result.
    """

    window_words: int = 13
    min_percent: int = 5
    item_columns: Sequence[str] = ("text",)
    automaton_bytes: int = 2 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the ``benchmark`` items.

    Adds or replaces the columns ``n_words``, ``n_hit`` (words covered by matching windows), ``spans``
    (maximal runs of those words, as word indices and as character offsets ``[start, end)`` in the
    original text), ``items`` (matched ``item_id`` values, as sorted strings) and ``contaminated``.

    Every row is returned and evaluated independently, regardless of length. A null text has no words,
    and an item without words has no window. Duplicate items count once. Items with a null id are
    matched but not listed. An empty benchmark produces no matches.
    """
    scanned_df = _scan_documents(docs, benchmark, rule)
    output_columns = ("n_words", "n_hit", "spans", "items", "contaminated")
    return restore_input_columns(
        scanned_df, **{name: F.col(name) for name in output_columns}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    return restore_input_columns(
        _scan_documents(docs, benchmark, rule).filter("NOT contaminated")
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    *prior_shards, last_shard = _shard_benchmark(benchmark, rule)
    nested_df = nest_input_columns(
        docs,
        digest=F.sha2("text", 256),
        earlier=F.lit(None).cast(f"array<struct<{_MATCHES_SCHEMA}>>"),
    )

    def match_shard(shard: DataFrame) -> Column:
        return _build_scan_udf(shard, rule)("row.text", "earlier").alias("hits")

    if prior_shards:
        match_dfs = (
            nested_df.select("digest", match_shard(shard)).filter(
                "size(hits.spans) > 0"
            )
            for shard in prior_shards
        )
        prior_matches_df = (
            union_all(map(settle, match_dfs))
            .groupBy("digest")
            .agg(F.collect_set("hits").alias("earlier"))
        )
        nested_df = lookup_join(nested_df.drop("earlier"), prior_matches_df, ["digest"])
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    matches_df = (
        nested_df.select("row", match_shard(last_shard))
        .select("row", "hits.*")
        .withColumn("n_hit", n_hit)
    )
    meets_threshold = 100 * F.col("n_hit") >= rule.min_percent * F.col("n_words")
    return matches_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _shard_benchmark(benchmark: DataFrame, rule: ContaminationRule) -> list[DataFrame]:
    text = F.explode(F.array(*rule.item_columns)).alias("text")
    items_df = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / rule.automaton_bytes)
    return [
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    ]


def _build_scan_udf(
    items_df: DataFrame, rule: ContaminationRule
) -> Callable[..., Column]:
    spark = items_df.sparkSession
    index = spark.sparkContext.broadcast(
        _BenchmarkIndex(items_df.toArrow(), rule.window_words)
    )
    return make_text_udf(
        spark,
        lambda texts, prior_matches: index.value.scan(texts, prior_matches),
        _MATCHES_SCHEMA,
    )


class _Matcher:
    """Aho-Corasick matcher for the word windows of a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(TextBatch.of(items["text"].combine_chunks()), SEPARATORS)
        self._vocabulary = words.values.unique()
        word_ids, symbols = self.spell(words)
        self._owners: dict[tuple, list] = {}
        self._automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        for item_id, (begin, end) in zip(
            items["item_id"].to_pylist(), pairwise(words.offsets.tolist())
        ):
            if width := min(window_words, end - begin):
                for start in range(begin, end - width + 1):
                    self._owners.setdefault(word_ids[start : start + width], []).append(
                        item_id
                    )
                    self._automaton.add_word(symbols[start : start + width], width)
        self._automaton.make_automaton()

    def spell(self, words: WordBatch) -> tuple[tuple, tuple]:
        """Encode words as benchmark vocabulary ids (-1 if out of vocabulary) and automaton symbols."""
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        symbols = np.where(word_ids < 0, _ALPHABET_SIZE, word_ids % _ALPHABET_SIZE)
        return tuple(word_ids.tolist()), tuple(symbols.tolist())

    def find(self, word_ids: tuple, symbols: tuple) -> Iterator[tuple[int, int, list]]:
        """Yield ``(first_word, end_word, item_ids)`` for every matching window in an encoded text."""
        for last, width in self._automaton.iter(symbols) if self._owners else ():
            if item_ids := self._owners.get(word_ids[last + 1 - width : last + 1]):
                yield last + 1 - width, last + 1, item_ids


@dataclass
class _BenchmarkIndex:
    """Benchmark index that is broadcast as raw items. Each worker lazily builds the automaton once."""

    items: pa.Table
    window: int

    @cached_property
    def _matcher(self) -> _Matcher:
        return _Matcher(self.items, self.window)

    def scan(
        self, texts: TextBatch, prior_matches: Iterable[list[dict] | None]
    ) -> Iterator[tuple]:
        """Yield the matches in each text, merged with its ``prior_matches`` from other shards."""
        words = split_words(texts, SEPARATORS)
        word_ids, symbols = self._matcher.spell(words)
        continuation_bytes = np.flatnonzero(texts.is_one_of(CONTINUATION_BYTES))

        def to_char_offset(byte_offset: int) -> int:
            return int(byte_offset - np.searchsorted(continuation_bytes, byte_offset))

        for text_start, (begin, end), prior in zip(
            texts.offsets, pairwise(words.offsets.tolist()), prior_matches
        ):
            spans = [
                tuple(span.values())
                for matches in prior or ()
                for span in matches["spans"]
            ]
            item_ids = {
                item_id for matches in prior or () for item_id in matches["items"]
            }
            for first_word, end_word, matched_ids in self._matcher.find(
                word_ids[begin:end], symbols[begin:end]
            ):
                byte_offsets = (
                    words.starts[begin + first_word],
                    words.ends[begin + end_word - 1],
                )
                spans.append(
                    (
                        first_word,
                        end_word,
                        *(
                            to_char_offset(offset) - to_char_offset(text_start)
                            for offset in byte_offsets
                        ),
                    )
                )
                item_ids.update(matched_ids)
            yield end - begin, _merge_spans(spans), sorted(item_ids - {None})


def _merge_spans(spans: Iterable[tuple]) -> list[tuple]:
    merged: list[tuple] = []
    for first_word, end_word, start, end in sorted(spans):
        if merged and first_word <= merged[-1][1]:
            first_word, last_end_word, start, last_end = merged.pop()
            end_word = max(end_word, last_end_word)
            end = max(end, last_end)
        merged.append((first_word, end_word, start, end))
    return merged
