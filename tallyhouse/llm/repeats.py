"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

Equal substrings are adjacent in a suffix array. A corpus-wide suffix array would be many times the
size of the corpus, so it is built in shards, partitioned so that equal substrings stay together:

1. Each substring of the target length is keyed by its *minimizer* (the ``anchor`` column), the lowest
   rolling hash within it. Consecutive substrings with the same minimizer form a *segment* of their text.
2. Segments with a unique minimizer cannot contain duplicates and are dropped. The remaining data is
   highly repetitive.
3. Segments are deduplicated, counted and shuffled by minimizer. Each shard is suffix-sorted using
   prefix-free parsing, and adjacent suffixes are compared byte by byte.
4. A skewed minimizer with more text than fits in a shard, such as one at the edge of a very common
   passage, is split by re-keying its segments with hashes of longer substrings.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.suffix_order import rolling_hashes, build_suffix_array
from tallyhouse.llm.tasks import (
    iter_slices,
    map_batches,
    map_rows,
    settle,
    make_text_udf,
    iter_text_slices,
    mark_non_broadcast,
    restore_input_columns,
    nest_input_columns,
)
from tallyhouse.llm.texts import sizes_to_offsets, run_starts
from tallyhouse.operators.lookup import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)

_SEGMENT_SCHEMA = "start int, size int, anchor bigint, segment binary, copies bigint, periodic boolean"
_REMOVAL_SCHEMA = "removed array<struct<start int, end int>>, kept binary"

# Batch sizes within a task, chosen so that the working arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 16
_COMPARE_BATCH_SIZE = 1 << 12

# Approximate number of parts per segment when splitting a skewed minimizer.
_SPLIT_FACTOR = 8


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Adds
    ``removed``, the maximal removed byte ranges ``[start, end)``, and ``kept``, the remaining UTF-8
    bytes, which may contain partial characters. Existing columns with those names are replaced.
    ``shard_bytes`` limits how much a task sorts at once and does not affect the result.

    Every row is returned. A null text is treated as empty, ``doc_id`` may be null or non-unique, and
    duplicate rows count as duplicate text. Texts may have any length. Empty input returns an empty
    DataFrame.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("content")
    )
    keyed_df = nest_input_columns(docs, key=join_key)
    texts = keyed_df.select(
        F.col("row.text").cast("binary").alias("data"), "key", F.lit(1).alias("copies")
    )
    ranges_df = _find_duplicate_ranges(
        texts, min_bytes, min_bytes * 5 // 6, shard_bytes
    )
    doc_ranges_df = settle(
        ranges_df.groupBy("key").agg(
            F.collect_set(F.array("start", "end")).alias("ranges")
        )
    )
    removal_udf = make_text_udf(docs.sparkSession, _cut_out, _REMOVAL_SCHEMA)
    # Only send texts with duplicates to the UDF, as each is held in Python and in off-heap Arrow buffers.
    data = F.col("row.text").cast("binary")
    has_duplicates = F.isnotnull("ranges")
    joined_df = lookup_join(keyed_df, mark_non_broadcast(doc_ranges_df), ["key"])
    result_df = joined_df.withColumn(
        "cut", removal_udf(F.when(has_duplicates, data), "ranges")
    )
    remaining_bytes = F.when(has_duplicates, F.col("cut.kept")).otherwise(
        F.coalesce(data, F.lit(b""))
    )
    return restore_input_columns(
        result_df, removed=F.col("cut.removed"), kept=remaining_bytes
    )


def _find_duplicate_ranges(
    texts: DataFrame, length: int, reach: int, shard_bytes: int
) -> DataFrame:
    """Return ``(key, start, end)`` ranges covering the duplicate substrings in ``(data, key, copies)`` rows.

    A minimizer is the lowest of ``reach`` hashes. When ``reach`` is 1, it represents a single substring
    whose occurrences are already counted, so the recursion stops there at the latest.
    """
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_SEGMENT_SCHEMA}"
    segments = settle(
        map_batches(texts, partial(_split_into_segments, length, reach), schema)
    )
    occurrences = F.sum(F.col("copies") + F.col("periodic").cast("int")).alias(
        "occurrences"
    )
    duplicate_keys_df = (
        segments.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
    )
    segments = settle(null_safe_semi_join(segments, duplicate_keys_df, ["anchor"]))

    distinct_df = settle(_deduplicate_segments(segments, texts))
    key_sizes_df = distinct_df.groupBy("anchor").agg(F.sum("size").alias("load"))
    hot_keys_df = settle(
        key_sizes_df.filter((F.col("load") > shard_bytes) & F.lit(reach > 1))
    )
    shards_df = (
        null_safe_anti_join(distinct_df, hot_keys_df, ["anchor"])
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    ranges_df = map_rows(
        shards_df.select("anchor", "key", "copies", "data"),
        partial(_search_shards, length),
        "key binary, start int, end int",
    )
    if not hot_keys_df.isEmpty():
        skewed_df = null_safe_semi_join(distinct_df, hot_keys_df, ["anchor"]).select(
            "data", "key", "copies"
        )
        ranges_df = ranges_df.union(
            _find_duplicate_ranges(
                skewed_df, length, max(reach // _SPLIT_FACTOR, 1), shard_bytes
            )
        )

    joined_df = lookup_join(
        segments, ranges_df.toDF("segment", "low", "high"), ["segment"], how="inner"
    )
    return joined_df.selectExpr("key", "start + low AS start", "start + high AS end")


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its digest as ``key`` and its bytes read from one occurrence."""
    location = F.min(F.struct("key", "start", "size")).alias("place")
    counts_df = segments.groupBy("segment", "anchor").agg(
        F.sum("copies").alias("copies"), location
    )
    request = F.struct("segment", "anchor", "copies", "place.size", "place.start")
    requests_df = counts_df.groupBy("place.key").agg(
        F.collect_list(request).alias("wanted")
    )
    sources_df = lookup_join(
        texts, mark_non_broadcast(requests_df), ["key"], how="inner"
    ).select("data", "wanted")
    schema = "key binary, anchor bigint, copies bigint, size int, data binary"
    return map_rows(sources_df, _read_segments, schema).distinct()


def _read_segments(sources: Iterable[tuple]) -> Iterator[tuple]:
    for data, requests in sources:
        for digest, minimizer, copies, size, start in map(dict.values, requests):
            yield digest, minimizer, copies, size, data[start : start + size]


def _find_minimizer_runs(
    data: bytes, length: int, reach: int
) -> tuple[list[int], list[int]]:
    """Return the boundaries of runs of substrings that share a minimizer, and each run's minimizer."""
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    for offset in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        chunk = data[offset : offset + _HASH_BATCH_SIZE + length - 1]
        min_hashes = rolling_hashes(chunk, length - reach + 1).view(np.int64)
        window_size = 1
        while step := min(window_size, reach - window_size):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        boundaries = run_starts(min_hashes)
        starts.append(offset + boundaries)
        minimizers.append(min_hashes[boundaries])
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)
    boundaries = run_starts(minimizers)
    return [*starts[boundaries].tolist(), len(data)], minimizers[boundaries].tolist()


def _split_into_segments(
    length: int, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for texts, keys, counts in chain.from_iterable(
        iter_text_slices(batch.columns) for batch in batches
    ):
        boundaries, minimizers = _find_minimizer_runs(texts.data, length, reach)
        for key, copies, (start, end) in zip(
            keys, counts, pairwise(texts.offsets.tolist())
        ):
            position = start
            while position + length <= end:
                next_run = bisect_right(boundaries, position)
                n_substrings = (
                    min(boundaries[next_run], end - length + 1, position + reach)
                    - position
                )
                data = texts.data[position : position + n_substrings + length - 1]
                # Two substrings of a segment can only be equal if the overlap shared by all occurs twice.
                is_periodic = (
                    data.find(data[n_substrings - 1 : length]) < n_substrings - 1
                )
                digest = xxh3_128_digest(data)
                yield key, position - start, len(data), minimizers[
                    next_run - 1
                ], digest, copies, is_periodic
                position += n_substrings


def _search_shards(length: int, segments: Iterable[tuple]) -> Iterator[tuple]:
    minimizer_groups = (list(group) for _, group in groupby(segments, itemgetter(0)))
    for shard in iter_slices(
        minimizer_groups,
        lambda rows: sum(len(row[-1]) for row in rows),
        _SORT_BATCH_SIZE,
    ):
        _, keys, copies, chunks = zip(*chain.from_iterable(shard))
        text = b"".join(chunks)
        offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        segment_ids = np.repeat(np.arange(len(chunks)), np.diff(offsets))
        in_bounds = np.arange(len(text)) + length <= offsets[segment_ids + 1]
        is_duplicate = in_bounds & (np.array(copies) > 1)[segment_ids]
        _mark_equal_neighbours(
            text,
            build_suffix_array(text, np.flatnonzero(in_bounds)),
            length,
            is_duplicate,
        )
        for start, stop in (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).tolist()
        ):
            segment_start = int(offsets[segment_ids[start]])
            yield keys[
                segment_ids[start]
            ], start - segment_start, stop - 1 + length - segment_start


def _mark_equal_neighbours(
    text: bytes, suffix_array: np.ndarray, length: int, is_duplicate: np.ndarray
) -> None:
    """Set ``is_duplicate`` in place for adjacent suffixes that share their first ``length`` bytes."""
    hashes = rolling_hashes(text, length)[suffix_array]
    is_marked = is_duplicate[suffix_array]
    candidates = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & ~(is_marked[1:] & is_marked[:-1])
    )
    substrings = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))
    for start in range(0, len(candidates), _COMPARE_BATCH_SIZE):
        batch = candidates[start : start + _COMPARE_BATCH_SIZE]
        matches = batch[
            substrings[suffix_array[batch]] == substrings[suffix_array[batch + 1]]
        ]
        is_duplicate[suffix_array[matches]] = is_duplicate[
            suffix_array[matches + 1]
        ] = True


def _cut_out(texts: Iterable[bytes], ranges: Iterable[list | None]) -> Iterator[tuple]:
    for data, text_ranges in zip(texts, ranges):
        merged_bounds: list[int] = []
        for start, end in sorted(text_ranges or ()):
            if merged_bounds and start <= merged_bounds[-1]:
                merged_bounds[-1] = max(merged_bounds[-1], end)
            else:
                merged_bounds += start, end
        starts, ends = merged_bounds[::2], merged_bounds[1::2]
        remaining_bytes = b"".join(
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        )
        yield list(zip(starts, ends)), remaining_bytes
