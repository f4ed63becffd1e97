"""Group near-duplicate documents with b-bit MinHash, verifying every edge on the full shingle sets.

1. Documents with identical shingle sets collapse to one node, so exact duplicates add no further work.
2. Nodes with a matching band of min-hashes share an LSH bucket.
3. Within each bucket, similarity is estimated by popcounts on packed signatures. Pairs that may reach
   the threshold connect their nodes into candidate clusters.
4. Texts are fetched only for candidates, once per cluster rather than once per pair or band. Exact
   Jaccard similarity then splits each cluster into its true connected components.

Boilerplate shared by many pages creates oversized buckets of documents that are similar but below the
threshold. These skip pairwise comparison: each stays one cluster and is split by prefix filtering on
its members' rarest shingles, which introduces no false negatives.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.spanning import SimilarityPredicate, SpanningForestBuilder
from tallyhouse.llm.tasks import (
    settle,
    make_text_udf,
    mark_non_broadcast,
    restore_input_columns,
    nest_input_columns,
)
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.lookup import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)

_SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, signature binary"

# When sizing text blocks, every this many bytes of text count as one additional document.
_BYTES_PER_DOCUMENT = 2048


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), block_size: int = 2048
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that document
    is the one kept. Words are split on ASCII whitespace, and A to Z are lowercased. ``block_size``
    limits how many documents a task compares at once and does not affect the result.

    A text that is null or has no words has no shingles and matches nothing. Texts may have any
    length. Rows with a null id and any extra columns are ignored. Rows with the same id are treated
    as one document, with the edges of all their texts and the largest shingle count. Empty input
    produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(_compute_sketches, scheme), _SKETCH_SCHEMA
    )
    sketches_df = settle(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )

    non_empty_df = sketches_df.filter("n_shingles > 0")
    id_ranges_df = non_empty_df.groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("last")
    )
    same_digest_df = lookup_join(
        non_empty_df.select("digest", "doc_id"),
        id_ranges_df.filter("a < last"),
        ["digest"],
        how="inner",
    )
    exact_duplicates_df = settle(same_digest_df.filter("a <> doc_id"))
    deduplicated_df = null_safe_anti_join(
        non_empty_df, exact_duplicates_df, ["doc_id", "digest"]
    )

    weight = 1 + F.octet_length("value") / _BYTES_PER_DOCUMENT
    exact_builder = SpanningForestBuilder(
        partial(_compare_sets, scheme), weight, block_size
    )
    candidates_df = _clustered(
        texts.toDF("node", "value"),
        _find_candidate_edges(deduplicated_df, scheme, block_size),
    )
    verified_edges_df = exact_builder.links(
        candidates_df,
        scattered=lambda oversized_df: exact_builder.links(
            _clustered(oversized_df, _find_prefix_filter_edges(oversized_df, scheme))
        ),
    )

    components_df = _find_components(
        verified_edges_df.union(exact_duplicates_df.select("a", "doc_id"))
    )
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    shingle_counts_df = sketches_df.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    labelled_df = lookup_join(
        shingle_counts_df,
        lookup_join(components_df, min_ids_df, ["component"]),
        {"doc_id": "node"},
    )
    component_id = F.coalesce("smallest", "doc_id")
    is_kept = component_id == F.col("doc_id")
    return labelled_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return one unchanged row for each document that ``find_near_duplicate_groups`` marks as kept.

    Rows with the same id are deduplicated to one with the greatest text. All rows with a null id are kept.
    """
    nested_df = nest_input_columns(docs, doc_id=F.col("doc_id"))
    dropped_ids_df = settle(
        find_near_duplicate_groups(docs, scheme).filter("NOT kept").select("doc_id")
    )
    duplicate_ids_df = settle(
        nested_df.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .drop("count")
    )
    deduplicated_df = null_safe_anti_join(
        nested_df,
        mark_non_broadcast(dropped_ids_df.union(duplicate_ids_df)),
        ["doc_id"],
    ).select("row")
    if not duplicate_ids_df.isEmpty():
        duplicate_rows_df = null_safe_anti_join(
            null_safe_semi_join(nested_df, duplicate_ids_df, ["doc_id"]),
            dropped_ids_df,
            ["doc_id"],
        )
        max_text_row = F.max_by("row", F.struct("row.text")).alias("row")
        deduplicated_df = deduplicated_df.union(
            duplicate_rows_df.groupBy("doc_id").agg(max_text_row).select("row")
        )
    return restore_input_columns(deduplicated_df)


def _find_candidate_edges(
    sketches_df: DataFrame, scheme: MinHash, block_size: int
) -> DataFrame:
    bands_df = sketches_df.select(
        F.explode("bands").alias("group"), F.col("doc_id").alias("node")
    )
    shared_buckets_df = bands_df.groupBy("group").count().filter("count > 1")
    signatures = sketches_df.selectExpr(
        "doc_id AS node", "signature AS value"
    ).distinct()
    members_df = settle(
        lookup_join(
            null_safe_semi_join(bands_df, shared_buckets_df, ["group"]),
            signatures,
            ["node"],
            how="inner",
        )
    )
    approx_builder = SpanningForestBuilder(
        partial(_compare_signatures, scheme), F.lit(1), block_size
    )
    return approx_builder.links(
        members_df, scattered=lambda oversized_df: oversized_df.select("hub", "node")
    )


def _find_prefix_filter_edges(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Use prefix filtering to find edges that connect all near duplicates among ``(node, value)`` rows.

    Shingles are ordered rarest first. Starting at their first shared shingle, two near duplicates must
    each have enough shingles remaining to cover their intersection, which gives an even tighter bound
    for the smaller set.
    """
    shingles_udf = make_text_udf(
        texts.sparkSession,
        partial(_compute_shingle_lists, scheme),
        "shingles array<long>",
    )
    shingle_sets_df = texts.select(
        "node",
        F.xxhash64("value").alias("content"),
        shingles_udf("value").shingles.alias("all"),
    )
    shingles_df = settle(
        shingle_sets_df.selectExpr(
            "node", "content", "bigint(size(all)) AS size", "explode(all) AS shingle"
        )
    )
    shared_shingles_df = lookup_join(
        shingles_df,
        shingles_df.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        how="inner",
    )
    frequency_window = Window.partitionBy("node", "content").orderBy(
        F.desc("count"), "shingle"
    )
    n_remaining = F.col("left")
    min_percent = scheme.min_percent
    ranked_df = shared_shingles_df.withColumn(
        "left", F.dense_rank().over(frequency_window).cast("long")
    )
    prefix_df = settle(
        ranked_df.filter(100 * n_remaining >= min_percent * F.col("size"))
    )
    meets_smaller_set_bound = F.bool_or(
        (100 + min_percent) * n_remaining >= 2 * min_percent * F.col("size")
    ).alias("suits_smaller")
    hubs_df = (
        prefix_df.groupBy("shingle")
        .agg(F.min("node").alias("a"), meets_smaller_set_bound)
        .filter("suits_smaller")
    )
    return lookup_join(prefix_df, hubs_df, ["shingle"], how="inner").selectExpr(
        "a", "node AS b"
    )


def _clustered(texts: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the ``(node, value)`` rows that have an edge, with their connected component as ``group``."""
    connected_df = lookup_join(
        texts, mark_non_broadcast(_find_components(edges_df)), ["node"], how="inner"
    )
    return settle(connected_df.selectExpr("component AS group", "node", "value"))


def _find_components(edges_df: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge to another node."""
    edges_df = settle(edges_df.filter("a <> b").distinct())
    nodes_df = edges_df.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return settle(connected_components(nodes_df, edges_df))


def _compute_sketches(scheme: MinHash, texts: TextBatch) -> list[tuple]:
    def compute_sketch(shingles: np.ndarray) -> tuple:
        min_hashes = scheme.minima(shingles)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            scheme.band_keys(min_hashes),
            scheme.signature(min_hashes),
        )

    shingle_sets = scheme.shingle_sets(texts)
    return [
        compute_sketch(shingles) if len(shingles) else (0, None, None, None)
        for shingles in shingle_sets
    ]


def _compute_shingle_lists(scheme: MinHash, texts: TextBatch) -> list[tuple]:
    return [(shingles.view(np.int64),) for shingles in scheme.shingle_sets(texts)]


def _compare_signatures(
    scheme: MinHash, signatures: Sequence[bytes]
) -> SimilarityPredicate:
    planes = scheme.planes(signatures)
    return (
        lambda index, candidate_indices: scheme.estimate(
            planes[index], planes[candidate_indices]
        )
        >= scheme.min_estimate
    )


def _compare_sets(scheme: MinHash, texts: Sequence[str]) -> SimilarityPredicate:
    """Build an exact Jaccard predicate, storing each set as a bitmap of shingles found in two or more texts."""
    shingle_sets = list(scheme.shingle_sets(TextBatch.of(pa.array(texts, pa.string()))))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[shingle_ids] > 1
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    word_indices, bit_offsets = np.divmod(
        np.cumsum(doc_frequencies > 1)[shingle_ids[is_shared]], 64
    )
    bitmaps = np.zeros((len(shingle_sets), word_indices.max(initial=0) + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (doc_indices, word_indices), 1 << bit_offsets.astype(np.uint64)
    )

    def is_similar(index: int, candidate_indices: np.ndarray) -> np.ndarray:
        nonzero_words = np.flatnonzero(bitmaps[index])
        intersections = (
            bitmaps[np.ix_(candidate_indices, nonzero_words)]
            & bitmaps[index, nonzero_words]
        )
        n_shared = np.bitwise_count(intersections).sum(axis=1, dtype=int)
        return 100 * n_shared >= scheme.min_percent * (
            sizes[index] + sizes[candidate_indices] - n_shared
        )

    return is_similar
