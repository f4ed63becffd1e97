"""Exact nearest-neighbour search by cosine similarity, using a block matrix join over int8 vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
processed in one task. The task quantises unit vectors to int8 and multiplies them tile by tile. Each
vector's quantisation error is known, so every product gives bounds on the true cosine. A pair is pruned
if its upper bound is below the query's k-th best lower bound. The remaining pairs are rescored from
the original vectors and merged in a top-k heap per query. Pruning never drops a true neighbour.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import settle
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.shipping import ship_package

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_RESCORE_BATCH_VALUES = 1 << 20
_MAX_QUANTISED_VALUE = 127

# Widens every bound to allow for floating-point error in computing the bounds themselves.
_BOUND_TOLERANCE = 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine similarity as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``. Ranks start at 1, ties go to the smaller id, and the
    score is computed in double precision from the original vectors. If there are fewer than ``k``
    candidates, all are returned. ``block_values`` limits the number of vector components per block and
    does not affect the result.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
    non-finite component. Only vectors of the same dimension are compared. Rows with the same id are
    deduplicated, keeping the best score. Other columns are ignored. If either input is empty, so is
    the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(queries.sparkSession)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("dimensions").agg(
            F.ceil(F.sum("dimensions") / block_values).alias(output_col)
        )

    grid_df = settle(
        count_blocks(queries, "row").join(
            count_blocks(candidates, "column"), "dimensions"
        )
    )

    def assign_blocks(
        df: DataFrame, partition_col: str, replication_col: str
    ) -> DataFrame:
        block_id = F.pmod(F.xxhash64("vec_id"), F.col(partition_col))
        replica_ids = F.sequence(F.lit(0), F.col(replication_col) - 1)
        assigned_df = lookup_join(df, grid_df, ["dimensions"], how="inner").withColumn(
            partition_col, block_id
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return assigned_df.withColumn(replication_col, F.explode(replica_ids)).toDF(
            *assigned_df.columns
        )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        neighbours = _search_block(
            _QuantisedVectors.of(query_block),
            _QuantisedVectors.of(candidate_block),
            k,
            skip_own_id,
        )
        result_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(list(neighbours), result_type))

    group_keys = ["dimensions", "row", "column"]
    grouped = assign_blocks(queries, "row", "column").groupBy(*group_keys)
    grouped = grouped.cogroup(
        assign_blocks(candidates, "column", "row").groupBy(*group_keys)
    )
    neighbours_df = grouped.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return neighbours_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    columns = (
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )
    return rows.filter(is_valid).select(*columns)


@dataclass(frozen=True)
class _QuantisedVectors:
    """Vectors and their quantised form: ``scale * codes`` approximates each unit vector within ``error``."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        values = (
            pc.list_flatten(table["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosines exactly and avoids overflow or underflow when squaring.
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        norms = np.sqrt((values * values).sum(axis=1))
        unit_vectors = values / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(table["vec_id"].to_numpy(), values, norms, codes, scales, errors)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> Self:
        return _QuantisedVectors(*(column[rows] for column in vars(self).values()))

    def without_surplus_copies(self, limit: int) -> Self:
        """Keep only the ``limit`` smallest ids among duplicate vectors, since ties go to the smaller id."""
        as_bytes = self.values.view(f"V{self.values[0].nbytes}").ravel()
        group_ids = np.unique(as_bytes, return_inverse=True)[1]
        distinct_pairs, rows = np.unique(
            np.stack([group_ids, self.ids], axis=1), axis=0, return_index=True
        )
        rank_in_group = np.arange(len(rows)) - np.searchsorted(
            distinct_pairs[:, 0], distinct_pairs[:, 0]
        )
        return self[rows[rank_in_group < limit]]


def _cosine_bounds(
    queries: _QuantisedVectors, candidates: _QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a tile's lower and upper cosine bounds from integer products and the Cauchy-Schwarz inequality."""
    # BLAS supports only floats, so use a float type that represents these integer sums exactly.
    fits_float32 = queries.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
    dtype = np.float32 if fits_float32 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    margins = np.outer(1 + queries.errors, 1 + candidates.errors) - (
        1 - _BOUND_TOLERANCE
    )
    return estimates - margins, estimates + margins


def _compute_exact_cosines(
    queries: _QuantisedVectors,
    candidates: _QuantisedVectors,
    rows: np.ndarray,
    columns: np.ndarray,
) -> Iterator[tuple]:
    """Yield the query id, candidate id and exact cosine for each pair indexed by ``rows`` and ``columns``."""
    batch_size = max(_RESCORE_BATCH_VALUES // queries.values.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        left = queries[rows[start : start + batch_size]]
        right = candidates[columns[start : start + batch_size]]
        scores = (left.values * right.values).sum(axis=1) / (left.norms * right.norms)
        yield from zip(left.ids.tolist(), right.ids.tolist(), scores.tolist())


def _push_top_k(
    heap: list[tuple[float, int]], k: int, score: float, vec_id: int
) -> None:
    """Update a min-heap of the top ``k`` distinct ids, keeping the best score for each id."""
    entry = (score, -vec_id)
    if len(heap) == k and entry <= heap[0]:
        return
    if existing_indices := [
        index for index, (_, negated_id) in enumerate(heap) if negated_id == -vec_id
    ]:
        heap[existing_indices[0]] = max(heap[existing_indices[0]], entry)
        heapq.heapify(heap)
    elif len(heap) < k:
        heapq.heappush(heap, entry)
    else:
        heapq.heapreplace(heap, entry)


def _search_block(
    queries: _QuantisedVectors, candidates: _QuantisedVectors, k: int, skip_own_id: bool
) -> Iterator[tuple]:
    candidates = candidates.without_surplus_copies(k + 1)
    heaps: dict[int, list] = {query_id: [] for query_id in queries.ids.tolist()}
    for candidate_start in range(0, len(candidates), _TILE_CANDIDATES):
        candidate_tile = candidates[
            candidate_start : candidate_start + _TILE_CANDIDATES
        ]
        distinct_id_indices = np.unique(candidate_tile.ids, return_index=True)[1]
        for query_start in range(0, len(queries), _TILE_QUERIES):
            query_tile = queries[query_start : query_start + _TILE_QUERIES]
            lower, upper = _cosine_bounds(query_tile, candidate_tile)
            is_eligible = (query_tile.ids[:, None] != candidate_tile.ids) | (
                not skip_own_id
            )
            tile_heaps = map(heaps.get, query_tile.ids.tolist())
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in tile_heaps]
            )
            if len(distinct_id_indices) >= k:
                eligible_lower_bounds = np.where(is_eligible, lower, -np.inf)[
                    :, distinct_id_indices
                ]
                thresholds = np.maximum(
                    thresholds, np.partition(eligible_lower_bounds, -k, axis=1)[:, -k]
                )
            rescore_indices = np.nonzero(is_eligible & (upper >= thresholds[:, None]))
            for query_id, vec_id, score in _compute_exact_cosines(
                query_tile, candidate_tile, *rescore_indices
            ):
                _push_top_k(heaps[query_id], k, score, vec_id)
    return (
        (query_id, -negated_id, score)
        for query_id, heap in heaps.items()
        for score, negated_id in heap
    )
