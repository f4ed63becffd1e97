"""Connect similar members within groups of any size, without materializing all pairs.

Only connectivity matters, so a task drops a member from the candidates once it is connected and emits
at most one edge per member. A group too large for one task is hash-partitioned into blocks, with its
lowest node id, the *hub*, replicated to each. Members connected to the hub within their block are
connected to each other and need no cross-block comparison, so a large group of near duplicates takes
linear work. Only the *unmatched* members, those not connected to the hub, are compared with the other
blocks, so no connection is lost. This runs in *tiles*, each pairing a bucket of them with one block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_groups, settle
from tallyhouse.operators.lookup import lookup_join, null_safe_semi_join

# A factory takes member values and builds a predicate: (member index, candidate indices) -> similarity mask.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
PredicateFactory = Callable[[Sequence], SimilarityPredicate]


@dataclass(frozen=True)
class SpanningForestBuilder:
    """Connects members using ``compare``, in blocks with a total ``weight`` of about ``block_weight``."""

    compare: PredicateFactory
    weight: Column
    block_weight: int

    def links(
        self,
        members: DataFrame,
        scattered: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return edges ``(a, b)`` with the same connected components as all similar pairs within groups.

        ``members`` has the columns ``group``, ``node`` and ``value``. Once a group's unmatched members
        exceed one block, the tile count grows quadratically with group size. The optional ``scattered``
        fallback handles such groups instead: it takes their members, with ``hub``, and returns their edges.
        """
        groups_df = members.groupBy("group").agg(
            F.min("node").alias("hub"), self._block_count().alias("blocks")
        )
        joined_df = lookup_join(
            members, settle(groups_df.filter("blocks > 1")), ["group"]
        ).fillna({"blocks": 1})
        block_ids = F.when(
            F.col("node") == F.col("hub"), _all_block_ids("blocks")
        ).otherwise(F.array(_assign_block("blocks")))
        blocks_df = joined_df.select(
            "group", F.explode(block_ids).alias("block"), "node", "hub", "value"
        )
        link_block = partial(_link_block, self.compare)
        block_edges_df = settle(
            map_groups(
                blocks_df,
                ["group", "block"],
                ["node"],
                link_block,
                "a long, b long, loose_in long",
            )
        )
        edges_df = block_edges_df.filter("a <> b").select("a", "b")

        unmatched_nodes_df = block_edges_df.selectExpr(
            "loose_in AS group", "b AS node"
        ).dropna()
        if unmatched_nodes_df.isEmpty():
            return edges_df
        oversized_df = settle(joined_df.filter("blocks > 1"))
        unmatched_df = null_safe_semi_join(
            oversized_df, unmatched_nodes_df, ["group", "node"]
        )
        bucket_counts_df = settle(
            unmatched_df.groupBy("group").agg(self._block_count().alias("shares"))
        )
        overflow_df = bucket_counts_df.filter("shares > 1")
        if scattered and not overflow_df.isEmpty():
            edges_df = edges_df.union(
                scattered(null_safe_semi_join(oversized_df, overflow_df, ["group"]))
            )
            bucket_counts_df = bucket_counts_df.filter("shares = 1")
        return edges_df.union(
            self._across_blocks(unmatched_df, oversized_df, bucket_counts_df)
        )

    def _block_count(self) -> Column:
        return F.least(F.ceil(F.sum(self.weight) / self.block_weight), F.count("*"))

    def _across_blocks(
        self, unmatched_df: DataFrame, members: DataFrame, bucket_counts_df: DataFrame
    ) -> DataFrame:
        """Compare each bucket of a group's unmatched members with every block of that group."""

        def assign_tiles(
            df: DataFrame, bucket: Column, block: Column, is_unmatched: bool
        ) -> DataFrame:
            tiled_df = lookup_join(
                df, bucket_counts_df, ["group"], how="inner"
            ).withColumns({"share": bucket, "block": block})
            return tiled_df.select(
                "group",
                "share",
                "block",
                "node",
                F.lit(is_unmatched).alias("is_loose"),
                "value",
            )

        tiles_df = assign_tiles(
            unmatched_df,
            _assign_block("shares"),
            F.explode(_all_block_ids("blocks")),
            True,
        ).union(
            assign_tiles(
                members,
                F.explode(_all_block_ids("shares")),
                _assign_block("blocks"),
                False,
            )
        )
        link_tile = partial(_link_tile, self.compare)
        return map_groups(
            tiles_df, ["group", "share", "block"], ["node"], link_tile, "a long, b long"
        )


def _assign_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _find_component_roots(
    is_similar: SimilarityPredicate, sides: list[np.ndarray]
) -> np.ndarray:
    """Return each member's component root, comparing pairs within one side or across two (bipartite)."""
    roots = np.arange(sum(map(len, sides)))
    while len(sides[0]):
        root, sides[0] = sides[0][0], sides[0][1:]
        stack = [(root, 0)]
        while stack:
            member, side = stack.pop()
            opposite_side = len(sides) - 1 - side
            if len(unvisited := sides[opposite_side]):
                is_match = is_similar(member, unvisited)
                neighbours, sides[opposite_side] = (
                    unvisited[is_match],
                    unvisited[~is_match],
                )
                roots[neighbours] = root
                stack += [
                    (neighbour, opposite_side) for neighbour in neighbours.tolist()
                ]
    return roots


def _link_block(
    compare: PredicateFactory, key: tuple, members: Iterable[tuple]
) -> Iterator[tuple]:
    nodes, (hub, *_), values = zip(*members)
    for node, root in zip(
        nodes, _find_component_roots(compare(values), [np.arange(len(nodes))]).tolist()
    ):
        is_unmatched = hub not in (None, nodes[root])
        if is_unmatched or nodes[root] != node:
            yield nodes[root], node, key[0] if is_unmatched else None


def _link_tile(
    compare: PredicateFactory, _: tuple, members: Iterable[tuple]
) -> Iterator[tuple]:
    nodes, is_unmatched, values = zip(*members)
    sides = [np.flatnonzero(is_unmatched), np.flatnonzero(np.logical_not(is_unmatched))]
    for node, root in zip(
        nodes, _find_component_roots(compare(values), sides).tolist()
    ):
        if nodes[root] != node:
            yield nodes[root], node
