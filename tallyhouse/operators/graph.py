"""Iterative graph algorithms implemented with joins and aggregations.

Nodes are linked through shared tokens, given as a bipartite graph of distinct, non-null
``(node, token)`` rows. Node pairs are never enumerated, so a token shared by a million nodes takes
only a million rows. Each iteration is checkpointed to shared storage, which bounds the query plan
and limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tallyhouse.operators.stacking import union_all
from tallyhouse.sources.scratch import new_scratch_path, checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table

_CHECKPOINT_INTERVAL = 5
_HOPS_PER_PASS = 8


def build_star_edges(links: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each token's smallest node to the nodes that share the token."""
    node_bounds = links.groupBy("token").agg(
        F.min("node").alias("a"), F.max("node").alias("_last")
    )
    hubs = node_bounds.filter("a < _last").drop("_last")
    return lookup_join(links, hubs, ["token"], how="inner").select(
        "a", F.col("node").alias("b")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with a ``component``: a representative reachable via ``(a, b)`` edges.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each pass merges nodes into nearby
    leaders and keeps only the edges between different leaders. The graph shrinks geometrically, so
    the number of passes is logarithmic regardless of its diameter.
    """
    levels = [nodes.select("node", F.col("node").alias("leader"))]
    edges = checkpoint_df(_canonicalize_edges(edges))
    while not edges.isEmpty():
        leaders = checkpoint_df(_select_leaders(edges, seed=len(levels)))
        levels.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                lookup_join(edges, leaders, {endpoint: "node"})
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = checkpoint_df(_canonicalize_edges(edges))

    # Resolve labels backwards from the last (smallest) level, so each level is joined only once.
    components = levels.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(levels):
        component = F.coalesce("component", "leader").alias("component")
        components = lookup_join(leaders, components, {"leader": "node"}).select(
            "node", component
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter("a <> b").select(*sorted_endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader within two hops, using a seeded random ranking.

    Each node picks its lowest-ranked neighbour, then the lowest-ranked node in that neighbour's closed
    neighbourhood. Using two hops contracts a star in one pass, regardless of its hub's rank.
    """

    def random_rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("neighbour", random_rank("neighbour")).alias("best")
    )
    leader = F.when(random_rank("node") < random_rank("best"), F.col("node")).otherwise(
        F.col("best")
    )
    local_leaders = min_neighbours.select("node", leader.alias("leader"))
    return lookup_join(min_neighbours, local_leaders, {"best": "node"}).select(
        "node", "leader"
    )


def _find_shared_tokens(links: DataFrame) -> DataFrame:
    """Return the tokens shared by two or more nodes."""
    return links.groupBy("token").count().filter("count > 1").select("token")


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable node's nearest ``source`` (smallest on ties) and its distance in ``hops``.

    Runs a multi-source breadth-first search. The hop count doubles each pass, up to ``_HOPS_PER_PASS``,
    to stay efficient on both shallow and deep graphs. Each pass appends the newly visited nodes to
    one table and prunes the links of all visited nodes except the new frontier.
    """
    visited = Table(links.sparkSession, new_scratch_path(links.sparkSession, "hops"))
    frontier = visited.append(
        sources.selectExpr("node", "0L AS hops", "node AS source")
    )
    with temporary_pins():
        links, depth, stride = (
            checkpoint_df(
                null_safe_semi_join(links, _find_shared_tokens(links), ["token"])
            ),
            0,
            1,
        )
        while not frontier.isEmpty():
            new_nodes = visited.append(
                _propagate_labels(links, frontier, stride).filter(F.col("hops") > depth)
            )
            depth, stride = depth + stride, min(2 * stride, _HOPS_PER_PASS)
            expanded_nodes = frontier.unionByName(
                new_nodes.filter(F.col("hops") < depth)
            )
            links = checkpoint_df(null_safe_anti_join(links, expanded_nodes, ["node"]))
            frontier = new_nodes.filter(F.col("hops") == depth)
    return visited.read()


def _propagate_labels(links: DataFrame, labels: DataFrame, max_hops: int) -> DataFrame:
    """Return the minimum ``(hops, source)`` for each node within ``max_hops`` of a labelled node.

    Labels propagate from nodes to tokens and back. Each node retains its label through a zero-cost
    self-loop, so every iteration reads the previous result only once and the query plan grows linearly.
    """
    token_edges = links.selectExpr("node", "token", "NULL AS owner", "1 AS cost")
    edges = checkpoint_df(
        token_edges.union(links.selectExpr("node", "NULL", "node", "0").distinct())
    )
    join_keys = ["token", "owner"]
    min_label = F.min(F.struct("hops", "source")).alias("best")
    for _ in range(max_hops):
        token_labels = (
            lookup_join(edges, labels, ["node"], how="inner")
            .groupBy(*join_keys)
            .agg(min_label)
        )
        messages = lookup_join(
            edges, token_labels, join_keys, null_matches=join_keys, how="inner"
        )
        candidates = messages.selectExpr(
            "node", "best.hops + cost AS hops", "best.source"
        )
        labels = candidates.groupBy("node").agg(min_label).select("node", "best.*")
    return labels


def propagate_scores(
    links: DataFrame, seeds: DataFrame, iterations: int, restart: float
) -> DataFrame:
    """Propagate each node's ``seed`` over the links and add the result to ``seeds`` as ``score``.

    Each iteration sets every token's score to the mean score of its nodes, then every linked node's
    score to ``restart * seed + (1 - restart) * mean_token_score``.
    """
    graph = _build_propagation_graph(links, seeds)
    mean_token_score = F.sum(F.col("score") * F.col("weight")) / F.sum("weight")
    next_score = restart * F.max("seed") + (1 - restart) * mean_token_score
    scores = seeds.select("node", F.col("seed").cast("double").alias("score"))
    for iteration in range(1, iterations + 1):
        scored_links = lookup_join(graph, scores, ["node"], how="inner")
        token_scores = scored_links.groupBy("token").agg(F.avg("score").alias("score"))
        messages = lookup_join(graph, token_scores, ["token"], how="inner")
        scores = messages.groupBy("node").agg(next_score.alias("score"))
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint_df(scores)
    return lookup_join(seeds, scores, ["node"]).withColumn(
        "score", F.coalesce("score", "seed")
    )


def _build_propagation_graph(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Build the weighted links for score propagation, using integer token IDs to reduce shuffle size.

    A node's unshared tokens only return its own score, so they are collapsed into a single token with
    their count as its ``weight``. Nodes with no shared tokens are excluded.
    """
    token_ids = checkpoint_df(
        _find_shared_tokens(links).withColumn("number", F.monotonically_increasing_id())
    )
    weights = (
        lookup_join(links, token_ids, ["token"])
        .groupBy("node", "number")
        .agg(F.count("*").alias("weight"))
    )
    linked_nodes = weights.filter("number IS NOT NULL").select("node").distinct()
    seeded = lookup_join(
        weights,
        seeds.select("node", "seed").join(linked_nodes, "node"),
        ["node"],
        how="inner",
    )
    token = F.coalesce("number", -1 - F.monotonically_increasing_id()).alias("token")
    return checkpoint_df(seeded.select("node", token, "weight", "seed"))


def find_chain_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find the ``root``, ``depth`` and ``status`` of each distinct ``node``.

    The status is "rooted" if the chain ends at a node with no parent, "dangling" if it references a
    missing parent, and "cycle" if it never terminates. Pointer jumping doubles the distance covered
    in each iteration, and only unresolved paths carry over to the next.
    """
    is_unresolved = F.col("status").isNull()
    parents = nodes.select("node", F.col("parent").isNull().alias("_is_root"))
    parent_exists = F.col("_is_root").isNotNull()
    paths = lookup_join(
        nodes.filter("parent IS NOT NULL"), parents, {"parent": "node"}
    ).select(
        "node",
        F.when(parent_exists, F.col("parent")).otherwise(F.col("node")).alias("root"),
        parent_exists.cast("bigint").alias("depth"),
        F.when(~parent_exists, "dangling")
        .when(F.col("_is_root"), "rooted")
        .alias("status"),
    )
    resolved = []
    while True:
        paths = checkpoint_df(paths)
        # While any terminating path remains, each iteration resolves at least one. If none was
        # resolved, all remaining paths lead into cycles.
        if paths.filter(~is_unresolved).isEmpty():
            break
        ancestors = union_all([*resolved, paths]).toDF(
            "node", "_root", "_depth", "_status"
        )
        resolved.append(paths.filter(~is_unresolved))
        paths = lookup_join(
            paths.filter(is_unresolved), ancestors, {"root": "node"}
        ).selectExpr(
            "node", "_root AS root", "depth + _depth AS depth", "_status AS status"
        )
    roots = nodes.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS depth", "'rooted' AS status"
    )
    cycles = paths.selectExpr(
        "node", "NULL AS root", "NULL AS depth", "'cycle' AS status"
    )
    return union_all([roots, *resolved, cycles])
