"""Graph analysis of customers linked by shared devices and accounts, and of transaction chains.

All functions take current rows: one version per record and one verdict per transaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph import (
    find_chain_roots,
    connected_components,
    propagate_scores,
    find_nearest_sources,
    build_star_edges,
)
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.warehouse.entities import account_holders

RISK_ITERATIONS = 10

# Weight of a customer's own fraud flag in each iteration of risk propagation.
RESTART_PROBABILITY = 0.15


def _get_customer_device_pairs(
    transactions: DataFrame, verdicts: DataFrame | None = None
) -> DataFrame:
    """Return distinct pairs of a customer ``node`` and a nullable device ``token``.

    If ``verdicts`` is given, ``fraud`` is 1 for pairs with a confirmed fraud and 0 otherwise.
    """
    pair_columns = (
        F.col("customer_id").alias("node"),
        F.col("device_id").alias("token"),
    )
    valid_df = transactions.filter(F.isnotnull("customer_id"))
    if verdicts is None:
        return checkpoint_df(valid_df.select(*pair_columns).distinct())
    labeled_df = valid_df.join(
        verdicts.filter("is_fraud = 1"), "transaction_id", "left"
    )
    return checkpoint_df(
        labeled_df.groupBy(*pair_columns).agg(
            F.coalesce(F.max("is_fraud"), F.lit(0)).alias("fraud")
        )
    )


def _get_device_links(device_pairs: DataFrame) -> DataFrame:
    return device_pairs.filter(F.isnotnull("token")).select("node", "token")


def find_linked_customer_groups(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Group customers into connected components over shared devices and joint accounts."""
    device_pairs = _get_customer_device_pairs(transactions)
    holders = accounts.select(account_holders().alias("holders"))
    account_edges = holders.withColumn("a", F.array_min("holders")).select(
        "a", F.explode("holders").alias("b")
    )
    customers = device_pairs.select("node").union(account_edges.select("b")).distinct()
    components = checkpoint_df(
        connected_components(
            customers,
            build_star_edges(_get_device_links(device_pairs)).unionByName(
                account_edges
            ),
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    customer_groups = lookup_join(components, groups, ["component"])
    return customer_groups.select(
        F.col("node").alias("customer_id"), "group_id", "group_size"
    )


def compute_hops_to_known_fraud(
    transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute each customer's hop count over shared devices to the nearest customer with confirmed fraud."""
    device_pairs = _get_customer_device_pairs(transactions, verdicts)
    nearest_sources = find_nearest_sources(
        _get_device_links(device_pairs),
        device_pairs.filter("fraud = 1").select("node").distinct(),
    )
    customers = (
        device_pairs.select("node").distinct().join(nearest_sources, "node", "left")
    )
    return customers.selectExpr(
        "node AS customer_id", "hops", "source AS nearest_source_id"
    )


def propagate_fraud_risk(
    transactions: DataFrame, verdicts: DataFrame, iterations: int = RISK_ITERATIONS
) -> DataFrame:
    """Score each customer's risk from 0 to 1 by propagating confirmed fraud over shared devices."""
    device_pairs = _get_customer_device_pairs(transactions, verdicts)
    customers = device_pairs.groupBy("node").agg(
        F.max("fraud").alias("seed"), F.count("token").alias("device_count")
    )
    return propagate_scores(
        _get_device_links(device_pairs), customers, iterations, RESTART_PROBABILITY
    ).selectExpr(
        "node AS customer_id", "seed AS known_fraud", "device_count", "score AS risk"
    )


def trace_transaction_chains(transactions: DataFrame) -> DataFrame:
    """Trace each refund, reversal and recurring payment back to its root transaction."""
    nodes = checkpoint_df(
        transactions.selectExpr(
            "transaction_id AS node", "reference_transaction_id AS parent"
        )
    )
    return find_chain_roots(nodes).selectExpr(
        "node AS transaction_id", "root AS root_id", "depth", "status"
    )
