"""Tests that graph jobs match pure-Python reference implementations on typical and worst-case graphs."""

from collections import defaultdict
from random import Random
from statistics import fmean

import pytest

from tallyhouse.operators.graph import (
    find_chain_roots,
    connected_components,
    find_nearest_sources,
)
from tallyhouse.plans import fraud
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import ACCOUNTS, FRAUD_LABELS, TRANSACTIONS
from tests.odd_tables import write_table
from tests.support import assert_rows_equal, get_physical_plan, select


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory) -> str:
    """Write source tables for a sparse customer graph and return their directory.

    The graph contains a path with fraud at both ends, a pair without fraud,
    isolated customers, and a fraudulent customer with no device.
    """
    path = [50, 3, 41, 8, 17, 2, 33, 9, 60]
    device_links = [
        (path[step + end], f"path-{step}")
        for step in range(len(path) - 1)
        for end in (0, 1)
    ]
    device_links += [
        (70, "pair"),
        (71, "pair"),
        (80, "own"),
        (81, None),
        (None, "pair"),
        (3, "x"),
        (3, "y"),
    ]
    transactions = [
        {"transaction_id": transaction_id, "customer_id": customer, "device_id": device}
        for transaction_id, (customer, device) in enumerate(device_links)
    ]
    fraud_labels = [
        {**row, "is_fraud": 1}
        for row in transactions
        if row["customer_id"] in (50, 60, 81)
    ]
    accounts = [
        {
            "account_id": 1,
            "customer_id": None,
            "joint_customer_ids": [71, None, 90, 90],
        },
        {"account_id": 2, "customer_id": 91},
        {"account_id": 3},
    ]
    data_dir = tmp_path_factory.mktemp("sparse")
    for source, rows in (
        (TRANSACTIONS, transactions),
        (FRAUD_LABELS, fraud_labels),
        (ACCOUNTS, accounts),
    ):
        write_table(data_dir, source, rows)
    return str(data_dir)


@pytest.fixture(params=["small_dir", "odd_dir", "sparse_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_devices_by_customer(data_dir: str) -> dict[int, set]:
    devices = defaultdict(set)
    for customer, device in select(
        data_dir, "SELECT customer_id, device_id FROM current_transactions"
    ):
        if customer is not None:
            devices[customer] |= {device} - {None}
    return devices


def get_fraudulent_customer_ids(data_dir: str) -> set[int]:
    join_clause = "current_transactions JOIN current_labels USING (transaction_id)"
    return {
        row[0]
        for row in select(
            data_dir, f"SELECT customer_id FROM {join_clause} WHERE is_fraud = 1"
        )
    }


def compute_shortest_distances(start: int, link_keys: dict[int, set]) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for candidate in link_keys:
            if candidate not in distances and link_keys[node] & link_keys[candidate]:
                distances[candidate] = distances[node] + 1
                queue.append(candidate)
    return distances


def traverse_to_root(node: int, parents: dict[int, int | None]) -> tuple:
    current = node
    for depth in range(len(parents)):
        if parents[current] not in parents:
            return (
                node,
                current,
                depth,
                "rooted" if parents[current] is None else "dangling",
            )
        current = parents[current]
    return node, None, None, "cycle"


def test_linked_customer_groups(spark, folder):
    link_keys = get_devices_by_customer(folder)
    accounts_query = (
        "SELECT account_id, customer_id, joint_customer_ids FROM current_accounts"
    )
    for account, owner, joint_holders in select(folder, accounts_query):
        for holder in {owner, *(joint_holders or [])} - {None}:
            link_keys[holder].add(account)
    groups = {
        customer: compute_shortest_distances(customer, link_keys)
        for customer in link_keys
    }
    expected = [
        (customer, min(group), len(group)) for customer, group in groups.items()
    ]
    assert_rows_equal(fraud.linked_customer_groups(spark, folder), expected)


def test_hops_to_known_fraud(spark, folder):
    devices = get_devices_by_customer(folder)
    fraud_customers = get_fraudulent_customer_ids(folder)
    expected = []
    for customer in devices:
        fraud_distances = [
            (hops, node)
            for node, hops in compute_shortest_distances(customer, devices).items()
            if node in fraud_customers
        ]
        expected.append((customer, *min(fraud_distances, default=(None, None))))
    assert_rows_equal(fraud.hops_to_known_fraud(spark, folder), expected)


def test_200_hop_path_has_exact_distances_and_single_scan_plan(spark):
    links_df = spark.range(400).selectExpr(
        "(id + 1) div 2 AS node", "string(id div 2) AS token"
    )
    nearest_df = find_nearest_sources(links_df, spark.range(1).toDF("node"))
    assert_rows_equal(nearest_df, [(node, node, 0) for node in range(201)])
    assert get_physical_plan(nearest_df).count("Location:") == 1


def test_fraud_risk_propagation(spark, folder):
    devices = get_devices_by_customer(folder)
    fraud_customers = get_fraudulent_customer_ids(folder)
    fraud_flags = {customer: int(customer in fraud_customers) for customer in devices}
    customer_risk = {customer: float(flag) for customer, flag in fraud_flags.items()}
    for _ in range(10):
        device_risk = {
            device: fmean(
                customer_risk[user] for user in devices if device in devices[user]
            )
            for device in set().union(*devices.values())
        }
        for customer, device_ids in devices.items():
            if device_ids:
                customer_risk[customer] = 0.15 * fraud_flags[customer] + 0.85 * fmean(
                    map(device_risk.get, device_ids)
                )
    expected = [
        (customer, fraud_flags[customer], len(device_ids), customer_risk[customer])
        for customer, device_ids in devices.items()
    ]
    assert_rows_equal(fraud.fraud_risk_propagation(spark, folder), expected)


def test_transaction_chains(spark, folder):
    parents_query = (
        "SELECT transaction_id, reference_transaction_id FROM current_transactions"
    )
    parents = dict(select(folder, parents_query))
    assert_rows_equal(
        fraud.reference_chain_roots(spark, folder),
        [traverse_to_root(node, parents) for node in parents],
    )


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 700)}
    parents |= {0: None, 300: -1, 400: 527, 600: 600, 650: 652}
    nodes_df = create_local_df(spark, parents.items(), "node bigint, parent bigint")
    assert_rows_equal(
        find_chain_roots(nodes_df),
        [traverse_to_root(node, parents) for node in parents],
    )


def test_connected_components_handles_long_path_and_large_star(spark):
    path = list(range(3000))
    Random(4).shuffle(path)
    edges = [*zip(path, path[1:]), *((5999, leaf) for leaf in range(3000, 5999))]
    nodes_df = spark.range(6002).toDF("node")
    edges_df = create_local_df(spark, edges, "a bigint, b bigint")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(nodes_df, edges_df).collect():
        nodes_by_component[component].add(node)
    expected = [set(range(3000)), set(range(3000, 6000)), {6000}, {6001}]
    assert sorted(nodes_by_component.values(), key=min) == expected
