"""Test connected components and hierarchy roll-ups against pure-Python reference implementations."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedwright.operators.graph import connected_components, roll_up_hierarchy
from feedwright.queries.feeds import customer_duplicate_clusters
from tests.inputs import collect_sorted_rows


def merge_overlapping_groups(groups: list[set]) -> dict[object, set]:
    """Map each member to the union of all groups that overlap its own, directly or transitively."""
    cluster_by_member: dict[object, set] = {}
    for group in groups:
        cluster = group.union(*(cluster_by_member.get(member, ()) for member in group))
        cluster_by_member |= dict.fromkeys(cluster, cluster)
    return cluster_by_member


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1_999, leaf) for leaf in range(1_000, 1_200)),
        *(
            (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200))
            for _ in range(120)
        ),
        (5_000, 5_000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    clusters = merge_overlapping_groups([set(edge) for edge in edges])
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(cluster))
        for node, cluster in clusters.items()
        if node != min(cluster)
    )


def test_roll_up_matches_ancestor_traversal(spark, as_if_large):
    rng = random.Random(4)
    parent_by_node = {node: node - 1 for node in range(1, 21)} | {
        0: 5,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        41: None,
    }
    parent_by_node |= {
        node: rng.choice([*parent_by_node, *range(50, 120)]) for node in range(50, 120)
    }
    paths = {node: [node] for node in parent_by_node}
    for path in paths.values():
        while parent_by_node[path[-1]] not in (None, *path):
            path.append(parent_by_node[path[-1]])

    nodes_df = spark.createDataFrame(
        [(*edge, edge[0] % 4) for edge in parent_by_node.items()],
        "node int, parent int, weight long",
    )
    assert collect_sorted_rows(
        roll_up_hierarchy(nodes_df, 0), "node", "depth", "in_cycle", "total"
    ) == [
        (
            node,
            path.index(0) if 0 in path else None,
            parent_by_node[path[-1]] == node,
            sum(other % 4 for other in paths if node in paths[other]),
        )
        for node, path in sorted(paths.items())
    ]


def test_roll_up_handles_long_chain_and_cycle_without_transitive_closure(spark):
    length = 20_000
    parent_expr = f"CASE id WHEN 0 THEN NULL WHEN {length} THEN {2 * length - 1} ELSE id - 1 END AS parent"
    rollup_df = roll_up_hierarchy(
        spark.range(2 * length).selectExpr("id AS node", parent_expr, "1L AS weight"), 0
    )
    expected_chain = [(node, node, False, length - node) for node in range(length)]
    expected_cycle = [(node, None, True, length) for node in range(length, 2 * length)]
    assert (
        collect_sorted_rows(rollup_df, "node", "depth", "in_cycle", "total")
        == expected_chain + expected_cycle
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_customers_are_clustered_by_shared_email_or_phone(
    spark, test_data, odd_dir, tables
):
    data_dir = odd_dir if tables == "odd" else str(test_data / "sf0.01")
    customers_by_match_key = defaultdict(set)
    for row in pq.read_table(f"{data_dir}/customer_feed.parquet").to_pylist():
        if not (customer_number := row["customer_number"]):
            continue
        email = (row["email"] or "").lower()
        phone_digits = re.sub("[^0-9]", "", row["phone1"] or "")
        customers_by_match_key["itself", customer_number].add(customer_number)
        if (
            re.fullmatch(r"[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)+", email)
            and email != "none@unknown.example"
        ):
            customers_by_match_key["email", email].add(customer_number)
        if len(phone_digits) >= 7 and phone_digits.strip("0"):
            customers_by_match_key["phone", phone_digits].add(customer_number)

    clusters = merge_overlapping_groups(list(customers_by_match_key.values()))
    assert max(map(len, clusters.values())) > 2
    expected = sorted(
        (customer_number, min(cluster), len(cluster))
        for customer_number, cluster in clusters.items()
    )
    assert collect_sorted_rows(customer_duplicate_clusters(spark, data_dir)) == expected
