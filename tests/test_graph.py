"""Tests that compare connected components and identity clusters with a reference depth-first search."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    read_input_rows,
    to_records,
    run_reference_sql,
)
from wattledger.profiling.graph import BACKEND_IDENTIFIERS
from wattledger.queries import finance


def reference_components(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(source)
    while adjacency:
        component, stack = set(), [next(iter(adjacency))]
        while stack:
            node = stack.pop()
            component.add(node)
            stack.extend(adjacency.pop(node, ()))
        yield component


def test_connected_components_match_reference_for_long_chains_stars_and_cycles(
    spark, sample, tmp_path
):
    scenario = ScenarioBuilder()
    scenario.tables["finance_relations"] += read_input_rows(sample, "finance_relations")
    shuffled_nodes = [
        f"billing#shuffled{number}"
        for number in random.Random(4).sample(range(600), 600)
    ]
    ordered_nodes = [f"ordered{number:04d}" for number in range(600)]
    star_edges = [(f"Billing#ray{number}", "pix#shared") for number in range(500)]
    for source, target in [
        *pairwise(shuffled_nodes),
        *pairwise(ordered_nodes),
        *star_edges,
        ("loop", "loop"),
        ("é", "z"),
        ("z", "é"),
    ]:
        scenario.add("finance_relations", source=source, target=target)
    input_dir = scenario.write(tmp_path)

    expected = Counter()
    for nodes in reference_components(
        row_multiset(run_reference_sql("load_edges", input_dir), "source", "target")
    ):
        component_summary = (
            min(nodes),
            len(nodes),
            sum(node.startswith("billing#") for node in nodes),
        )
        expected.update((node, *component_summary) for node in nodes)
    assert row_multiset(finance.finance_graph_components(spark, input_dir)) == expected


def test_identity_clusters_match_identifiers_only_within_same_column(
    spark, sample, tmp_path
):
    scenario = ScenarioBuilder()
    scenario.tables["finance_charges"] += read_input_rows(sample, "finance_charges")
    scenario.charge("x1", "lone a", "b", place_id="shared text")
    scenario.charge("x2", "lone b", "b", place_id="other", subscriber_id="shared text")
    for number in range(40):
        chained_ids = {
            "place_id": f"p{number // 2}",
            "subscriber_id": f"s{(number + 1) // 2}",
        }
        scenario.charge(f"y{number}", f"link{number}", "b", **chained_ids)
    input_dir = scenario.write(tmp_path)

    charges = to_records(run_reference_sql("load_charges", input_dir))
    charge_counts = Counter(row["disco_consumer_unit_id"] for row in charges)
    edges = [
        (row["disco_consumer_unit_id"], (column, row[column]))
        for row in charges
        for column in BACKEND_IDENTIFIERS
        if row[column]
    ]
    expected = Counter()
    for nodes in reference_components(edges):
        members = nodes & charge_counts.keys()
        cluster_summary = (
            min(members),
            len(members),
            sum(charge_counts[member] for member in members),
        )
        expected.update((member, *cluster_summary) for member in members)
    assert ("link39", "link0", 40, 40) in expected and (
        "lone b",
        "lone b",
        1,
        1,
    ) in expected
    assert (
        row_multiset(finance.installation_identity_clusters(spark, input_dir))
        == expected
    )
