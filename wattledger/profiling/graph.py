"""Structure, referential integrity and connected components of the finance graph."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from wattledger.functions import alias_columns
from wattledger.functions.text import has_node_type
from wattledger.operators.components import assign_token_anchors, group_by_shared_tokens
from wattledger.operators.joins import skew_aware_join, aggregate_per_node
from wattledger.operators.sets import true_condition_names, union_with_label, union_all
from wattledger.plans.instruments import split_nodes
from wattledger.session import materialize

TARGET_NODE_TYPES = ("charge", "boleto", "pix")
BACKEND_IDENTIFIERS = (
    "place_id",
    "subscriber_id",
    "subscription_id",
    "billing_plan_id",
)


def edge_census(edges: DataFrame) -> DataFrame:
    """Return exact counts of edges, distinct sources and distinct targets per pair of node types."""
    return (
        split_nodes(edges)
        .groupBy("source_type", "target_type")
        .agg(
            *alias_columns(
                edges=count("*"),
                sources=count_distinct("source"),
                targets=count_distinct("target"),
            )
        )
    )


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Count source nodes by their combination of charge, boleto, Pix and total out-degrees."""
    charge_count, boleto_count, pix_count = (
        count_if(has_node_type("target", node_type)) for node_type in TARGET_NODE_TYPES
    )
    degrees = edges.groupBy("source").agg(
        *alias_columns(
            charges=charge_count, slips=boleto_count, pixs=pix_count, edges=count("*")
        )
    )
    return degrees.groupBy("charges", "slips", "pixs", "edges").agg(
        count("*").alias("billings")
    )


def find_broken_links(
    edges: DataFrame, billings: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per edge integrity violation and per orphan record, labeled by ``problem``.

    ``targets`` maps node types to the charge, boleto and Pix DataFrames, each with a ``source`` column and, where
    applicable, ``billing_id``.
    """
    billing_nodes = billings.select("source").distinct()
    parent_node = concat(lit("billing#"), "billing_id")
    target_nodes = (
        union_with_label(targets, "kind")
        .groupBy("kind", col("source").alias("target"))
        .agg(
            *alias_columns(
                first_parent=F.min(parent_node), last_parent=F.max(parent_node)
            )
        )
    )

    target_type = coalesce(
        *[
            when(has_node_type("target", node_type), node_type)
            for node_type in TARGET_NODE_TYPES
        ]
    )
    joined_edges = skew_aware_join(
        edges.withColumn("kind", target_type),
        billing_nodes.withColumn("has_source", lit(True)),
        ["source"],
    )
    joined_edges = skew_aware_join(
        joined_edges,
        target_nodes.withColumn("has_target", lit(True)),
        ["kind", "target"],
    )
    violations = {
        "bad_source_prefix": ~has_node_type("source", "billing"),
        "bad_target_prefix": col("kind").isNull(),
        "missing_source": col("has_source").isNull(),
        "missing_target": col("kind").isNotNull() & col("has_target").isNull(),
        "contradicts_key": expr("first_parent != source OR last_parent != source"),
    }
    orphan_billings = billing_nodes.join(
        edges.select("source").distinct(), "source", "left_anti"
    )
    orphan_targets = target_nodes.join(
        edges.select("target").distinct(), "target", "left_anti"
    )
    return union_all(
        [
            joined_edges.select(
                explode(true_condition_names(violations)).alias("problem"),
                "source",
                "target",
            ),
            orphan_billings.withColumn("problem", lit("billing_without_edge")),
            orphan_targets.select(
                concat("kind", lit("_without_edge")).alias("problem"), "target"
            ),
        ]
    )


def summarize_instrument_statuses(
    billings: DataFrame, edges: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Count linked billings by status and by their numbers of paid, waiting and cancelled instruments."""
    status = col("status")
    instrument_type = col("instrument_type")
    status_conditions = {
        "paid_slips": (status == "paid") & (instrument_type == "boleto"),
        "paid_pixs": (status == "paid") & (instrument_type == "pix"),
        "waiting": status == "waitingPayment",
        "cancelled": status == "cancelled",
    }
    counts_per_node = instruments.groupBy(col("source").alias("target")).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        ]
    )
    counts_per_billing = (
        skew_aware_join(edges, counts_per_node, ["target"])
        .groupBy("source")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in status_conditions])
    )
    linked_billings = skew_aware_join(billings, counts_per_billing, ["source"], "inner")
    return linked_billings.groupBy(
        status.alias("billing_status"), *status_conditions
    ).agg(count("*").alias("billings"))


def find_graph_components(edges: DataFrame) -> DataFrame:
    """Label each node with its connected component and that component's node and billing counts.

    A component is identified by its smallest node. Most nodes are leaves of a single billing, so each node is first
    anchored to its smallest source and the iterative step only processes sources that actually share a node.
    """
    endpoints = edges.select(
        *alias_columns(member="source", token=explode(array("source", "target")))
    )
    anchors = materialize(assign_token_anchors(endpoints), "graph-anchors")
    # Rebuild the same member-token pairs for the join, with one self-loop per source instead of one per edge.
    self_loops = edges.select("source").distinct().select("source", "source")
    member_tokens = (
        edges.select("source", "target").union(self_loops).toDF("member", "token")
    )
    anchored_nodes = anchors.select(*alias_columns(node="token", member="anchor"))
    nodes = _with_groups(anchored_nodes, group_by_shared_tokens(member_tokens, anchors))
    size_aggs = alias_columns(
        component_nodes=count("*"),
        component_billings=count_if(has_node_type("node", "billing")),
    )
    components = aggregate_per_node(
        nodes, "group", F.min("node").alias("component"), *size_aggs
    )
    return skew_aware_join(nodes, components, ["group"]).select(
        "node", "component", "component_nodes", "component_billings"
    )


def find_identity_clusters(
    charges: DataFrame, id_columns: Sequence[str] = BACKEND_IDENTIFIERS
) -> DataFrame:
    """Cluster installations that share backend identifiers, directly or transitively, returning one row per installation."""
    charge_counts = materialize(
        charges.groupBy(col("installation").alias("member"), *id_columns).agg(
            count("*").alias("charges")
        ),
        "identifier-usages",
    )
    tokens = array(
        *[concat(lit(f"{position}:"), name) for position, name in enumerate(id_columns)]
    )
    member_tokens = charge_counts.select(
        "member", explode(tokens).alias("token")
    ).dropna()
    installations = _with_groups(
        charge_counts.groupBy("member").agg(F.sum("charges").alias("charges")),
        group_by_shared_tokens(member_tokens, assign_token_anchors(member_tokens)),
    )
    clusters = installations.groupBy("group").agg(
        *alias_columns(
            cluster_id=F.min("member"),
            cluster_size=count("*"),
            cluster_charges=F.sum("charges"),
        )
    )
    return skew_aware_join(installations, clusters, ["group"]).select(
        col("member").alias("installation"),
        "cluster_id",
        "cluster_size",
        "cluster_charges",
    )


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return skew_aware_join(df, materialize(groups, "groups"), ["member"]).withColumn(
        "group", coalesce("group", "member")
    )
