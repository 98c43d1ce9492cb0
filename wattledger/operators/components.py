"""Connected components by iterative graph contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node is
mapped to the lowest-ranked node among itself and its neighbours, and the edges between the resulting groups form the
next, smaller graph. With hashed ranks each iteration removes a constant fraction of the nodes, so even a long chain
needs only a logarithmic number of iterations. Each one is an aggregation and two joins; no adjacency list is collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wattledger.functions import alias_columns
from wattledger.operators.joins import skew_aware_join, aggregate_per_node
from wattledger.session import materialize


def assign_token_anchors(member_tokens_df: DataFrame) -> DataFrame:
    """Return each ``token`` with its minimum ``member`` as ``anchor``, and whether it is ``shared`` by several."""
    return aggregate_per_node(
        member_tokens_df,
        "token",
        *alias_columns(
            anchor=F.min("member"), shared=F.min("member") != F.max("member")
        ),
    )


def group_by_shared_tokens(
    member_tokens_df: DataFrame, anchors_df: DataFrame
) -> DataFrame:
    """Assign the same ``group`` to every ``member`` connected by shared tokens, directly or transitively.

    Members that share no token are omitted. A group ID is the ID of one of its members, so a missing group can default
    to the member's own ID. Members are linked only to their token's anchor, never pairwise, so the edge count stays
    linear even for a token with millions of members.
    """
    edges_df = skew_aware_join(
        member_tokens_df, anchors_df.filter(col("shared")), ["token"], "inner"
    ).select("anchor", "member")
    return connected_components(edges_df).toDF("member", "group")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the ``group`` ID of its component.

    ``edges_df`` has two columns, the endpoints of an undirected edge. Each iteration is materialized to shared scratch
    storage.
    """
    edges_df = _normalize_edges(edges_df)
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(materialize(_choose_groups(edges_df, len(mappings)), "moves"))
        edges_df = _normalize_edges(_relabel_edges(edges_df, mappings[-1]))

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        final_labels_df = components_df.select(
            *alias_columns(group="node", final="group")
        )
        components_df = skew_aware_join(mapping_df, final_labels_df, ["group"]).select(
            "node", coalesce("final", "group").alias("group")
        )
    return components_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_cols = edges_df.columns
    ordered_df = edges_df.select(
        *alias_columns(low=least(*endpoint_cols), high=greatest(*endpoint_cols))
    )
    return materialize(ordered_df.filter(col("low") != col("high")).distinct(), "links")


def _choose_groups(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Even iterations rank by node ID, which contracts a star graph onto its anchor at once. Odd iterations rank by hash.
    """

    def build_sort_key(endpoint_col):
        rank = xxhash64(lit(iteration), endpoint_col) if iteration % 2 else lit(0)
        return struct(*alias_columns(rank=rank, node=endpoint_col))

    candidates_df = edges_df.select(
        *alias_columns(
            node=explode(array("low", "high")),
            offer=least(build_sort_key("low"), build_sort_key("high")),
        )
    )
    return aggregate_per_node(
        candidates_df, "node", F.min("offer")["node"].alias("group")
    )


def _relabel_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint_col in ("low", "high"):
        edges_df = skew_aware_join(
            edges_df,
            mapping_df.toDF(endpoint_col, f"{endpoint_col}_group"),
            [endpoint_col],
        )
    return edges_df.select("low_group", "high_group")
