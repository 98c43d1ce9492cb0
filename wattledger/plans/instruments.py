"""Payment instruments (bank slips and instant transfers) and their links to billings.

A billing that is reissued many times can account for a large share of all instruments. To limit this skew,
instruments are reduced per billing with partial aggregation before any join on the billing key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    unix_date,
    unix_micros,
)

from wattledger.functions import alias_columns
from wattledger.functions.decimals import add, zero_if_null, subtract, total
from wattledger.functions.text import has_paid_status, has_node_type, node_id, node_type
from wattledger.operators.joins import skew_aware_join, aggregate_per_node
from wattledger.operators.sets import union_with_label

INSTRUMENT_COUNTS = ("instruments", "slips", "pixs", "paid_instruments")

_MAX_LONG = 2**63 - 1


def split_nodes(edges: DataFrame) -> DataFrame:
    """Add the type and id of each edge's source and target nodes."""
    return edges.withColumns(
        {
            "source_type": node_type("source"),
            "source_id": node_id("source"),
            "target_type": node_type("target"),
            "target_id": node_id("target"),
        }
    )


def get_slip_billing_links(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each billing-to-slip edge as the slip's node (``source``) and its parent ``billing_id``."""
    slip_edges = edges.filter(
        (node_type("source") == "billing") & (node_type("target") == "boleto")
    )
    return slip_edges.select(
        *alias_columns(billing_id=node_id("source"), source="target"), *extra_cols
    )


def union_instruments(
    slips: DataFrame, transfers: DataFrame, edges: DataFrame
) -> DataFrame:
    """Union slips and transfers into one DataFrame, each with its ``billing_id``.

    Transfers already have a billing id. A slip gets the maximum billing id linked to it, or null if it has no link.
    """
    parent_billings = aggregate_per_node(
        get_slip_billing_links(edges), "source", F.max("billing_id").alias("billing_id")
    )
    slips = skew_aware_join(slips, parent_billings, ["source"]).withColumn(
        "instrument_id", col("bank_slip_id").cast("string")
    )
    return union_with_label(
        {
            "boleto": slips,
            "pix": transfers.withColumnRenamed("pix_id", "instrument_id"),
        },
        "instrument_type",
    )


def count_instruments(
    instruments: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the slip, transfer and paid instrument counts and the latest ingestion time per billing and ``extra_keys``."""
    return instruments.groupBy("billing_id", *extra_keys).agg(
        *alias_columns(
            instruments=count("*"),
            slips=count_if(col("instrument_type") == "boleto"),
            pixs=count_if(col("instrument_type") == "pix"),
            paid_instruments=count_if(has_paid_status()),
            instruments_ingested_at=F.max("_ingested_at"),
        )
    )


def graph_instruments(slips: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the slips and transfers whose ``instrument_node`` prefix matches their instrument type."""
    instruments = union_with_label(
        {"boleto": slips, "pix": transfers}, "instrument_type"
    )
    has_type_prefix = col("source").startswith(concat("instrument_type", lit("#")))
    return instruments.filter(has_type_prefix).withColumnRenamed(
        "source", "instrument_node"
    )


def get_billing_edges(
    edges: DataFrame, target_alias: str, *target_types: str
) -> DataFrame:
    """Return the edges from a ``billing_node`` to nodes of the given types, with the target renamed to ``target_alias``."""
    matches_target_type = lit(False)
    for target_type in target_types:
        matches_target_type |= has_node_type("target", target_type)
    billing_edges = edges.filter(
        has_node_type("source", "billing") & matches_target_type
    )
    return billing_edges.select(
        col("source").alias("billing_node"), col("target").alias(target_alias)
    )


def select_instrument(instruments: DataFrame, edges: DataFrame) -> DataFrame:
    """Select the top-ranked instrument for each billing node from the output of ``graph_instruments``.

    Paid instruments rank first, then the latest by payment, creation and ingestion time. Type, node and id break ties.
    """
    penalties = add(zero_if_null("paid_interest"), zero_if_null("paid_fine"))
    ranking_struct = struct(
        *alias_columns(
            unpaid=~has_paid_status(),
            payment_rank=_desc_nulls_last_key(unix_date("payment_date")),
            creation_rank=_desc_nulls_last_key(unix_micros("create_at")),
            load_rank=_desc_nulls_last_key(unix_micros("_ingested_at")),
        ),
        *(
            "instrument_type",
            "instrument_node",
            "bank_slip_id",
            "pix_id",
            "status",
            "payment_date",
            "paid_total",
        ),
        penalties.alias("penalties"),
    )
    count_exprs = alias_columns(
        candidates=count("*"), paid_candidates=count_if(has_paid_status())
    )
    best_per_node = aggregate_per_node(
        instruments,
        "instrument_node",
        F.min(ranking_struct).alias("best"),
        *count_exprs,
    )
    candidates = skew_aware_join(
        get_billing_edges(edges, "instrument_node", "boleto", "pix"),
        best_per_node,
        ["instrument_node"],
        "inner",
    )
    sum_exprs = alias_columns(
        candidates=F.sum("candidates"), paid_candidates=F.sum("paid_candidates")
    )
    best_per_billing = aggregate_per_node(
        candidates, "billing_node", F.min("best").alias("best"), *sum_exprs
    )
    output_fields = (
        "instrument_type",
        "instrument_node",
        "status",
        "payment_date",
        "paid_total",
        "penalties",
    )
    return best_per_billing.select(
        "billing_node",
        *[f"best.{name}" for name in output_fields],
        subtract("best.paid_total", "best.penalties").alias("net_paid"),
        "candidates",
        "paid_candidates",
    )


def find_duplicate_payments(instruments: DataFrame, billings: DataFrame) -> DataFrame:
    """Return billings with multiple paid instruments, and the amount collected in excess of the billing's paid total."""
    payment_totals = (
        instruments.filter(has_paid_status())
        .groupBy("billing_id")
        .agg(
            *alias_columns(
                paid_slips=count_if(col("instrument_type") == "boleto"),
                paid_pixs=count_if(col("instrument_type") == "pix"),
                first_paid_on=F.min("payment_date"),
                last_paid_on=F.max("payment_date"),
                instruments_total=total("paid_total"),
            )
        )
    )
    return (
        payment_totals.filter(col("paid_slips") + col("paid_pixs") > 1)
        .join(
            billings.select("billing_id", *alias_columns(billing_total="paid_total")),
            "billing_id",
            "left",
        )
        .withColumn(
            "excess", subtract("instruments_total", zero_if_null("billing_total"))
        )
    )


def _desc_nulls_last_key(column: Column) -> Column:
    """Return an ascending sort key that orders a numeric column descending, with nulls last."""
    return coalesce(-column.cast("bigint"), lit(_MAX_LONG))
