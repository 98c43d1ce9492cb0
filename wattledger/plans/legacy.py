"""Reproduce and measure the double counting caused by join fan-out in the legacy report.

The legacy report listed each charge once per slip and once per transfer of its billing, and at least once in each of
the two branches. Only ``build_legacy_events`` generates those rows, because they are its output. The other functions
weight each charge by that row count, which costs the same whether a billing has two instruments or millions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit

from wattledger.functions import alias_columns
from wattledger.functions.decimals import add, multiply, subtract, truncate_to_units
from wattledger.functions.text import has_node_type, node_type
from wattledger.operators.joins import skew_aware_join
from wattledger.plans.instruments import get_billing_edges
from wattledger.sources.entities import INSTRUMENT_TYPES

EVENT_COLUMNS = """
    charge_id billing_id branch instrument_node accrual_month generator plant utility issue_month cash_month
    gross credits charge_amount net_paid penalties settled
""".split()


def build_truncated_payments(instruments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per billing-to-instrument edge, with payment amounts truncated to whole currency units."""
    amounts = instruments.select(
        "instrument_node",
        truncate_to_units(subtract("paid_total", "paid_interest", "paid_fine")).alias(
            "net_paid"
        ),
        truncate_to_units(add("paid_interest", "paid_fine")).alias("penalties"),
    )
    return get_billing_edges(edges, "instrument_node", *INSTRUMENT_TYPES).join(
        amounts, "instrument_node", "left"
    )


def build_legacy_events(linked_charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the legacy report's individual payment rows, including the duplicates from join fan-out."""
    join_keys = ["billing_node", "branch"]
    charge_branches = linked_charges.withColumn(
        "branch", explode(lit(list(INSTRUMENT_TYPES)))
    )
    payments = payments.withColumn("branch", node_type("instrument_node"))
    # Spark can split a skewed billing key on the instrument side of an inner join, but not of a left join.
    matched = charge_branches.join(payments, join_keys)
    unmatched = skew_aware_join(
        charge_branches, payments.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        .withColumns(
            {
                "charge_amount": truncate_to_units("charge_amount"),
                "settled": col("gross"),
            }
        )
        .selectExpr(*EVENT_COLUMNS)
    )


def build_weighted_events(linked_charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per linked charge, with the totals of the rows ``build_legacy_events`` would produce for it."""
    billing_totals = _count_instruments_by_type(
        payments, *[F.sum(name).alias(name) for name in ("net_paid", "penalties")]
    )
    weighted_gross = multiply("gross", "legacy_rows")
    return _with_legacy_row_count(linked_charges, billing_totals).withColumns(
        {
            "gross": weighted_gross,
            "settled": weighted_gross,
            "credits": multiply("credits", "legacy_rows"),
        }
    )


def add_fanout_counts(charges: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``slips`` and ``pixs`` counts of each row's ``billing_node``, and the resulting ``legacy_rows`` fan-out."""
    return _with_legacy_row_count(
        charges,
        _count_instruments_by_type(
            get_billing_edges(edges, "instrument_node", *INSTRUMENT_TYPES)
        ),
    )


def compute_overstatement(linked_charges: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute how much the duplicate rows overstated the billed value per generator, plant and month."""
    return (
        add_fanout_counts(linked_charges.filter(col("issue_month").isNotNull()), edges)
        .groupBy("generator", "plant", "accrual_month")
        .agg(
            *alias_columns(
                events=count("*"),
                max_legacy_rows=F.max("legacy_rows"),
                gross_once=F.sum("gross"),
                gross_repeated=F.sum(multiply("gross", "legacy_rows")),
            )
        )
        .withColumn("overstatement", subtract("gross_repeated", "gross_once"))
        .filter(col("overstatement") != 0)
    )


def _count_instruments_by_type(instrument_edges: DataFrame, *extra_aggs) -> DataFrame:
    slip_count, pix_count = (
        count_if(has_node_type("instrument_node", instrument_type))
        for instrument_type in INSTRUMENT_TYPES
    )
    return instrument_edges.groupBy("billing_node").agg(
        *alias_columns(slips=slip_count, pixs=pix_count), *extra_aggs
    )


def _with_legacy_row_count(df: DataFrame, instrument_counts: DataFrame) -> DataFrame:
    joined = skew_aware_join(df, instrument_counts, ["billing_node"]).fillna(
        0, ["slips", "pixs"]
    )
    return joined.withColumn(
        "legacy_rows", greatest("slips", lit(1)) + greatest("pixs", lit(1))
    )
