"""Historical payout reports, which close a month at a calendar cutoff instead of after a grace period.

The cutoff is two months after the start of the report month. That month's events count as *current* if they occur
before the cutoff; events of earlier accrual months count as *prior* if they occur in the month before the cutoff.
Four versions are maintained to explain the differences between past statements:

========== ===================================================================================================
original   same as legacy, but integer division truncates performance when injected energy is below contracted
legacy     billings are duplicated per instrument, cents are truncated, and paid rows count at full gross value
corrected  legacy's calendar and joins, with one instrument per billing, exact cents and proration
candidate  the corrections applied to a single month, with actual issue months, one grid fee and one band
========== ===================================================================================================
"""

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_intersect,
    asc,
    col,
    collect_set,
    desc,
    explode,
    lit,
    when,
)

from wattledger.functions import alias_columns
from wattledger.functions.dates import month_start
from wattledger.functions.decimals import (
    add,
    float_ratio,
    multiply,
    zero_if_null,
    ratio,
    total,
    zero,
)
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.ranking import first_per_key
from wattledger.plans.instruments import get_billing_edges
from wattledger.plans.payout import join_bands, split_payout
from wattledger.plans.performance import RATIOS, eligible_energy
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, PLANT_KEY
from wattledger.session import materialize

# Matched exactly: charges with any other status or spelling are excluded from these reports.
REPORTED_STATUSES = ("paid", "waitingPayment")
CUTOFF_MONTHS = 2

REPORT_KEY = [*PLANT_KEY, "report_month"]
CASH_MEASURES = ("settled", "net_paid", "penalties", "credits")
_CURRENT_AND_PRIOR_COLUMNS = [
    f"{measure}_{period}"
    for measure in ("billed", *CASH_MEASURES)
    for period in ("current", "prior")
]

EVENT_COLUMNS = """
    charge_id billing_id billing_node installation accrual_month generator plant utility
    issue_month due_month cash_month gross credits charge_amount net_paid penalties settled
""".split()
REVENUE_COLUMNS = [
    *REPORT_KEY,
    *_CURRENT_AND_PRIOR_COLUMNS,
    "revenue",
    "penalties",
    "credits_paid",
]
REPORT_COLUMNS = """
    generator plant utility report_month billed_current billed_prior settled_current settled_prior
    net_paid_current net_paid_prior penalties_current penalties_prior revenue penalties performance rate
    payout_before_fee grid_fee generator_payout platform_penalties generator_penalties platform_share
""".split()


@dataclass(frozen=True)
class CutoffReport:
    """A cutoff report and its intermediate DataFrames, for tracing how each value was derived."""

    events: DataFrame
    revenue: DataFrame
    fees: DataFrame
    ratings: DataFrame
    report: DataFrame

    def register(self, prefix: str) -> "CutoffReport":
        """Register each step's DataFrame as the temporary view ``<prefix>_<step>``."""
        for step in fields(self):
            getattr(self, step.name).createOrReplaceTempView(f"{prefix}_{step.name}")
        return self


def link_charges(
    charges: DataFrame, edges: DataFrame, billings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each open or paid charge to its customer month and, through the graph edges, to its billings."""
    charges = charges.filter(col("status").isin(*REPORTED_STATUSES)).select(
        "charge_id",
        *CUSTOMER_MONTH_KEY,
        *alias_columns(
            charge_node="source",
            charge_amount="amount",
            cash_month=month_start("payment_date"),
        ),
    )
    billings = billings.select(
        "billing_id",
        *alias_columns(
            billing_node="source",
            issue_month=month_start("create_at"),
            due_month=month_start("due_date"),
        ),
    )
    linked_charges = charges.join(
        get_billing_edges(edges, "charge_node", "charge"), "charge_node"
    ).join(billings, "billing_node")
    return skew_aware_join(linked_charges, customers, CUSTOMER_MONTH_KEY, "inner")


def build_payment_events(
    linked_charges: DataFrame, selected_instruments: DataFrame
) -> DataFrame:
    """Join each linked charge to the payment of its billing's selected instrument, and prorate the gross value."""
    joined = skew_aware_join(
        linked_charges,
        selected_instruments.select("billing_node", "net_paid", "penalties"),
        ["billing_node"],
    )
    return joined.withColumn(
        "settled", multiply("gross", ratio("net_paid", "charge_amount"))
    ).selectExpr(*EVENT_COLUMNS)


def monthly_cells(events: DataFrame) -> DataFrame:
    """Aggregate events by plant and accrual, issue and cash month. The result is materialized because reports reuse it."""
    grouped = events.groupBy(
        *PLANT_KEY,
        month_start("accrual_month").alias("accrual_month"),
        "issue_month",
        "cash_month",
    )
    return materialize(
        grouped.agg(*[F.sum(name).alias(name) for name in ("gross", *CASH_MEASURES)]),
        "cutoff-cells",
    )


def sum_revenue(
    monthly_totals: DataFrame, report_month: dt.date | None = None
) -> DataFrame:
    """Aggregate the monthly totals by plant and report month.

    Covers ``report_month`` if given, otherwise every month whose cutoff falls on an observed accrual month. A row
    contributes to at most three report months, so it is exploded to those instead of cross joined with the calendar.
    """
    if report_month:
        calendar = array(lit(report_month))
    else:
        # Dates have four-digit years, which bounds this set at 120,000 months.
        calendar = monthly_totals.agg(
            collect_set(add_months("accrual_month", -CUTOFF_MONTHS))
        ).scalar()

    recovery_months = [
        add_months(month, 1 - CUTOFF_MONTHS) for month in ("issue_month", "cash_month")
    ]
    postings = monthly_totals.withColumn(
        "months", array_intersect(array("accrual_month", *recovery_months), calendar)
    )
    # Keep each plant in the report from its first month onward, including months with no activity.
    placeholders = (
        monthly_totals.groupBy(*PLANT_KEY)
        .agg(F.min("accrual_month").alias("accrual_month"))
        .withColumn("months", calendar)
    )
    exploded = (
        postings.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("report_month", explode("months"))
        .filter(col("accrual_month") <= col("report_month"))
    )

    agg_exprs = _sum_current_and_prior("billed", "gross", "issue_month")
    for measure in CASH_MEASURES:
        agg_exprs += _sum_current_and_prior(measure, measure, "cash_month")
    ever_issued = (col("accrual_month") == col("report_month")) & col(
        "issue_month"
    ).isNotNull()
    return (
        exploded.groupBy(*REPORT_KEY)
        .agg(*agg_exprs, total("gross", where=ever_issued).alias("billed_ever"))
        .withColumns(
            {
                "revenue": add("settled_current", "settled_prior"),
                "penalties": add("penalties_current", "penalties_prior"),
                "credits_paid": add("credits_current", "credits_prior"),
            }
        )
    )


def build_single_month_report(
    events: DataFrame,
    revenue: DataFrame,
    plants: DataFrame,
    bands: DataFrame,
    report_month: dt.date,
) -> CutoffReport:
    """Build the candidate report for plants whose accrual and fee months both equal ``report_month``, with one band each."""
    revenue = revenue.filter(col("report_month") == lit(report_month))
    plants = plants.filter(
        (col("accrual_month") == lit(report_month))
        & (col("fee_month") == lit(report_month))
    )
    fees = plants.select("plant", "grid_fee")
    plant_performance = plants.join(
        revenue.select(*REPORT_KEY, "credits_paid"), PLANT_KEY
    ).withColumn("performance", _performance_ratio())
    latest_band_order = [desc("valid_from"), desc("band_min"), asc("schedule_id")]
    ratings = first_per_key(
        join_bands(plant_performance, bands, "report_month", "inner"),
        PLANT_KEY,
        latest_band_order,
    ).select(*PLANT_KEY, "performance", "rate")
    joined = (
        revenue.filter(col("generator").isNotNull())
        .join(fees, "plant")
        .join(ratings, PLANT_KEY, "left")
    )
    return CutoffReport(
        events, revenue, fees, ratings, split_payout(joined).selectExpr(*REPORT_COLUMNS)
    )


def build_all_months_report(
    events: DataFrame,
    revenue: DataFrame,
    plants: DataFrame,
    bands: DataFrame,
    integer_division: bool = False,
) -> CutoffReport:
    """Build the original, legacy or corrected report, depending on the events and on ``integer_division``.

    These versions join fees and ratings on plant and month only and keep every matching band, so rows can be
    duplicated. Billed amounts count toward their accrual month regardless of when they were issued.
    """
    join_keys = ["plant", "report_month"]
    revenue = revenue.withColumns(
        {"billed_current": col("billed_ever"), "billed_prior": zero()}
    )
    fees = plants.groupBy("plant", col("fee_month").alias("report_month")).agg(
        F.sum("grid_fee").alias("grid_fee")
    )
    plant_performance = (
        plants.withColumnRenamed("accrual_month", "report_month")
        .join(revenue.select(*join_keys, "credits_paid"), join_keys)
        .withColumn("performance", _performance_ratio(integer_division))
    )
    ratings = join_bands(plant_performance, bands, "report_month", "inner").select(
        *join_keys, "performance", "rate"
    )
    joined = (
        revenue.filter(col("generator").isNotNull())
        .join(fees, join_keys)
        .join(ratings, join_keys, "left")
    )
    return CutoffReport(
        events, revenue, fees, ratings, split_payout(joined).selectExpr(*REPORT_COLUMNS)
    )


def compute_energy_ratios(
    plants: DataFrame, customers: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Compute the six ratios from contracted energy to paid credits, per plant record and matching revenue row.

    As in the reports, customers and revenue are joined on plant and month only. Missing values stay null.
    """
    join_keys = ["plant", "accrual_month"]
    customer_credits = customers.groupBy(*join_keys).agg(
        *[F.sum(name).alias(name) for name in ("credits_received", "credits")]
    )
    paid_credits = revenue.select(
        "plant",
        *alias_columns(
            accrual_month="report_month",
            revenue_generator="generator",
            revenue_utility="utility",
        ),
        *alias_columns(credits_on_time="credits_paid"),
    )
    joined = plants.withColumn("eligible", eligible_energy()).join(
        customer_credits, join_keys, "left"
    )
    return joined.join(paid_credits, join_keys, "left").select(
        *(
            *PLANT_KEY,
            *alias_columns(report_month="accrual_month"),
            "revenue_generator",
            "revenue_utility",
        ),
        *("injected", "contracted", "generated", "eligible"),
        *alias_columns(
            received="credits_received",
            billed="credits",
            credits_paid="credits_on_time",
        ),
        *[float_ratio(*operands).alias(name) for name, operands in RATIOS.items()],
    )


def _performance_ratio(integer_division: bool = False) -> Column:
    exact_ratio = float_ratio(zero_if_null("credits_paid"), eligible_energy())
    if not integer_division:
        return exact_ratio
    # The source system stores injected energy as an integer, so dividing by it truncates the result.
    return when(
        col("injected") < col("contracted"), exact_ratio - exact_ratio % 1
    ).otherwise(exact_ratio)


def _sum_current_and_prior(
    prefix: str, measure: str, event_month_col: str
) -> list[Column]:
    last_month = add_months("report_month", CUTOFF_MONTHS - 1)
    is_current = col("accrual_month") == col("report_month")
    return [
        total(measure, where=is_current & (col(event_month_col) <= last_month)).alias(
            f"{prefix}_current"
        ),
        total(measure, where=~is_current & (col(event_month_col) == last_month)).alias(
            f"{prefix}_prior"
        ),
    ]
