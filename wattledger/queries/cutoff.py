"""Calendar cut-off reports and the diagnostics that explain their differences.

Each report also registers its intermediate results as temporary views, such as ``cutoff_legacy_revenue`` and
``cutoff_legacy_ratings``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit

from wattledger.functions.decimals import truncate_to_units
from wattledger.operators.sets import symmetric_difference
from wattledger.plans import audits, cutoff, legacy
from wattledger.plans.books import Books
from wattledger.plans.instruments import get_billing_edges
from wattledger.plans.terms import DEFAULT_REPORT_MONTH, DEFAULT_RUN_DATE
from wattledger.session import run_concurrently, materialize
from wattledger.sources.entities import CUSTOMER_MONTHS

COMPARED_MEASURES = {
    "billed": "billed_current",
    "settled": "settled_current",
    "penalties": "penalties_current",
    "payout": "generator_payout",
}


def select_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one payment instrument per billing so that reissued instruments are not double counted."""
    return Books.read(spark, data_dir).selected_instruments


def cutoff_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each open or paid charge to its customer, its billings and their selected instrument."""
    return Books.read(spark, data_dir).cutoff_events


def legacy_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy report's payment rows, including its double counting and truncated cents."""
    books = Books.read(spark, data_dir)
    books.edges = materialize(books.edges, "edges")
    join_inputs = (books.linked_charges, books.legacy_payments)
    return legacy.build_legacy_events(
        *run_concurrently(spark, lambda df: materialize(df, "legacy-side"), join_inputs)
    )


def cutoff_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each plant's billed and settled amounts per report month, split into current and prior months."""
    return cutoff.sum_revenue(Books.read(spark, data_dir).cutoff_cells).selectExpr(
        *cutoff.REVENUE_COLUMNS
    )


def cutoff_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corrected cut-off report's six energy ratios for every plant record."""
    books = Books.read(spark, data_dir)
    customers = books.trusted(
        CUSTOMER_MONTHS, "plant", "accrual_month", "credits_received", "credits"
    )
    return cutoff.compute_energy_ratios(
        books.plants, customers, cutoff.sum_revenue(books.cutoff_cells)
    )


def cutoff_report_candidate(
    spark: SparkSession, data_dir: str, report_month: dt.date = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Build the cut-off report for one month, with one instrument per billing, exact cents and a single band."""
    books = Books.read(spark, data_dir)
    # Later months cannot affect the report. Spark pushes this filter below the joins, to the charges and customers.
    books.cutoff_events = books.cutoff_events.filter(
        col("accrual_month") <= last_day(lit(report_month))
    )
    return _build_candidate_report(books, report_month)


def cutoff_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cut-off report for all months, with the legacy joins but corrected instruments, cents and proration."""
    return _build_corrected_report(Books.read(spark, data_dir))


def cutoff_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cut-off report with its known bugs, as the baseline for comparisons."""
    return _build_legacy_report(Books.read(spark, data_dir))


def cutoff_report_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the source system's report, whose integer division assigns plants to the wrong band."""
    return _build_legacy_report(Books.read(spark, data_dir), integer_division=True)


def fanout_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each charge fans out to in the legacy report, using only the edge table."""
    edges = Books.read(spark, data_dir).edges
    return legacy.add_fanout_counts(
        get_billing_edges(edges, "charge_node", "charge"), edges
    )


def fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much instrument join fan-out overstates the billed amount per plant and month."""
    books = Books.read(spark, data_dir)
    return legacy.compute_overstatement(books.linked_charges, books.edges)


def compare_cutoff_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy and corrected reports side by side."""
    books = Books.read(spark, data_dir)
    books.linked_charges = materialize(books.linked_charges, "linked-charges")
    legacy_df, corrected_df = run_concurrently(
        spark,
        lambda build_report: build_report(books),
        (_build_legacy_report, _build_corrected_report),
    )
    reports = {"legacy": legacy_df, "corrected": corrected_df}
    return audits.compare_reports(
        reports, cutoff.REPORT_KEY, COMPARED_MEASURES, shown=["performance"]
    )


def legacy_payout_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between the original and corrected payouts by fixing one report bug at a time."""
    books = Books.read(spark, data_dir)
    books.linked_charges = materialize(books.linked_charges, "linked-charges")
    corrected_df = materialize(books.cutoff_events, "cutoff-events")
    prorated_df = corrected_df.withColumn("penalties", truncate_to_units("penalties"))
    events = {
        "legacy": legacy.build_weighted_events(
            books.linked_charges, books.legacy_payments
        ),
        "single": prorated_df.withColumn("settled", col("gross")),
        "prorated": prorated_df,
        "corrected": corrected_df,
    }
    monthly_totals = dict(
        zip(
            events,
            run_concurrently(spark, cutoff.monthly_cells, events.values()),
            strict=True,
        )
    )

    def build_report(stage, integer_division=False):
        revenue = cutoff.sum_revenue(monthly_totals[stage])
        return cutoff.build_all_months_report(
            events[stage], revenue, books.plants, books.bands, integer_division
        ).report

    stage_reports = {"original": build_report("legacy", integer_division=True)} | {
        stage: build_report(stage) for stage in events
    }
    effect_columns = (
        "division_effect",
        "fanout_effect",
        "proration_effect",
        "cents_effect",
    )
    return audits.build_payout_bridge(stage_reports, cutoff.REPORT_KEY, effect_columns)


def report_parity_diff(
    spark: SparkSession, data_dir: str, report_month: dt.date = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Return the symmetric difference of the corrected and candidate reports for one month."""
    books = Books.read(spark, data_dir)
    corrected_df = _build_corrected_report(books).filter(
        col("report_month") == lit(report_month)
    )
    return symmetric_difference(
        corrected_df,
        _build_candidate_report(books, report_month),
        ("corrected_only", "candidate_only"),
    )


def compare_cutoff_with_close(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each month's payouts when closing after the grace window versus at the cut-off."""
    books = Books.read(spark, data_dir, run_date)
    return audits.compare_cutoff_to_close(books.payouts, _build_corrected_report(books))


def _build_candidate_report(books: Books, report_month: dt.date) -> DataFrame:
    revenue = cutoff.sum_revenue(books.cutoff_cells, report_month)
    steps = cutoff.build_single_month_report(
        books.cutoff_events, revenue, books.plants, books.bands, report_month
    )
    return steps.register("cutoff_candidate").report


def _build_corrected_report(books: Books) -> DataFrame:
    revenue = cutoff.sum_revenue(books.cutoff_cells)
    steps = cutoff.build_all_months_report(
        books.cutoff_events, revenue, books.plants, books.bands
    )
    return steps.register("cutoff_corrected").report


def _build_legacy_report(books: Books, integer_division: bool = False) -> DataFrame:
    events = legacy.build_weighted_events(books.linked_charges, books.legacy_payments)
    revenue = cutoff.sum_revenue(cutoff.monthly_cells(events))
    steps = cutoff.build_all_months_report(
        events, revenue, books.plants, books.bands, integer_division
    )
    return steps.register(
        "cutoff_original" if integer_division else "cutoff_legacy"
    ).report
