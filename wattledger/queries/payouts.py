"""Plant performance, the payout report and supporting audits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.close import validate_payouts
from wattledger.jobs.loads import get_trusted_table
from wattledger.plans import audits, band_changes, payout, tables
from wattledger.plans.books import Books
from wattledger.plans.performance import (
    PERFORMANCE_METRICS,
    ROLLUP_AMOUNTS,
    ROLLUP_COUNTS,
)
from wattledger.plans.terms import DEFAULT_RUN_DATE, PLANT_MONTH_KEY
from wattledger.queries import open_output_edition
from wattledger.session import materialize

DEFAULT_FROZEN_DATE = dt.date(2025, 4, 1)


def plant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer energy and settlement per plant month, with its earliest close date."""
    return Books.read(spark, data_dir).rollup.selectExpr(
        *PLANT_MONTH_KEY, *ROLLUP_COUNTS, *ROLLUP_AMOUNTS, "close_date"
    )


def plant_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load the performance table and return the metrics that determine each plant month's band and close."""
    table = get_trusted_table(
        open_output_edition(spark, output_dir), tables.PERFORMANCE
    )
    return table.replace(Books.read(spark, data_dir, run_date).performance).select(
        *PLANT_MONTH_KEY, *PERFORMANCE_METRICS
    )


def band_coverage_check(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Check that exactly one fee band applies to every plant month."""
    return payout.find_band_violations(Books.read(spark, data_dir, run_date).banded)


def grid_fee_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each plant's grid fees by the month in which they are deducted from the payout."""
    return payout.sum_fee_deductions(Books.read(spark, data_dir).plants)


def payout_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Record the withheld plant months, then return the generator payout and platform share for each closed one."""
    return validate_payouts(
        Books.read(spark, data_dir, run_date),
        open_output_edition(spark, output_dir),
        strict,
    )


def generator_statements(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate the payout report by generator and month."""
    return payout.generator_statements(Books.read(spark, data_dir, run_date).payouts)


def plant_band_changes(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare performance across plants and closed months, with fee band changes and the headroom within each band."""
    return band_changes.compute_band_changes(
        Books.read(spark, data_dir, run_date).payouts
    )


def close_drift(
    spark: SparkSession,
    data_dir: str,
    frozen_on: dt.date = DEFAULT_FROZEN_DATE,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Find closes as of ``frozen_on`` that would change if recomputed with later payments and corrections."""
    books = Books.read(spark, data_dir, run_date)
    return audits.close_drift(books.as_of(frozen_on).payouts, books.payouts)


def value_outside_report(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report how much of each month's customer value the payout report covers, and why the rest is excluded."""
    books = Books.read(spark, data_dir, run_date)
    books.rollup = materialize(books.rollup, "rollup")
    return audits.value_outside_report(books.rollup, books.banded)


def undeducted_grid_fees(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the grid fees that are not deducted from any payout."""
    books = Books.read(spark, data_dir, run_date)
    return audits.find_undeducted_fees(books.plants, books.banded)
