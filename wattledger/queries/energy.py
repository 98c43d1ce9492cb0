"""Reconciliations of customer energy, plant output and fee schedules, and the injection forecast."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.models.injection import forecast_injection
from wattledger.operators.sets import union_with_label
from wattledger.plans.books import Books
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, PLANT_KEY, PLANT_MONTH_KEY
from wattledger.profiling import energy, schedules
from wattledger.sources.entities import CUSTOMER_MONTHS, PLANT_MONTHS

DEFAULT_FORECAST_START = dt.date(2025, 4, 1)

_BALANCE_COLUMNS = ("opening_balance", "closing_balance")
_MOVEMENT_COLUMNS = (
    "churn",
    "credits_received",
    "credits_received_earlier",
    "credits_offset",
    "credits_offset_earlier",
)
_PRICE_COLUMNS = (
    "tariff",
    "customer_discount",
    "generator_discount",
    "unit_discount",
    "federal_tax",
    "state_tax",
)
_VALUE_COLUMNS = ("official_gross", "gross", "platform_fee", "adjustment")


def installation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each installation is present and whether it moved between plants, generators or utilities."""
    return energy.profile_installation_stability(
        _read_customer_months(spark, data_dir, *PLANT_KEY)
    )


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month's opening credit balances equal the previous month's closing balances."""
    return energy.balance_continuity(
        _read_customer_months(spark, data_dir, *_BALANCE_COLUMNS)
    )


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the customer months whose credit movements do not reconcile.

    Also registers the summary counts as the temporary view ``balance_rollforward_summary``. The function of the same
    name returns them directly.
    """
    rollforward_df = _build_balance_rollforward(spark, data_dir)
    energy.count_balance_outcomes(rollforward_df).createOrReplaceTempView(
        "balance_rollforward_summary"
    )
    return energy.rank_balance_discrepancies(rollforward_df)


def balance_rollforward_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reconciled, divergent, negative-offset and churn months."""
    return energy.count_balance_outcomes(_build_balance_rollforward(spark, data_dir))


def tariff_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer months whose gross amounts do not match those computed from their tariff.

    Also registers the summary counts as the temporary view ``tariff_reconciliation_summary``. The function of the same
    name returns them directly.
    """
    reconciliation_df = _build_tariff_reconciliation(spark, data_dir)
    energy.count_tariff_outcomes(reconciliation_df).createOrReplaceTempView(
        "tariff_reconciliation_summary"
    )
    return energy.find_tariff_mismatches(reconciliation_df)


def tariff_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer months that pass each of the four tariff checks."""
    return energy.count_tariff_outcomes(_build_tariff_reconciliation(spark, data_dir))


def exception_keyword_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free-text exceptions by keyword category, processing stage and status."""
    group_columns = ("etapa", "status")
    return energy.count_exception_categories(
        _read_customer_months(spark, data_dir, *group_columns, "credits", "exceptions"),
        group_columns,
    )


def generation_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's energy variances from contract to billing, without depending on finance data."""
    customers = _read_customer_months(
        spark, data_dir, *PLANT_KEY, "credits_received", "credits"
    )
    return energy.compute_generation_variance(
        Books.read(spark, data_dir).plants, customers
    )


def grid_fee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how each generator's grid fees shift from the operating month to the deduction month."""
    return energy.profile_grid_fees(Books.read(spark, data_dir).plants)


def band_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fee schedule for empty bands, gaps, overlaps, decreasing rates and inverted date ranges."""
    return schedules.band_integrity(Books.read(spark, data_dir).bands)


def schedule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fee schedules with overlapping validity periods for the same generator and utility."""
    return schedules.schedule_overlaps(Books.read(spark, data_dir).bands)


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer months and plant months that have zero, one or multiple valid fee schedules."""
    books = Books.read(spark, data_dir)
    facts = {
        "customer": books.trusted(CUSTOMER_MONTHS, *PLANT_MONTH_KEY),
        "plant": books.trusted(PLANT_MONTHS, *PLANT_MONTH_KEY),
    }
    return schedules.schedule_coverage(
        union_with_label(facts, "entity"), books.bands, by="entity"
    )


def rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each fee band into one row per month that it covers."""
    books = Books.read(spark, data_dir)
    return schedules.rate_calendar(
        books.bands, books.trusted(PLANT_MONTHS, "accrual_month")
    )


def plant_injection_forecast(
    spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Forecast injected energy for plant months on or after ``start``, training only on earlier months."""
    plants = Books.read(spark, data_dir).trusted(
        PLANT_MONTHS, "plant", "accrual_month", "injected", "contracted"
    )
    is_training = col("accrual_month") < lit(start)
    return forecast_injection(
        plants.filter(is_training),
        plants.filter(~is_training).withColumnRenamed("injected", "actual"),
    )


def _read_customer_months(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Books.read(spark, data_dir).trusted(
        CUSTOMER_MONTHS, *CUSTOMER_MONTH_KEY, *columns
    )


def _build_balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.roll_balances_forward(
        _read_customer_months(
            spark, data_dir, "credits", *_BALANCE_COLUMNS, *_MOVEMENT_COLUMNS
        )
    )


def _build_tariff_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.reconcile_tariffs(
        _read_customer_months(
            spark, data_dir, "credits", *_PRICE_COLUMNS, *_VALUE_COLUMNS
        )
    )
