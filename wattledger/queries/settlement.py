"""Queries for payment instruments, payment aging, customer settlement and the cash ledger."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.loads import get_trusted_table
from wattledger.plans import (
    audits,
    controls,
    instruments,
    receivables,
    settlement,
    tables,
)
from wattledger.plans.books import Books
from wattledger.plans.terms import DEFAULT_RUN_DATE
from wattledger.queries import open_output_edition
from wattledger.sources.entities import BILLINGS

DEFAULT_LEDGER_DATE = dt.date(2025, 8, 1)
DEFAULT_FIRST_MONTH = dt.date(2024, 7, 1)


def payment_instruments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load bank slips and Pix payments into one table, linked to their billings. Unmatched slips are quarantined."""
    instruments_df = Books.read(spark, data_dir).unified_instruments(
        *tables.INSTRUMENT_DETAILS
    )
    return get_trusted_table(
        open_output_edition(spark, output_dir), tables.INSTRUMENTS
    ).replace(instruments_df, strict)


def instrument_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bank slips, Pix payments and paid instruments per billing."""
    return Books.read(spark, data_dir).instrument_counts


def double_paid_billings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List billings with multiple paid instruments, and the overpayment to reconcile with the bank."""
    books = Books.read(spark, data_dir)
    return instruments.find_duplicate_payments(
        books.instruments("status", "payment_date", "paid_total"), books.receivables
    )


def payment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each billing's payment against its due date and the grace period."""
    return settlement.classify_payment_aging(Books.read(spark, data_dir).receivables)


def customer_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the settlement of every customer month and return it without the lineage columns."""
    table = get_trusted_table(open_output_edition(spark, output_dir), tables.SETTLEMENT)
    settlement_df = table.replace(
        Books.read(spark, data_dir).settlement_with_rejected, strict
    )
    return settlement_df.drop(*tables.SETTLEMENT_LINEAGE_SCHEMA.names)


def cash_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load each plant's receipts by accrual month, cash month and class. Receipts without a plant are quarantined."""
    ledger_df = settlement.book_cash(Books.read(spark, data_dir).settlement)
    return get_trusted_table(
        open_output_edition(spark, output_dir), tables.CASH_LEDGER
    ).replace(ledger_df, strict)


def aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the settlement by aging bucket."""
    return controls.summarize_aging(Books.read(spark, data_dir).settlement)


def accrual_cash_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each accrual month's amount by the cash month in which it was received."""
    return controls.accrual_cash_matrix(Books.read(spark, data_dir).settlement)


def check_settlement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every paid customer month is either on time or late, and that its two settled amounts reconcile."""
    return controls.find_settlement_split_violations(
        Books.read(spark, data_dir).settlement
    )


def check_ledger_rollup(
    spark: SparkSession, data_dir: str, ledger_date: dt.date = DEFAULT_LEDGER_DATE
) -> DataFrame:
    """Check that the cash ledger as of ``ledger_date`` still reconciles with the current settlement."""
    books = Books.read(spark, data_dir)
    return controls.find_ledger_mismatches(
        books.settlement, books.as_of(ledger_date).cash_ledger
    )


def top_overdue_installations(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank each generator's top ten installations by amount unpaid after the grace period."""
    return audits.rank_overdue_installations(
        Books.read(spark, data_dir).settlement, run_date
    )


def open_receivables(
    spark: SparkSession,
    data_dir: str,
    first_month: dt.date = DEFAULT_FIRST_MONTH,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Roll forward and age each generator's open receivables at every month end before the run date."""
    books = Books.read(spark, data_dir)
    billings_df = books.trusted(BILLINGS, "billing_id", "cancelled_at")
    last_month = run_date.replace(day=1) - dt.timedelta(days=1)
    return receivables.roll_forward(
        books.settlement, billings_df, first_month, last_month
    )
