"""The full data model, built lazily over one set of raw tables."""

import datetime as dt
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.operators.normalize import Entity
from wattledger.plans import (
    cutoff,
    instruments,
    legacy,
    payout,
    performance,
    settlement,
    tables,
)
from wattledger.plans.terms import (
    CUSTOMER_MONTH_KEY,
    DEFAULT_RUN_DATE,
    GRACE_DAYS,
    PLANT_KEY,
    end_of_day,
)
from wattledger.plans.vocabulary import get_column_mapping
from wattledger.schemas import INGESTED_AT
from wattledger.sources import entities
from wattledger.sources.raw import read_input

PAID_AMOUNTS = ("paid_total", "paid_interest", "paid_fine")
AGING_INPUTS = (
    "billing_id",
    "amount",
    "status",
    "create_at",
    "due_date",
    "original_due_date",
    "billing_payment_date",
)
# The columns of each entity that the settlement reads.
SETTLEMENT_INPUTS = {
    entities.CUSTOMER_MONTHS: (
        *CUSTOMER_MONTH_KEY,
        *PLANT_KEY,
        "credits_received",
        "credits",
        "official_gross",
        "gross",
    ),
    entities.CHARGES: (
        *CUSTOMER_MONTH_KEY,
        "charge_id",
        "billing_id",
        "place_id",
        "amount",
        "status",
        "create_at",
    ),
    entities.BILLINGS: (*AGING_INPUTS, *PAID_AMOUNTS),
}


class Books:
    """Exposes every trusted and derived table as a DataFrame with business column names.

    Each table is a lazy query plan over the raw rows, so Spark reads only the sources and columns that a report needs.
    ``versions`` returns the cleaned rows of an entity, before deduplication.
    """

    def __init__(
        self,
        versions: Callable[[Entity], DataFrame],
        run_date: dt.date = DEFAULT_RUN_DATE,
        grace_days: int = GRACE_DAYS,
    ):
        self.versions = cache(versions)
        self.run_date = run_date
        self.grace_days = grace_days

    @staticmethod
    def read(
        spark: SparkSession,
        data_dir: str,
        run_date: dt.date = DEFAULT_RUN_DATE,
        grace_days: int = GRACE_DAYS,
    ) -> "Books":
        """Build the model from the raw tables in an input directory."""

        def read_versions(entity):
            return entity.clean_compactly(read_input(spark, data_dir, entity.raw_name))

        return Books(read_versions, run_date, grace_days)

    def as_of(self, as_of_date: dt.date) -> "Books":
        """Return a point-in-time view that includes only the rows ingested by the end of the given UTC day."""
        is_ingested = col(INGESTED_AT) < lit(end_of_day(as_of_date))
        return Books(
            lambda entity: self.versions(entity).filter(is_ingested),
            as_of_date,
            self.grace_days,
        )

    def trusted(self, entity: Entity, *columns: str) -> DataFrame:
        """Return an entity's latest, complete records. Selecting columns lets deduplication prune the others."""
        column_mapping = get_column_mapping(entity)
        columns = columns or tuple(column_mapping)
        return self._trusted_rows(
            entity, [column_mapping[name] for name in columns]
        ).toDF(*columns)

    def _trusted_rows(self, entity: Entity, source_columns: list[str]) -> DataFrame:
        return entity.trusted(self.versions(entity), source_columns)

    @cached_property
    def plants(self) -> DataFrame:
        """The plant records, one per plant and month."""
        return self.trusted(entities.PLANT_MONTHS)

    @cached_property
    def bands(self) -> DataFrame:
        """The fee bands."""
        return self.trusted(entities.RATE_BANDS)

    @cached_property
    def edges(self) -> DataFrame:
        """The distinct edges of the finance graph."""
        return self.trusted(entities.EDGES, "source", "target")

    @cached_property
    def receivables(self) -> DataFrame:
        """The billings, with their payment columns."""
        return self.trusted(
            entities.BILLINGS,
            *SETTLEMENT_INPUTS[entities.BILLINGS],
            "place_id",
            INGESTED_AT
        )

    def unified_instruments(self, *columns: str) -> DataFrame:
        """Union bank slips and instant payments with the given shared columns, including slips without a billing."""
        bank_slips_df = self.trusted(
            entities.BANK_SLIPS, "bank_slip_id", "source", *columns
        )
        instant_payments_df = self.trusted(
            entities.INSTANT_PAYMENTS, "pix_id", "source", "billing_id", *columns
        )
        # Duplicate edges cannot change a slip's maximum parent ID, so they need no deduplication.
        return instruments.union_instruments(
            bank_slips_df, instant_payments_df, self.versions(entities.EDGES)
        )

    def instruments(self, *columns: str) -> DataFrame:
        """Return the bank slips and instant payments that are linked to a billing."""
        return self.unified_instruments(*columns).filter(col("billing_id").isNotNull())

    @cached_property
    def instrument_counts(self) -> DataFrame:
        """The number of payment instruments per billing."""
        return instruments.count_instruments(self.instruments("status", INGESTED_AT))

    @cached_property
    def settlement(self) -> DataFrame:
        """The settlement of each customer month, excluding rejected rows."""
        return self.settlement_with_rejected.filter(tables.SETTLEMENT.is_complete())

    @cached_property
    def settlement_with_rejected(self) -> DataFrame:
        """The settlement including out-of-range rows, which block their plant months from being reported."""
        customers_df = self.trusted(
            entities.CUSTOMER_MONTHS,
            *SETTLEMENT_INPUTS[entities.CUSTOMER_MONTHS],
            INGESTED_AT
        )
        charges_df = self.trusted(
            entities.CHARGES, *SETTLEMENT_INPUTS[entities.CHARGES], INGESTED_AT
        )
        return settlement.settle_customers(
            customers_df,
            charges_df,
            self.receivables,
            self.instrument_counts,
            self.grace_days,
        )

    @cached_property
    def cash_ledger(self) -> DataFrame:
        """The cash receipts of every plant with a complete key."""
        return settlement.book_cash(self.settlement).filter(
            tables.CASH_LEDGER.is_complete()
        )

    @cached_property
    def rollup(self) -> DataFrame:
        """The settlement totals per plant month, whether or not the plant has a record."""
        return performance.roll_up_plants(self.settlement_with_rejected)

    @cached_property
    def performance(self) -> DataFrame:
        """The performance of every plant record as of the run date."""
        return performance.compute_performance(self.plants, self.rollup, self.run_date)

    @cached_property
    def banded(self) -> DataFrame:
        """The performance rows with their fee band."""
        return payout.assign_bands(self.performance, self.bands)

    @cached_property
    def payouts(self) -> DataFrame:
        """The payout report as of the run date."""
        return payout.build_payout_report(self.banded, self.plants, self.grace_days)

    @cached_property
    def graph_instruments(self) -> DataFrame:
        """The bank slips and instant payments as nodes of the finance graph."""
        columns = (
            "source",
            "status",
            "create_at",
            "payment_date",
            *PAID_AMOUNTS,
            INGESTED_AT,
        )
        return instruments.graph_instruments(
            self.trusted(entities.BANK_SLIPS, "bank_slip_id", *columns),
            self.trusted(entities.INSTANT_PAYMENTS, "pix_id", *columns),
        )

    @cached_property
    def selected_instruments(self) -> DataFrame:
        """The single payment instrument selected for each billing node."""
        return instruments.select_instrument(self.graph_instruments, self.edges)

    @cached_property
    def linked_charges(self) -> DataFrame:
        """The charges used by the cut-off reports, joined to their customer and billing."""
        charge_cols = ("charge_id", "source", "status", "amount", "payment_date")
        return cutoff.link_charges(
            self.trusted(entities.CHARGES, *CUSTOMER_MONTH_KEY, *charge_cols),
            self.edges,
            self.trusted(
                entities.BILLINGS, "billing_id", "source", "create_at", "due_date"
            ),
            self.trusted(
                entities.CUSTOMER_MONTHS,
                *CUSTOMER_MONTH_KEY,
                *PLANT_KEY,
                "gross",
                "credits"
            ),
        )

    @cached_property
    def cutoff_events(self) -> DataFrame:
        """The payment events of the corrected and candidate cut-off reports."""
        return cutoff.build_payment_events(
            self.linked_charges, self.selected_instruments
        )

    @cached_property
    def cutoff_cells(self) -> DataFrame:
        """The cut-off events aggregated by plant and combination of months."""
        return cutoff.monthly_cells(self.cutoff_events)

    @cached_property
    def legacy_payments(self) -> DataFrame:
        """All payment instruments of each billing, as read by the legacy report."""
        return legacy.build_truncated_payments(self.graph_instruments, self.edges)
