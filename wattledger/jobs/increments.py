"""Incremental close: start from the previous close and recompute only what newly loaded rows can affect.

Each table passes its ``TableChanges`` downstream: the before and after images of the changed rows. Both supply keys for
the next table, so moving a charge to another month also recomputes settlement for its original month. Only changed
partitions are rewritten, and tables partitioned by accrual month are read only for the affected months.
"""

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, lit

from wattledger.functions import alias_columns
from wattledger.functions.decimals import zero_if_null
from wattledger.jobs.close import (
    PendingCloses,
    PublishedBooks,
    register_presentation_view,
    get_refined_table,
)
from wattledger.jobs.loads import (
    build_change_log,
    get_entity_table,
    stage_increment,
    get_trusted_table,
)
from wattledger.operators.joins import null_safe_semi_join, null_safe_anti_join
from wattledger.operators.normalize import Entity
from wattledger.operators.sets import union_all
from wattledger.plans import tables
from wattledger.plans.closes import is_frozen, rename_to_report_columns
from wattledger.plans.instruments import count_instruments, get_slip_billing_links
from wattledger.plans.performance import PERFORMANCE_METRICS, is_closed
from wattledger.plans.reach import (
    BILLING,
    NODE,
    rename_to_business_columns,
    get_distinct_keys,
    filter_by_keys,
)
from wattledger.plans.settlement import LEDGER_KEY, book_cash, unbooked_receipts
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, GRACE_DAYS, PLANT_MONTH_KEY
from wattledger.session import run_concurrently, materialize
from wattledger.sinks.editions import Edition, retry_on_conflict
from wattledger.sinks.tables import MONTHLY, TableChanges, TableSpec
from wattledger.sources.entities import (
    BANK_SLIPS,
    BILLINGS,
    CHARGES,
    CUSTOMER_MONTHS,
    EDGES,
    ENTITIES,
    INSTANT_PAYMENTS,
    PLANT_MONTHS,
)

_REPORT_COLUMNS = "installations credits_on_time gross settled_on_time settled_late penalties performance close_date closed"


def run_incremental_close(
    spark: SparkSession,
    increment: Callable[[Entity], DataFrame],
    output_dir: str,
    run_date: dt.date,
    strict: bool = False,
) -> DataFrame:
    """Apply each entity's new raw rows to the trusted tables and the close table in ``output_dir``.

    The resulting tables match a full close over all rows, and are published atomically. A failed run is safe to
    retry, write conflicts are retried automatically, and reapplying the same rows is a no-op.

    Returns one row per plant month present before or after the run, with its ``action``, its new metrics, and whether
    its close was published ``earlier``, ``now`` or not at all.
    """
    report = retry_on_conflict(
        lambda: _IncrementalCloseAttempt(
            Edition(spark, output_dir), run_date, strict
        ).run(increment)
    )
    register_presentation_view(spark, output_dir)
    return report


class _IncrementalCloseAttempt:
    """A single attempt at an incremental close against one edition."""

    def __init__(self, edition: Edition, run_date: dt.date, strict: bool):
        self._edition = edition
        self._run_date = run_date
        self._strict = strict
        self._grace_days = edition.terms.get("grace_days", GRACE_DAYS)
        self._entities = {
            entity: get_entity_table(edition, entity) for entity in ENTITIES
        }

    def run(self, increment: Callable[[Entity], DataFrame]) -> DataFrame:
        """Stage all tables in dependency order, publish them, and return the report."""
        edition = self._edition
        existing_closes = get_refined_table(edition, tables.CLOSES).read()

        def merge_entity(entity: Entity) -> tuple[Entity, DataFrame]:
            changes = stage_increment(edition, entity, increment(entity), self._strict)
            return entity, rename_to_business_columns(entity, changes.rows)

        changed_rows = dict(run_concurrently(edition.spark, merge_entity, ENTITIES))
        instrument_changes = self._link_instruments(changed_rows)
        settlement_changes = self._settle(changed_rows, instrument_changes)
        performance_changes = self._roll_up(
            get_distinct_keys(
                PLANT_MONTH_KEY, settlement_changes.rows, changed_rows[PLANT_MONTHS]
            )
        )
        pending = PendingCloses(
            PublishedBooks.of(edition, self._run_date), self._strict
        )
        pending.stage_withheld(edition)
        new_closes = pending.stage_additions(edition)
        edition.publish(grace_days=self._grace_days, run_date=str(self._run_date))
        return self._report(performance_changes, existing_closes, new_closes)

    def _link_instruments(
        self, changed_rows: Mapping[Entity, DataFrame]
    ) -> TableChanges:
        """Link changed slips and transfers, and slips with a new billing edge, to their billings."""
        slips = self._entities[BANK_SLIPS].read()
        transfers = self._entities[INSTANT_PAYMENTS].read()
        relinked_slips = null_safe_semi_join(
            slips, get_slip_billing_links(changed_rows[EDGES]).select(*NODE).distinct()
        )
        slip_ids = get_distinct_keys(
            BANK_SLIPS.key, changed_rows[BANK_SLIPS], relinked_slips
        )
        transfer_ids = changed_rows[INSTANT_PAYMENTS].select(*INSTANT_PAYMENTS.key)
        slips = null_safe_semi_join(slips, slip_ids)
        edges = null_safe_semi_join(
            self._entities[EDGES].read(), get_distinct_keys(NODE, slips).toDF("target")
        )
        books = self._books(
            {
                BANK_SLIPS: slips,
                INSTANT_PAYMENTS: null_safe_semi_join(transfers, transfer_ids),
                EDGES: edges,
            }
        )

        instrument_keys = slip_ids.select(
            lit("boleto"), col("bank_slip_id").cast("string")
        )
        instrument_keys = instrument_keys.union(
            transfer_ids.select(lit("pix"), "pix_id")
        ).toDF(*tables.INSTRUMENT_KEY)
        return self._restate(
            tables.INSTRUMENTS,
            instrument_keys,
            books.unified_instruments(*tables.INSTRUMENT_DETAILS),
        )

    def _settle(
        self, changed_rows: Mapping[Entity, DataFrame], instruments: TableChanges
    ) -> TableChanges:
        """Recompute settlement for customer months whose own row, charges, billings or instruments changed."""
        changed_billing_keys = get_distinct_keys(
            BILLING, changed_rows[BILLINGS], instruments.rows
        )
        charges = rename_to_business_columns(
            CHARGES,
            null_safe_semi_join(self._entities[CHARGES].read(), changed_billing_keys),
        )
        affected_keys = get_distinct_keys(
            CUSTOMER_MONTH_KEY,
            changed_rows[CUSTOMER_MONTHS],
            changed_rows[CHARGES],
            charges,
        )
        months = _collect_accrual_months(affected_keys)
        rows = {
            e: filter_by_keys(e, self._entities[e].read(months), affected_keys)
            for e in (CUSTOMER_MONTHS, CHARGES)
        }
        billing_keys = get_distinct_keys(BILLING, rows[CHARGES])
        books = self._books(
            rows
            | {
                BILLINGS: null_safe_semi_join(
                    self._entities[BILLINGS].read(), billing_keys
                )
            }
        )
        billing_instruments = null_safe_semi_join(
            get_trusted_table(self._edition, tables.INSTRUMENTS).read(), billing_keys
        )
        books.instrument_counts = count_instruments(billing_instruments)
        return self._restate(
            tables.SETTLEMENT,
            affected_keys,
            books.settlement_with_rejected,
            months=months,
        )

    def _roll_up(self, keys: DataFrame) -> TableChanges:
        """Re-aggregate the given plant months, refresh the ``closed`` flag of the rest, and return the performance changes."""
        months = _collect_accrual_months(keys)
        books = self._books(
            {
                PLANT_MONTHS: filter_by_keys(
                    PLANT_MONTHS, self._entities[PLANT_MONTHS].read(months), keys
                )
            }
        )
        settlement_df = get_trusted_table(
            self._edition, tables.SETTLEMENT
        ).read_with_rejected(months)
        books.settlement_with_rejected = null_safe_semi_join(settlement_df, keys)

        def stage_performance() -> TableChanges:
            existing_df = get_trusted_table(
                self._edition, tables.PERFORMANCE
            ).read_with_rejected()
            stale_df = null_safe_anti_join(
                existing_df.filter(col("closed") != is_closed(self._run_date)), keys
            )
            refreshed_df = materialize(
                stale_df.withColumn("closed", ~col("closed")), "matured"
            )
            rows = tables.PERFORMANCE.conform(books.performance).union(refreshed_df)
            return self._restate(
                tables.PERFORMANCE,
                keys.union(refreshed_df.select(*PLANT_MONTH_KEY)),
                rows,
            )

        def stage_ledger() -> TableChanges:
            return self._restate(
                tables.CASH_LEDGER, keys, book_cash(books.settlement), LEDGER_KEY
            )

        def stage_unbooked() -> TableChanges:
            return self._restate(
                tables.UNBOOKED_RECEIPTS,
                keys,
                unbooked_receipts(books.settlement),
                CUSTOMER_MONTH_KEY,
            )

        return run_concurrently(
            self._edition.spark,
            lambda step: step(),
            [stage_performance, stage_ledger, stage_unbooked],
        )[0]

    def _restate(
        self,
        spec: TableSpec,
        scope: DataFrame,
        rows: DataFrame,
        key: list[str] | None = None,
        months: set[str] | None = None,
    ) -> TableChanges:
        """Replace the table's rows that match ``scope`` with ``rows``. ``key`` defaults to the columns of ``scope``."""
        table = get_trusted_table(self._edition, spec)
        existing_df = null_safe_semi_join(table.read_with_rejected(months), scope)
        return table.stage_change(existing_df, rows, key or scope.columns, self._strict)

    def _books(self, rows: Mapping[Entity, DataFrame]) -> PublishedBooks:
        return PublishedBooks(rows.get, self._run_date, self._grace_days)

    def _report(
        self, changes: TableChanges, existing_closes: DataFrame, new_closes: DataFrame
    ) -> DataFrame:
        table = get_trusted_table(self._edition, tables.PERFORMANCE)
        outcome_dfs = [
            get_trusted_table(self._edition, tables.CASH_LEDGER)
            .read()
            .select(*PLANT_MONTH_KEY, "settled"),
            rename_to_report_columns(existing_closes.filter(is_frozen())).select(
                *PLANT_MONTH_KEY, lit("earlier").alias("when")
            ),
            rename_to_report_columns(new_closes).select(
                *PLANT_MONTH_KEY, lit("now").alias("when"), "generator_payout"
            ),
        ]
        agg_exprs = alias_columns(
            settled=F.sum("settled"),
            when=F.max("when"),
            generator_payout=F.max("generator_payout"),
        )
        outcomes = union_all(outcome_dfs).groupBy(*PLANT_MONTH_KEY).agg(*agg_exprs)
        rows = build_change_log(
            table, changes, PLANT_MONTH_KEY, PERFORMANCE_METRICS
        ).join(outcomes, PLANT_MONTH_KEY, "left")
        return rows.select(
            *(
                *PLANT_MONTH_KEY,
                "action",
                *[f"new.{name}" for name in _REPORT_COLUMNS.split()],
            ),
            *alias_columns(
                ledger_settled=zero_if_null("settled"),
                publication=coalesce("when", lit("none")),
            ),
            "generator_payout",
        )


def _collect_accrual_months(keys: DataFrame) -> set[str]:
    """Collect the distinct accrual months in ``keys``. The result is small: at most one value per calendar month."""
    return {
        month
        for (month,) in keys.select(date_format("accrual_month", MONTHLY))
        .distinct()
        .collect()
    }
