"""Monthly close job: refresh the twelve trusted tables, publish new closes, and run the data quality checks."""

import datetime as dt
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import ConflictError, DataQualityError
from wattledger.jobs.loads import (
    get_entity_table,
    prepare_full_load_rows,
    get_trusted_table,
)
from wattledger.operators.joins import null_safe_anti_join
from wattledger.operators.normalize import Entity
from wattledger.plans import closes, controls, payout, tables
from wattledger.plans.books import Books
from wattledger.plans.glossary import with_column_comments
from wattledger.plans.instruments import count_instruments
from wattledger.plans.settlement import book_cash, unbooked_receipts
from wattledger.plans.terms import (
    DEFAULT_RUN_DATE,
    GRACE_DAYS,
    PLANT_MONTH_KEY,
    run_timestamp,
)
from wattledger.session import run_concurrently, materialize
from wattledger.sinks.editions import Edition, retry_on_conflict
from wattledger.sinks.tables import Table, TableSpec
from wattledger.sources.entities import ENTITIES

PRESENTATION_VIEW = "payout_presentation"

# Spark replaces a view by dropping and recreating it, so jobs that share a session must not do so concurrently.
_VIEW_LOCK = threading.Lock()


class PublishedBooks(Books):
    """Books backed by already written trusted tables, which need no cleaning or deduplication."""

    @staticmethod
    def open(
        spark: SparkSession, output_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
    ) -> "PublishedBooks":
        """Open the trusted tables from the latest close, for reports that should not recompute them."""
        return PublishedBooks.of(Edition(spark, output_dir), run_date)

    @staticmethod
    def of(edition: Edition, run_date: dt.date = DEFAULT_RUN_DATE) -> "PublishedBooks":
        """Return the books for an edition, using the grace period it was closed with."""
        grace_days = edition.terms.get("grace_days", GRACE_DAYS)
        books = PublishedBooks(
            lambda entity: get_entity_table(edition, entity).read(),
            run_date,
            grace_days,
        )
        books.settlement_with_rejected = get_trusted_table(
            edition, tables.SETTLEMENT
        ).read_with_rejected()
        books.cash_ledger = get_trusted_table(edition, tables.CASH_LEDGER).read()
        books.performance = get_trusted_table(
            edition, tables.PERFORMANCE
        ).read_with_rejected()
        return books

    def as_of(self, day: dt.date) -> Books:
        """Not supported: trusted tables hold only the current version of each record."""
        raise ValueError("Looking back needs the raw rows; use Books.read")

    def _trusted_rows(self, entity: Entity, source_columns: list[str]) -> DataFrame:
        return self.versions(entity).selectExpr(*source_columns)


def get_refined_table(edition: Edition, spec: TableSpec) -> Table:
    """Return the refined-layer table for a spec."""
    return Table(edition, "refined", with_column_comments(spec))


class PendingCloses:
    """A payout ``report`` ready for staging. The fee band lookup is materialized once and reused across attempts."""

    def __init__(self, books: Books, strict: bool = False):
        banded_df = materialize(
            books.banded.selectExpr(*payout.REPORT_INPUTS), "banded"
        )
        self.report = payout.build_payout_report(
            banded_df, books.plants, books.grace_days
        )
        self._withheld = payout.withheld(banded_df)
        self._run_date = books.run_date
        self._strict = strict

    def stage_withheld(self, edition: Edition) -> None:
        """Stage the closed plant months withheld from the report. In strict mode, raise if there are any."""
        table = get_refined_table(edition, tables.WITHHELD)
        if table.version:
            table.stage_change(table.read(), self._withheld, PLANT_MONTH_KEY)
        else:
            table.stage(self._withheld)
        if self._strict and not table.read().isEmpty():
            version_path = f"{table.path}/{table.version}"
            raise DataQualityError(
                f"Closed plant months lack a single fee band or are out of range, see {version_path}"
            )

    def stage_additions(
        self, edition: Edition, earlier_closes: DataFrame | None = None
    ) -> DataFrame:
        """Stage and return the plant months missing from the close table, and drop existing rows that are not frozen.

        ``earlier_closes`` seeds the table if it does not exist yet, and is never modified. Once the table exists,
        only the changed monthly partitions are rewritten.
        """
        table = get_refined_table(edition, tables.CLOSES)
        existing_df = (
            table.read() if table.version or earlier_closes is None else earlier_closes
        )
        candidates_df = closes.to_close_rows(self.report, run_timestamp(self._run_date))
        new_df = materialize(
            closes.filter_unpublished(existing_df, candidates_df), "new-closes"
        )
        months = (
            table.periods_of(
                new_df.unionByName(existing_df.filter(~closes.is_frozen()))
            )
            if table.version
            else None
        )
        affected_df = existing_df if months is None else table.read_periods(months)
        table.stage(
            affected_df.filter(closes.is_frozen()).unionByName(new_df),
            strict=True,
            periods=months,
        )
        return new_df


def validate_payouts(books: Books, edition: Edition, strict: bool = False) -> DataFrame:
    """Publish the withheld months and return the payout report. In strict mode, raise after publishing if any exist."""
    pending = PendingCloses(books, strict)
    _publish_withheld(pending, edition)
    return pending.report


class ClosePublication:
    """One run's additions to the close table, ``prepared`` against its current version and published later.

    Withheld months are published immediately.
    """

    def __init__(
        self,
        books: Books,
        output_dir: str,
        earlier_closes: DataFrame | None = None,
        strict: bool = False,
    ):
        self._due = PendingCloses(books, strict)
        self._earlier_closes = earlier_closes
        self._open = partial(Edition, self._due.report.sparkSession, output_dir)
        retry_on_conflict(lambda: _publish_withheld(self._due, self._open()))
        self._edition = self._open()
        self.prepared = self._due.stage_additions(self._edition, earlier_closes)

    def publish(self) -> DataFrame:
        """Publish the additions atomically and return the full close table.

        On a write conflict, the additions are recomputed against the latest version and retried. Prepared rows whose
        keys the concurrent run published first are saved to the discarded closes table.
        """
        try:
            self._edition.publish()
        except ConflictError:
            retry_on_conflict(self._publish_anew)
        register_presentation_view(self._edition.spark, self._edition.root)
        return get_refined_table(self._edition, tables.CLOSES).read()

    def _publish_anew(self) -> None:
        self._edition = self._open()
        added_df = self._due.stage_additions(self._edition, self._earlier_closes)
        discarded_df = null_safe_anti_join(
            self.prepared, added_df.select(*closes.CLOSE_KEY)
        )
        table = get_refined_table(self._edition, tables.DISCARDED_CLOSES)
        table.stage_change(discarded_df.limit(0), discarded_df, closes.CLOSE_KEY)
        self._edition.publish()


def register_presentation_view(spark: SparkSession, output_dir: str) -> DataFrame:
    """Point the presentation view at the close table in ``output_dir``. Called whenever closes are published.

    The view is in the catalog, so sessions that share a metastore see each new close. Other sessions must call this.
    """
    return create_presentation_view(
        spark,
        get_refined_table(Edition(spark, output_dir), tables.CLOSES).as_sql(),
        PRESENTATION_VIEW,
    )


def create_presentation_view(
    spark: SparkSession, close_table: str, view: str
) -> DataFrame:
    """Create or replace a catalog view over ``close_table``, a SQL table expression, and return its rows."""
    with _VIEW_LOCK:
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {closes.build_presentation_sql(close_table)}"
        )
        return spark.table(view)


def run_close_checks(books: Books, close_table: DataFrame) -> dict[str, DataFrame]:
    """Run the post-close data quality checks and return the failing rows by check name."""
    return {
        "settlement_split": controls.find_settlement_split_violations(books.settlement),
        "ledger_rollup": controls.find_ledger_mismatches(
            books.settlement, books.cash_ledger
        ),
        "close_rules": controls.find_close_rule_violations(
            close_table, books.run_date, books.grace_days
        ),
        "fee_deductions": controls.find_fee_mismatches(close_table, books.plants),
        "zero_platform_share": controls.explain_zero_share(close_table),
    }


def publish_findings(
    spark: SparkSession, output_dir: str, findings: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically publish the named results as tables under ``findings``, and read them back."""

    def stage_and_publish() -> dict[str, DataFrame]:
        edition = Edition(spark, output_dir)
        targets = [
            Table(edition, "findings", TableSpec(name, df.schema, evolves=True))
            for name, df in findings.items()
        ]
        run_concurrently(
            spark, lambda table: table.stage(findings[table.spec.name]), targets
        )
        edition.publish()
        return {table.spec.name: table.read() for table in targets}

    return retry_on_conflict(stage_and_publish)


@dataclass(frozen=True)
class CloseRun:
    """A full run of all thirteen loads into an output directory.

    All tables are published in a single manifest, so readers see the last complete run and a failed run is safe to
    retry. A retry with the same ``run_id`` reuses the trusted tables already written. If a concurrent run publishes one
    of the tables first, this run raises ``ConflictError``, since its input may be stale. In ``strict`` mode a rejected
    row or a withheld plant month fails the run instead of being quarantined.
    """

    spark: SparkSession
    output_dir: str
    run_date: dt.date = DEFAULT_RUN_DATE
    grace_days: int = GRACE_DAYS
    strict: bool = False
    run_id: str | None = None

    def run(
        self,
        read_raw: Callable[[Entity], DataFrame],
        earlier_closes: DataFrame | None = None,
    ) -> dict[str, DataFrame]:
        """Run all loads from the raw tables in dependency order, and return the written tables by name."""
        edition = Edition(self.spark, self.output_dir)

        def stage_entity(entity):
            table = get_entity_table(edition, entity)
            return entity.name, self._refresh(
                table, lambda: prepare_full_load_rows(entity, read_raw(entity))
            )

        written = dict(run_concurrently(self.spark, stage_entity, ENTITIES))
        books = self._books(written)

        def stage_derived(spec, rows):
            table = get_trusted_table(edition, spec)
            written[spec.name] = self._refresh(table, rows)
            return table

        # Replace each query plan with its written table, so downstream loads read it instead of recomputing it.
        stage_derived(
            tables.INSTRUMENTS,
            lambda: books.unified_instruments(*tables.INSTRUMENT_DETAILS),
        )
        books.instrument_counts = count_instruments(written[tables.INSTRUMENTS.name])
        settlement_table = stage_derived(
            tables.SETTLEMENT, lambda: books.settlement_with_rejected
        )
        books.settlement_with_rejected = settlement_table.read_with_rejected()
        summaries = [
            (tables.PERFORMANCE, lambda: books.performance),
            (tables.CASH_LEDGER, lambda: book_cash(books.settlement)),
            (tables.UNBOOKED_RECEIPTS, lambda: unbooked_receipts(books.settlement)),
        ]
        performance_table, *_ = run_concurrently(
            self.spark, lambda summary: stage_derived(*summary), summaries
        )
        books.performance = performance_table.read_with_rejected()
        pending = PendingCloses(books, self.strict)
        pending.stage_withheld(edition)
        pending.stage_additions(edition, earlier_closes)
        edition.publish(grace_days=self.grace_days, run_date=str(self.run_date))
        register_presentation_view(self.spark, self.output_dir)
        return written | {
            tables.CLOSES.name: get_refined_table(edition, tables.CLOSES).read()
        }

    def run_controls(self, written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Validate the written tables, publish each check's findings as a table, and return them by name."""
        books = self._books(written)
        books.settlement, books.cash_ledger = (
            written[tables.SETTLEMENT.name],
            written[tables.CASH_LEDGER.name],
        )
        return publish_findings(
            self.spark,
            self.output_dir,
            run_close_checks(books, written[tables.CLOSES.name]),
        )

    def _books(self, written: dict[str, DataFrame]) -> Books:
        return PublishedBooks(
            lambda entity: written[entity.name], self.run_date, self.grace_days
        )

    def _refresh(self, table: Table, rows: Callable[[], DataFrame]) -> DataFrame:
        if not (self.run_id and table.recall(self.run_id)):
            table.stage(rows(), self.strict)
            if self.run_id:
                table.remember(self.run_id)
        return table.read()


def _publish_withheld(pending: PendingCloses, edition: Edition) -> None:
    """Publish the withheld months even if strict mode raises, because they explain the failure."""
    try:
        pending.stage_withheld(edition)
    finally:
        edition.publish()
