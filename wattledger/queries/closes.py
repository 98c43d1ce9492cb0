"""Entry points for publishing closes, running the end-to-end pipelines, and validating and reporting on the output.

``published_dir`` is the output directory of an earlier close, which is used without reloading or republishing. If it is
omitted, jobs that need only the close table read the stored closes from the input, and jobs that need all tables first
run a close in a temporary directory.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wattledger.errors import DataQualityError
from wattledger.functions import alias_columns
from wattledger.jobs.close import (
    CloseRun,
    ClosePublication,
    PublishedBooks,
    register_presentation_view,
    publish_findings,
    create_presentation_view,
    get_refined_table,
)
from wattledger.jobs.increments import run_incremental_close
from wattledger.jobs.ingest import ingest_downloads
from wattledger.jobs.published import CLOSE_LOAD, TRUSTED_LOADS, PublishedClose
from wattledger.operators.joins import skew_aware_join
from wattledger.plans import closes, controls, tables
from wattledger.plans.books import Books
from wattledger.plans.terms import (
    DEFAULT_RUN_DATE,
    PLANT_MONTH_KEY,
    end_of_day,
    run_timestamp,
)
from wattledger.queries import resolve_output_folder
from wattledger.schemas import INGESTED_AT
from wattledger.session import run_concurrently, configure, materialize
from wattledger.sinks.editions import Edition
from wattledger.sinks.files import parquet_table_ref
from wattledger.sources.entities import ENTITIES
from wattledger.sources.raw import discover_raw_tables, read_input
from wattledger.sources.snapshots import read_downloads

STORED_CLOSES_VIEW = "stored_closes_presentation"
DEFAULT_PREVIOUS_RUN = dt.date(2025, 8, 1)
DEFAULT_OVERLAPPED_RUN = dt.date(2025, 4, 1)

_PUBLISHED_COLUMNS = (
    *(*PLANT_MONTH_KEY, "close_date", "close_status", "rate", "revenue", "grid_fee"),
    *("generator_payout", "platform_share", "processed_at"),
)


def publish_payouts_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Append newly closed plant months to a copy of the stored closes and return all rows with their ``origin``."""
    stored_df = _read_stored_closes(spark, data_dir)
    publication = ClosePublication(
        Books.read(spark, data_dir, run_date),
        resolve_output_folder(spark, output_dir),
        stored_df,
        strict,
    )
    published_df = closes.add_row_origin(publication.publish(), stored_df)
    return closes.rename_to_report_columns(published_df).select(
        *_PUBLISHED_COLUMNS, "origin"
    )


def publish_overlapping_closes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: dt.date = DEFAULT_OVERLAPPED_RUN,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Prepare an earlier close and the current one concurrently, publish them in that order, and report conflicts.

    The second run hits a write conflict, then appends only the plant months that the first did not close. Returns every
    row of the close table with its ``origin`` and, if both runs prepared it, the second run's discarded payout.
    """
    output_path = resolve_output_folder(spark, output_dir)
    stored_df = _read_stored_closes(spark, data_dir)
    table = get_refined_table(Edition(spark, output_path), tables.CLOSES)
    if not table.version:
        table.replace(stored_df, strict=True)
    books = Books.read(spark, data_dir, run_date)
    first, second = run_concurrently(
        spark,
        lambda run_books: ClosePublication(run_books, output_path),
        [books.as_of(first_run), books],
    )
    first.publish()
    published_df = closes.rename_to_report_columns(
        closes.add_row_origin(second.publish(), stored_df)
    )

    discarded_df = closes.rename_to_report_columns(
        get_refined_table(Edition(spark, output_path), tables.DISCARDED_CLOSES).read()
    )
    is_second_run = col("processed_at") == lit(run_timestamp(run_date))
    conflicts_df = (
        discarded_df.filter(is_second_run)
        .groupBy(*PLANT_MONTH_KEY)
        .agg(F.max("generator_payout").alias("discarded_payout"))
    )
    origin = (
        when(col("origin") == "stored", "stored")
        .when(is_second_run, "second")
        .otherwise("first")
    )
    outcome_columns = alias_columns(
        origin=origin, contested=col("discarded_payout").isNotNull()
    )
    return skew_aware_join(published_df, conflicts_df, PLANT_MONTH_KEY).select(
        *_PUBLISHED_COLUMNS, *outcome_columns, "discarded_payout"
    )


def monthly_close_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run all thirteen loads and the data quality checks, and return each output table's row count and control total."""
    run = CloseRun(
        spark,
        resolve_output_folder(spark, output_dir),
        run_date,
        strict=strict,
        run_id=run_id,
    )
    outputs = run.run(
        lambda entity: read_input(spark, data_dir, entity.raw_name),
        _read_stored_closes(spark, data_dir),
    )
    run.run_controls(outputs)
    control_inputs = {
        name: (outputs[load.table.name], load.control_column)
        for name, load in TRUSTED_LOADS.items()
    }
    return controls.compute_control_totals(
        control_inputs
        | {CLOSE_LOAD: (outputs[tables.CLOSES.name], "vlr_repasse_gerador_brl")}
    )


def incremental_close_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_through: dt.date = DEFAULT_PREVIOUS_RUN,
    run_date: dt.date = DEFAULT_RUN_DATE,
    strict: bool = False,
    all_new: bool = False,
) -> DataFrame:
    """Apply rows ingested after ``loaded_through`` to the trusted tables and the close, and report changes per plant month.

    If the output directory has no close yet, a full close is first run as of that date. With ``all_new``, ``data_dir``
    contains only the incremental batch, and all its rows are applied regardless of ingestion time.
    """
    output_path = resolve_output_folder(spark, output_dir)
    is_historical = (
        lit(False) if all_new else col(INGESTED_AT) < lit(end_of_day(loaded_through))
    )
    raw_dfs = {
        entity: read_input(spark, data_dir, entity.raw_name) for entity in ENTITIES
    }
    if not all_new and not Edition(spark, output_path).terms:
        initial_run = CloseRun(spark, output_path, loaded_through, strict=strict)
        initial_run.run(
            lambda entity: raw_dfs[entity].filter(is_historical),
            _read_stored_closes(spark, data_dir),
        )
    return run_incremental_close(
        spark,
        lambda entity: raw_dfs[entity].filter(~is_historical),
        output_path,
        run_date,
        strict,
    )


def snapshots_to_payouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    strict: bool = False,
    run_id: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Run the full pipeline, from downloaded snapshots through the raw and trusted layers to the published payouts.

    With ``from_files``, ``data_dir`` contains the SQLite files, and each file's modification time is used as its fetch
    time. Values that cannot be cast to the entity schema are counted in ``findings/unconverted_values`` and fail a
    strict run.
    """
    output_path = resolve_output_folder(spark, output_dir)
    downloads = (
        read_downloads(spark, str(data_dir))
        if from_files
        else read_input(spark, data_dir, "snapshot_files")
    )
    raw_layer = ingest_downloads(downloads, output_path)
    (cast_failures_df,) = publish_findings(
        spark, output_path, {"unconverted_values": raw_layer.unconverted(ENTITIES)}
    ).values()
    if strict and not cast_failures_df.isEmpty():
        raise DataQualityError(
            f"Values do not fit their columns, see {output_path}/findings/unconverted_values"
        )
    outputs = CloseRun(spark, output_path, run_date, strict=strict, run_id=run_id).run(
        raw_layer.rows_of
    )
    return closes.rename_to_report_columns(outputs[tables.CLOSES.name]).selectExpr(
        *(
            *PLANT_MONTH_KEY,
            "close_date",
            "installations",
            "performance",
            "rate",
            "revenue",
            "penalties",
        ),
        *("grid_fee", "generator_payout", "platform_share"),
    )


def verify_published_close(
    spark: SparkSession,
    data_dir: str,
    published_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run all data quality checks on a close's tables, save the failing rows, and report which months pass."""
    return _published(spark, data_dir, published_dir, run_date).verify(run_date)


def layer_inventory(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """List the raw, trusted and refined tables of a close with their columns, rows, rejects and freshness."""
    return _published(spark, data_dir, published_dir).inventory(
        discover_raw_tables(spark, data_dir)
    )


def quarantined_rows(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """List the rows quarantined during a close, with the required columns that are null in each."""
    return _published(spark, data_dir, published_dir).quarantined()


def late_recovery_payouts(
    spark: SparkSession,
    data_dir: str,
    published_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Allocate cash recovered after the grace window, which no close pays out, at the rate recorded in each close.

    Without ``published_dir``, use the rates that the close table would contain after publishing on ``run_date``.
    """
    if published_dir:
        published_close = PublishedClose(spark, published_dir)
        return closes.allocate_late_recoveries(
            PublishedBooks.of(published_close.edition).cash_ledger,
            published_close.closes.read(),
        )
    books = Books.read(spark, data_dir, run_date)
    books.settlement_with_rejected = materialize(
        books.settlement_with_rejected, "settlement"
    )
    due_closes = closes.to_close_rows(books.payouts, run_timestamp(run_date))
    return closes.allocate_late_recoveries(
        books.cash_ledger,
        closes.merge_closes(_read_stored_closes(spark, data_dir), due_closes),
    )


def payout_presentation(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Register a presentation view over the closes, with percentages and each party's total."""
    if published_dir:
        return register_presentation_view(spark, published_dir)
    return create_presentation_view(
        configure(spark),
        parquet_table_ref(f"{data_dir}/stored_closes.parquet"),
        STORED_CLOSES_VIEW,
    )


def check_stored_closes(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Check that stored closes are unique, have reached their close date and match the payout formulas."""
    return controls.find_close_rule_violations(
        _read_stored_closes(spark, data_dir, published_dir), run_date
    )


def check_fee_deductions(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Check that each stored close deducts the grid fee that the plant records assign to its month."""
    return controls.find_fee_mismatches(
        _read_stored_closes(spark, data_dir, published_dir),
        Books.read(spark, data_dir).plants,
    )


def explain_zero_platform_share(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the stored closes with a zero platform share and the reason for each."""
    return controls.explain_zero_share(
        _read_stored_closes(spark, data_dir, published_dir)
    )


def close_population(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Count each month's stored closes, their distinct keys, and those with and without a fee month."""
    return controls.close_population(
        _read_stored_closes(spark, data_dir, published_dir)
    )


def _read_stored_closes(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    if not published_dir:
        return read_input(spark, data_dir, "stored_closes")
    table = get_refined_table(Edition(spark, published_dir), tables.CLOSES)
    if not table.version:
        raise DataQualityError(f"No close has been published in {published_dir}")
    return table.read()


def _published(
    spark: SparkSession,
    data_dir: str,
    published_dir: str | None,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> PublishedClose:
    output_path = resolve_output_folder(spark, published_dir)
    if not published_dir:
        run = CloseRun(spark, output_path, run_date)
        run.run(
            lambda entity: read_input(spark, data_dir, entity.raw_name),
            _read_stored_closes(spark, data_dir),
        )
    return PublishedClose(spark, output_path)
