"""Streaming jobs over an input directory. Each processes new files incrementally and returns its output table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.terms import DEFAULT_RUN_DATE
from wattledger.queries import resolve_output_folder
from wattledger.schemas import INGESTED_AT
from wattledger.sources.entities import (
    BANK_SLIPS,
    BILLINGS,
    CHARGES,
    EDGES,
    INSTANT_PAYMENTS,
)
from wattledger.sources.raw import stream_input
from wattledger.streaming import closing, monitors, records

DEFAULT_FIRST_CLOSE = dt.date(2024, 10, 1)


def stream_snapshot_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest valid snapshot downloads as they arrive, deduplicated by content."""
    downloads_stream = stream_input(spark, data_dir, "snapshot_files", files_per_batch)
    return records.land_downloads(
        downloads_stream, resolve_output_folder(spark, output_dir)
    ).rows


def stream_current_charges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the trusted charges table from the raw charges stream."""
    raw_stream = stream_input(spark, data_dir, CHARGES.raw_name, files_per_batch)
    return records.maintain_entity(
        CHARGES, raw_stream, resolve_output_folder(spark, output_dir)
    ).rows.selectExpr(
        *("charge_id", "billing_id", "disco_consumer_unit_id", "reference_month"),
        *("status", "payment_date", "amount", INGESTED_AT),
    )


def stream_daily_cash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update cash totals per day and receiver as billings are paid and corrected."""
    raw_stream = stream_input(spark, data_dir, BILLINGS.raw_name, files_per_batch)
    return monitors.track_daily_cash(
        raw_stream, resolve_output_folder(spark, output_dir)
    )


def stream_slip_linking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Link bank slips to their billings as slips and edges arrive on separate streams."""
    slips_stream = stream_input(spark, data_dir, BANK_SLIPS.raw_name, files_per_batch)
    edges_stream = EDGES.clean(
        stream_input(spark, data_dir, EDGES.raw_name, files_per_batch)
    )
    return records.link_slips(
        slips_stream, edges_stream, resolve_output_folder(spark, output_dir)
    )


def stream_edge_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the volume, duplicates and ingestion lag of the edge stream by creation date."""
    edges_stream = EDGES.clean(
        stream_input(spark, data_dir, EDGES.raw_name, files_per_batch)
    )
    return monitors.track_edge_arrivals(
        edges_stream, resolve_output_folder(spark, output_dir)
    )


def stream_reissue_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect billings whose Pix payments are reissued in quick succession."""
    pix_stream = INSTANT_PAYMENTS.clean(
        stream_input(spark, data_dir, INSTANT_PAYMENTS.raw_name, files_per_batch)
    )
    return monitors.track_reissue_bursts(
        pix_stream, resolve_output_folder(spark, output_dir)
    )


def stream_monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    first_run: dt.date = DEFAULT_FIRST_CLOSE,
    run_date: dt.date | None = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Close plant months on the first of each month up to the run date. Each is immutable once published."""
    return closing.close_months(
        spark,
        lambda entity: stream_input(spark, data_dir, entity.raw_name, files_per_batch),
        resolve_output_folder(spark, output_dir),
        first_run,
        run_date,
    ).published()
