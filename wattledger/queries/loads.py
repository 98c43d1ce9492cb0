"""Load jobs for the eight trusted entity tables.

Each job cleans and casts the raw rows, deduplicates to the latest version per key, and quarantines any of those rows
missing a required value (or fails if ``strict``). It then overwrites the table atomically and returns it as read back.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.jobs import loads
from wattledger.operators.normalize import Entity
from wattledger.plans.terms import end_of_day
from wattledger.queries import resolve_output_folder
from wattledger.schemas import INGESTED_AT
from wattledger.sinks.editions import Edition
from wattledger.sources import entities
from wattledger.sources.raw import read_input

DEFAULT_LOADED_THROUGH = dt.date(2025, 6, 1)


def load_customer_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load each installation's monthly energy and monetary amounts."""
    return _run_entity_load(
        entities.CUSTOMER_MONTHS, spark, data_dir, output_dir, strict
    )


def load_plant_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load each plant's monthly output and costs."""
    return _run_entity_load(entities.PLANT_MONTHS, spark, data_dir, output_dir, strict)


def load_rate_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the performance bands of the fee schedules."""
    return _run_entity_load(entities.RATE_BANDS, spark, data_dir, output_dir, strict)


def load_billings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the billings (receivables)."""
    return _run_entity_load(entities.BILLINGS, spark, data_dir, output_dir, strict)


def load_charges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load each installation's monthly charges."""
    return _run_entity_load(entities.CHARGES, spark, data_dir, output_dir, strict)


def load_bank_slips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the bank slips."""
    return _run_entity_load(entities.BANK_SLIPS, spark, data_dir, output_dir, strict)


def load_instant_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the instant payment requests."""
    return _run_entity_load(
        entities.INSTANT_PAYMENTS, spark, data_dir, output_dir, strict
    )


def load_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the edges of the finance graph, splitting each node into type and ID."""
    return _run_entity_load(entities.EDGES, spark, data_dir, output_dir, strict)


def upsert_billings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_through: dt.date = DEFAULT_LOADED_THROUGH,
) -> DataFrame:
    """Upsert billings ingested after ``loaded_through`` into the trusted table and return the action for each billing.

    If the table does not exist yet, it is initialized from the rows ingested on or before that date.
    """
    entity = entities.BILLINGS
    output_path = resolve_output_folder(spark, output_dir)
    raw_df = read_input(spark, data_dir, entity.raw_name)
    is_historical = col(INGESTED_AT) < lit(end_of_day(loaded_through))
    if not loads.get_entity_table(Edition(spark, output_path), entity).version:
        loads.load_entity(entity, raw_df.filter(is_historical), output_path)
    edition = Edition(spark, output_path)
    change = loads.stage_increment(edition, entity, raw_df.filter(~is_historical))
    edition.publish()
    # An updated row always has a later ingestion time, so these columns are enough to detect a changed billing.
    tracked_columns = ("status", "amount", "billing_paid_total", INGESTED_AT)
    return loads.build_change_log(
        loads.get_entity_table(edition, entity), change, entity.key, tracked_columns
    ).select(
        "billing_id",
        "action",
        col("old.status").alias("old_status"),
        *[f"new.{name}" for name in tracked_columns],
    )


def _run_entity_load(
    entity: Entity,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    raw_df = read_input(spark, data_dir, entity.raw_name)
    return loads.load_entity(
        entity, raw_df, resolve_output_folder(spark, output_dir), strict
    )
