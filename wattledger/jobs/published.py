"""Inspect and validate a published close from any session, without rerunning the loads."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from wattledger.errors import DataQualityError
from wattledger.functions import ColumnLike, as_column, alias_columns
from wattledger.functions.decimals import AMOUNT_TYPE
from wattledger.jobs import close
from wattledger.jobs.loads import get_trusted_table
from wattledger.operators.sets import unpivot_values, union_with_label, union_all
from wattledger.operators.sieves import Sieve
from wattledger.plans import controls, payout, tables
from wattledger.plans.closes import rename_to_report_columns
from wattledger.plans.terms import CUSTOMER_MONTH_KEY
from wattledger.schemas import INGESTED_AT
from wattledger.sinks.editions import Edition
from wattledger.sinks.tables import TableSpec
from wattledger.sources import entities

CLOSE_LOAD = "publish_payouts_once"


class TrustedLoad(NamedTuple):
    """A load's target table, the column summed as its control total, and the key and table for its rejected rows."""

    table: TableSpec
    control_column: str | None
    key: tuple[str, ...]
    rejects: TableSpec | None = None


_CONTROL_TOTAL_COLUMNS = {
    entities.CUSTOMER_MONTHS: "gmv_gerador_brl",
    entities.PLANT_MONTHS: "tusd_descontada_gerador",
    entities.RATE_BANDS: "tr_percentual",
    **dict.fromkeys(entities.NODE_ENTITIES.values(), "amount"),
}
TRUSTED_LOADS = {
    **{
        f"load_{entity.name}": TrustedLoad(entity.table, column, entity.key)
        for entity, column in _CONTROL_TOTAL_COLUMNS.items()
    },
    "load_edges": TrustedLoad(tables.PARSED_EDGES, None, entities.EDGES.key),
    "payment_instruments": TrustedLoad(
        tables.INSTRUMENTS, "amount", tables.INSTRUMENT_KEY
    ),
    "customer_settlement": TrustedLoad(
        tables.SETTLEMENT, "settled", tuple(CUSTOMER_MONTH_KEY)
    ),
    "cash_ledger": TrustedLoad(
        tables.CASH_LEDGER,
        "settled",
        tuple(CUSTOMER_MONTH_KEY),
        tables.UNBOOKED_RECEIPTS,
    ),
    "plant_performance": TrustedLoad(
        tables.PERFORMANCE, "settled_on_time", ("plant", "accrual_month")
    ),
}


class PublishedClose:
    """Read-only access to the tables of the last complete close in an output directory, all from one edition."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = str(output_dir)
        self.edition = Edition(spark, output_dir)
        self.closes = close.get_refined_table(self.edition, tables.CLOSES)
        if (
            not self.closes.version
            or not get_trusted_table(self.edition, tables.PERFORMANCE).version
        ):
            raise DataQualityError(f"No monthly close has been run into {output_dir}")

    def verify(self, run_date: dt.date) -> DataFrame:
        """Run all data quality checks and return ``checked`` and ``offending`` row counts per check and accrual month.

        The failing rows and supporting summaries are written under ``findings``.
        """
        books = close.PublishedBooks.of(self.edition, run_date)
        customers = books.trusted(entities.CUSTOMER_MONTHS, *CUSTOMER_MONTH_KEY)
        close_table = self.closes.read()
        duplicate_candidates = Sieve.of_repeats(customers).caught(customers)
        findings = close.run_close_checks(books, close_table) | {
            "customer_key": controls.repeated_keys(
                duplicate_candidates, CUSTOMER_MONTH_KEY
            ),
            "band_coverage": payout.find_band_violations(books.banded),
            "close_trace": controls.find_close_lineage_violations(
                close_table, books.performance
            ),
            "aging_summary": controls.summarize_aging(books.settlement),
            "accrual_cash_matrix": controls.accrual_cash_matrix(books.settlement),
        }
        results = close.publish_findings(self.spark, self.output_dir, findings)
        close.register_presentation_view(self.spark, self.output_dir)

        one_per_row = lit(1)
        close_rules = {
            rule: when(col("rule") == rule, col("offending_rows"))
            for rule in controls.CLOSE_RULES
        }
        ledger_keys = controls.compare_ledger(books.settlement, books.cash_ledger)
        count_dfs = [
            _summarize_controls(
                customers, results["customer_key"], customer_key="row_count"
            ),
            _summarize_controls(
                books.performance, results["band_coverage"], band_coverage=one_per_row
            ),
            _summarize_controls(
                books.settlement,
                results["settlement_split"],
                bad_flags="bad_flags",
                bad_split="bad_split",
            ),
            _summarize_controls(
                ledger_keys, results["ledger_rollup"], ledger_rollup=one_per_row
            ),
            _summarize_controls(close_table, results["close_rules"], **close_rules),
            _summarize_controls(
                close_table, results["fee_deductions"], grid_fee=one_per_row
            ),
            _summarize_controls(
                close_table,
                results["close_trace"],
                **{rule: rule for rule in controls.LINEAGE_RULES},
            ),
        ]
        totals = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("checked", "offending")
        ]
        summary_df = (
            union_all(count_dfs).groupBy("control", "accrual_month").agg(*totals)
        )
        return summary_df.withColumn("passed", col("offending") == 0)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows of all loads, each with its reason, key as strings and missing columns."""

        def read_quarantine(load: TrustedLoad) -> DataFrame:
            df = get_trusted_table(
                self.edition, load.rejects or load.table
            ).quarantine()
            first_key, second_key, *_ = *map(col, load.key), lit(None)
            reason = when(arrays_overlap("missing", lit([*load.key])), "no_key")
            return df.select(
                *alias_columns(
                    reason=reason.when(size("missing") > 0, "missing_value").otherwise(
                        "out_of_range"
                    ),
                    key_1=first_key.cast("string"),
                    key_2=second_key.cast("string"),
                    missing_columns=array_join(sort_array("missing"), ","),
                    control_value=as_column(load.control_column or lit(None)).cast(
                        AMOUNT_TYPE
                    ),
                    ingested_at=_load_timestamp(df),
                )
            )

        return union_with_label(
            {name: read_quarantine(load) for name, load in TRUSTED_LOADS.items()},
            "load_name",
        )

    def inventory(self, raw_tables: dict[str, DataFrame]) -> DataFrame:
        """Return the schema, row count, rejected row count and latest load time of each table in the three layers."""

        def describe_table(layer, table):
            return _describe(
                layer, table.read(), table.written_schema(), table.spec.required
            )

        view = close.register_presentation_view(self.spark, self.output_dir)
        stats = {
            name: _describe("raw", df, df.schema, (INGESTED_AT,))
            for name, df in raw_tables.items()
        }
        for name, load in TRUSTED_LOADS.items():
            stats[name] = describe_table(
                "trusted", get_trusted_table(self.edition, load.table)
            )
        stats[CLOSE_LOAD] = describe_table("refined", self.closes)
        stats[close.PRESENTATION_VIEW] = _describe(
            "refined", view, view.schema, (), "VIEW"
        )

        withheld_df = payout.find_band_violations(
            close.get_refined_table(self.edition, tables.WITHHELD).read()
        )
        rejected_df = (
            self.quarantined()
            .select("load_name")
            .union(withheld_df.select(lit(CLOSE_LOAD)))
            .toDF("table_name")
        )
        summary_df = union_with_label(stats, "table_name").join(
            rejected_df.groupBy("table_name").count(), "table_name", "left"
        )
        return summary_df.select(
            *("layer", "table_name", "table_type", "row_count"),
            *(coalesce("count", lit(0)).alias("set_aside"), "newest_at", "column_list"),
        )


def _summarize_controls(
    input_df: DataFrame, findings_df: DataFrame, **violation_counts: ColumnLike
) -> DataFrame:
    """Return counts by check and month. ``violation_counts`` gives the number of failing rows each finding represents."""
    monthly_df = rename_to_report_columns(input_df).groupBy("accrual_month").count()
    checked_df = monthly_df.select(
        "accrual_month",
        unpivot_values(dict.fromkeys(violation_counts, "count"), "control", "checked"),
    )
    counts = {
        control: as_column(count).cast("long")
        for control, count in violation_counts.items()
    }
    failed_df = rename_to_report_columns(findings_df).select(
        "accrual_month", unpivot_values(counts, "control", "offending")
    )
    return union_all([checked_df, failed_df])


def _describe(
    layer: str,
    df: DataFrame,
    schema: StructType,
    required: tuple[str, ...],
    table_type: str = "BASE TABLE",
) -> DataFrame:
    column_ddl = [
        f"{field.name} {field.dataType.simpleString()}{' NOT NULL' * (field.name in required)}"
        for field in schema
    ]
    metadata = alias_columns(
        layer=lit(layer),
        table_type=lit(table_type),
        column_list=lit(", ".join(column_ddl)),
    )
    return df.agg(
        *metadata,
        *alias_columns(row_count=F.count("*"), newest_at=F.max(_load_timestamp(df))),
    )


def _load_timestamp(df: DataFrame) -> Column:
    timestamp_columns = [
        name
        for name in (INGESTED_AT, "ingested_at", "processado_em")
        if name in df.columns
    ]
    return coalesce(*timestamp_columns, lit(None)).cast("timestamp")
