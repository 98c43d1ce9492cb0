"""Incremental monthly close of plant months, run for the first of each month as data arrives."""

import datetime as dt
from collections.abc import Callable, Mapping
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wattledger.operators.intervals import SINCE, UNTIL
from wattledger.operators.joins import null_safe_anti_join
from wattledger.operators.normalize import Entity
from wattledger.operators.ranking import first_per_key
from wattledger.operators.sets import union_all
from wattledger.plans import tables
from wattledger.plans.reach import History, get_distinct_keys
from wattledger.plans.terms import GRACE_DAYS, PLANT_MONTH_KEY
from wattledger.plans.timeline import (
    CLOSE,
    FIRST_CLOSE,
    Timeline,
    close_number,
    first_visible_close,
    close_run_date,
)
from wattledger.schemas import DATE, DECIMAL, INGESTED_AT, LONG, TEXT, schema
from wattledger.session import run_concurrently, materialize
from wattledger.sinks.files import HadoopFiles, read_parquet_folders
from wattledger.sinks.tables import new_attempt_folder
from wattledger.sources.entities import ENTITIES
from wattledger.streaming.runner import get_checkpoint_path

_PUBLISHED_SCHEMA = schema(
    (TEXT, "generator plant utility"),
    (DATE, "accrual_month published_on close_date"),
    (LONG, "installations"),
    (
        DECIMAL,
        "performance rate revenue settled_late grid_fee generator_payout platform_share",
    ),
)
_WITHHELD_SCHEMA = StructType(list(tables.WITHHELD.schema)).add("withheld_on", DATE)


def close_months(
    spark: SparkSession,
    raw_stream: Callable[[Entity], DataFrame],
    output_dir: str,
    first_run: dt.date,
    last_run: dt.date | None = None,
    grace_days: int = GRACE_DAYS,
) -> "SavedCloses":
    """Ingest new rows from all eight raw streams and run any pending closes.

    Each close reads exactly the rows ingested by the end of its run date, publishes only plant months that no earlier
    close published, and records those it withholds. Closes run up to ``last_run``, which defaults to the latest
    ingestion date. Settlement is recomputed only for unpublished plant months affected by rows ingested since the last
    valid close. The others carry forward the totals saved by that close and mature with those totals.

    Each close is saved with its input row count and stays valid while that count is unchanged, so rows ingested after
    its run date never invalidate it. A close that ran before all its input had arrived is rerun, so the result does
    not depend on how files were split across micro-batches and calls.
    """
    history = History(_ingest_raw_streams(spark, raw_stream, output_dir))
    ingested_df = union_all(
        df.select(FIRST_CLOSE, INGESTED_AT) for df in history.versions.values()
    )
    ingestion_stats = (
        ingested_df.groupBy(FIRST_CLOSE)
        .agg(F.count("*"), F.max(INGESTED_AT).cast("date"))
        .collect()
    )
    last_run = last_run or max(
        (latest_date for _, _, latest_date in ingestion_stats), default=dt.date.min
    )
    closes = range(close_number(first_run), close_number(last_run) + 1)
    row_counts = {
        close: sum(
            count for first_close, count, _ in ingestion_stats if first_close <= close
        )
        for close in closes
    }
    saved_closes = SavedCloses(spark, f"{output_dir}/current/closes", row_counts)
    if pending_closes := closes[len(saved_closes.standing) :]:
        saved_closes.run(history, pending_closes, grace_days)
    return saved_closes


class SavedCloses:
    """Persisted close results, validated against the expected input row count of each close.

    ``standing`` maps each valid close to the attempt folder that holds its output.
    """

    def __init__(self, spark: SparkSession, path: str, row_counts: Mapping[int, int]):
        self._spark = spark
        self._path = path
        self._files = HadoopFiles(spark, path)
        self._markers = {
            close: f"_CLOSE_{close}_SINCE_{min(row_counts)}_SAW_{count}"
            for close, count in row_counts.items()
        }
        attempts = takewhile(
            bool,
            (
                self._files.folders_holding(path, marker)
                for marker in self._markers.values()
            ),
        )
        self.standing = {
            close: f"{path}/{folders[-1]}"
            for close, folders in zip(row_counts, attempts)
        }

    def published(self) -> DataFrame:
        """Return the close table, with each plant month's values from the first close that reported it."""
        return self._read("published", _PUBLISHED_SCHEMA)

    def withheld(self) -> DataFrame:
        """Return the closed but unpublished plant months withheld by each close."""
        return self._read("withheld", _WITHHELD_SCHEMA)

    def run(self, history: History, pending_closes: range, grace_days: int) -> None:
        """Run and persist the pending closes, which follow the last valid one."""
        attempt_dir = new_attempt_folder(self._path, pending_closes[0])
        rollup_df = self._rollup(history, pending_closes, grace_days)
        rollup_df.write.parquet(f"{attempt_dir}/rollup")
        rollup_df = read_parquet_folders(
            self._spark, rollup_df.schema, [f"{attempt_dir}/rollup"]
        )
        reported_df, withheld_df = Timeline(
            history.versions, pending_closes, grace_days
        ).reports(rollup_df)

        published_df = materialize(
            first_per_key(reported_df, PLANT_MONTH_KEY, [col(CLOSE)]), "closes"
        )
        frozen_df = published_df.select(*PLANT_MONTH_KEY, col(CLOSE).alias("frozen_in"))
        withheld_df = withheld_df.join(frozen_df, PLANT_MONTH_KEY, "left").filter(
            f"frozen_in IS NULL OR {CLOSE} < frozen_in"
        )
        outputs = {
            "published": published_df.withColumn(
                "published_on", close_run_date(CLOSE)
            ).select(*_PUBLISHED_SCHEMA.names, CLOSE),
            "withheld": withheld_df.withColumn(
                "withheld_on", close_run_date(CLOSE)
            ).select(*_WITHHELD_SCHEMA.names, CLOSE),
        }
        run_concurrently(
            self._spark,
            lambda name: outputs[name].write.parquet(
                f"{attempt_dir}/{name}", partitionBy=CLOSE
            ),
            outputs,
        )
        # Write commit markers in order, so an interruption never leaves a close committed without its predecessors.
        for close in pending_closes:
            self._files.create(f"{attempt_dir}/{self._markers[close]}")
            self.standing[close] = attempt_dir

    def _rollup(
        self, history: History, pending_closes: range, grace_days: int
    ) -> DataFrame:
        """Compute the totals of all unpublished plant months across the pending closes."""
        if not self.standing:
            return Timeline(history.versions, pending_closes, grace_days).rollup()
        previous_close = pending_closes[0] - 1
        published_keys = self.published().select(*PLANT_MONTH_KEY)
        affected_keys = history.touched_plant_months(
            lambda df: df.filter(
                col(FIRST_CLOSE).between(pending_closes[0], pending_closes[-1])
            )
        )
        affected_keys = get_distinct_keys(
            PLANT_MONTH_KEY, null_safe_anti_join(affected_keys, published_keys)
        )
        recomputed_df = Timeline(
            history.behind(affected_keys).versions, pending_closes, grace_days
        ).rollup()

        previous_df = read_parquet_folders(
            self._spark,
            recomputed_df.schema,
            [f"{self.standing[previous_close]}/rollup"],
        )
        unchanged_df = null_safe_anti_join(
            previous_df.filter(lit(previous_close).between(col(SINCE), col(UNTIL))),
            affected_keys.union(published_keys),
        )
        unchanged_df = unchanged_df.withColumns(
            {SINCE: lit(pending_closes[0]), UNTIL: lit(pending_closes[-1])}
        )
        return recomputed_df.join(
            affected_keys, PLANT_MONTH_KEY, "left_semi"
        ).unionByName(unchanged_df)

    def _read(self, name: str, output_schema: StructType) -> DataFrame:
        folders = [
            f"{attempt_dir}/{name}/{CLOSE}={close}"
            for close, attempt_dir in self.standing.items()
        ]
        return read_parquet_folders(
            self._spark, output_schema, list(filter(self._files.exists, folders))
        )


def _ingest_raw_streams(
    spark: SparkSession, raw_stream: Callable[[Entity], DataFrame], output_dir: str
) -> dict[Entity, DataFrame]:
    """Clean new raw rows and append them exactly once to each entity's history, partitioned by first visible close."""

    def ingest_entity(entity):
        history_dir = f"{output_dir}/history/{entity.name}"
        cleaned_df = entity.clean(raw_stream(entity)).withColumn(
            FIRST_CLOSE, first_visible_close()
        )
        query = (
            cleaned_df.writeStream.format("parquet")
            .partitionBy(FIRST_CLOSE)
            .option(
                "checkpointLocation",
                get_checkpoint_path(output_dir, f"history_{entity.name}"),
            )
            .trigger(availableNow=True)
            .start(history_dir)
        )
        query.awaitTermination()
        return entity, spark.read.schema(cleaned_df.schema).parquet(history_dir)

    return dict(run_concurrently(spark, ingest_entity, ENTITIES))
