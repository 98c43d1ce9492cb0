"""Versioned Parquet tables with atomic overwrites and updates.

Overwriting a Parquet folder deletes the old rows before the new ones are committed. Each version is therefore written
to a new folder, validated there, and committed only when its edition is published, so a failed or interrupted load
leaves the previous version readable. Each version has a manifest listing its data folders. After an update, unchanged
periods still point to the existing folders. Nothing is ever deleted; expiring folders that are not ``in_use`` is left
to the storage retention policy.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    explode,
    lit,
    sequence,
    to_date,
    when,
)
from pyspark.sql.types import StructField, StructType

from wattledger.errors import DataQualityError
from wattledger.functions import all_not_null
from wattledger.operators.joins import null_safe_anti_join
from wattledger.operators.sets import true_condition_names, diff_row_counts
from wattledger.operators.sieves import Sieve
from wattledger.session import materialize
from wattledger.sinks.editions import Edition
from wattledger.sinks.files import escape_glob, parquet_table_ref, read_parquet_folders

VERSION_FILE = "_version.json"
DAILY, MONTHLY = "yyyy-MM-dd", "yyyy-MM"
# Default period for rejected rows, rows with a null date, and all rows of a table with no date partitioning.
NO_PERIOD = "none"
# Each update adds files to the periods it affects. A period is compacted after this many updates.
PATCHES_PER_COMPACTION = 8

# Source column names cannot contain hyphens, so they never collide with these internal columns.
_STATE = "row-state"
_PERIOD = "row-period"
_GAINED = "rows-gained"


def new_attempt_folder(path: str, number: int) -> str:
    """Return a unique folder path for one attempt at a numbered write, so retries need no cleanup."""
    return f"{path}/{number:08d}-{uuid.uuid4().hex}"


def parse_folder_number(folder: str) -> int:
    """Extract the write number from a path returned by ``new_attempt_folder``."""
    return int(folder.rpartition("/")[2].partition("-")[0])


@dataclass(frozen=True)
class TableSpec:
    """The schema and physical layout of a table.

    Rows are quarantined if a ``required`` column is null or the ``rejected_if`` flag is set. Valid rows are
    partitioned by the date column ``partition_by``, with one folder per ``period``, and sorted by ``cluster_by``
    within each day. Schema evolution is allowed only if ``evolves`` is set.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    evolves: bool = False
    rejected_if: str | None = None
    period: str = DAILY
    # Whether each task holds enough rows per period to fill a file, so the write can skip the shuffle.
    bulky: bool = False
    # Columns with high cardinality within a period. Parquet would build a dictionary only to fall back to plain encoding.
    varied: tuple[str, ...] = ()
    # Post-shuffle transform that expands rows staged in a compact form. It must leave already expanded rows unchanged.
    finish: Callable[[DataFrame], DataFrame] | None = None

    def is_complete(self) -> Column:
        """Return a condition that is true if all required columns are non-null and the row is not flagged as rejected."""
        has_required = all_not_null(self.required)
        return (
            has_required & ~col(self.rejected_if) if self.rejected_if else has_required
        )

    def conform(self, df: DataFrame, *extra_fields: StructField) -> DataFrame:
        """Apply the declared schema's column order, types and comments. Raise if a declared column is missing."""
        missing_columns = set(self.schema.names) - set(df.columns)
        if missing_columns:
            raise DataQualityError(
                f"{self.name} needs the columns {sorted(missing_columns)}"
            )
        return df.to(StructType([*self.schema, *extra_fields]))

    def period_of_row(self) -> Column:
        """Return the expression for a row's period partition value."""
        date_col = col(self.partition_by) if self.partition_by else lit(None)
        return coalesce(
            when(self.is_complete(), date_format(date_col, self.period)), lit(NO_PERIOD)
        )

    def partitions(self) -> dict[str, Column]:
        """Return the partition column expressions, keyed by column name."""
        columns = {}
        if self.required:
            columns[_STATE] = when(self.is_complete(), "accepted").otherwise("rejected")
        if self.partition_by:
            columns[_PERIOD] = self.period_of_row()
        return columns


class TableChanges(NamedTuple):
    """The rows removed from and added to a table, including quarantined rows. An updated row appears in both."""

    removed: DataFrame
    added: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The before and after images of all changed rows."""
        return self.removed.union(self.added)


class _Part(NamedTuple):
    folder: str
    rejected: bool
    period: str

    @staticmethod
    def at(folder: str) -> "_Part":
        """Parse the partition values from a folder path."""
        return _Part(
            folder,
            f"{_STATE}=rejected" in folder,
            folder.partition(f"{_PERIOD}=")[2] or NO_PERIOD,
        )


class Table:
    """A versioned table in an edition, including its quarantined rows. Reads reflect the edition's staged changes."""

    def __init__(self, edition: Edition, layer: str, spec: TableSpec):
        self.edition, self.spec = edition, spec
        self._name = f"{layer}/{spec.name}"
        self.path = f"{edition.root}/{self._name}"
        self._description, self._scan = cache(self._describe), cache(self._open)

    @property
    def version(self) -> str | None:
        """The name of the current version's folder, or None if the table has never been written."""
        return self.edition.version(self._name)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read accepted rows, optionally for given months (e.g. ``2025-01``). Pruned partitions are never listed."""
        return self._scan(*[part for part in self._parts(months) if not part.rejected])

    def read_with_rejected(self, months: Collection[str] | None = None) -> DataFrame:
        """Read accepted rows, optionally for given months, plus all quarantined rows."""
        return self._scan(*self._parts(months))

    def quarantine(self) -> DataFrame:
        """Read rejected rows, adding a ``missing`` column that lists each row's null required columns."""
        missing_columns = true_condition_names(
            {name: col(name).isNull() for name in self.spec.required}
        )
        return self._scan(
            *[part for part in self._parts() if part.rejected]
        ).withColumn("missing", missing_columns)

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read both accepted and quarantined rows for the given periods."""
        return self._scan(*[part for part in self._parts() if part.period in periods])

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the distinct periods in ``df``. Periods are months or days, so the result is small enough to collect."""
        return {
            period
            for (period,) in df.select(self.spec.period_of_row()).distinct().collect()
        }

    def written_schema(self) -> StructType:
        """Return the schema the current version was written with."""
        return StructType.fromJson(self._description(self.version)["schema"])

    def as_sql(self) -> str:
        """Return a SQL subquery over the currently accepted rows that can run in any session."""
        if folders := [part.folder for part in self._parts() if not part.rejected]:
            return f"(SELECT * FROM {parquet_table_ref(self.path, folders)})"
        typed_nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
            for field in self.spec.schema
        )
        return f"(SELECT {typed_nulls} WHERE false)"

    def in_use(self) -> set[str]:
        """Return the version folders referenced by the current version."""
        versions = {
            self.version,
            *(part.folder.partition("/")[0] for part in self._parts()),
        }
        return {f"{self.path}/{version}" for version in versions if version}

    def replace(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Overwrite the table with ``df``, publish the edition, and return the accepted rows."""
        self.stage(df, strict)
        self.edition.publish()
        return self.read()

    def stage(
        self,
        df: DataFrame,
        strict: bool = False,
        periods: Collection[str] | None = None,
    ) -> None:
        """Stage a version that overwrites the whole table with ``df``, or only the given ``periods``.

        In strict mode, a version containing rejected rows raises an error and is not staged.
        """
        partition_cols = self.spec.partitions()
        finalize = self.spec.finish
        df = df.withColumns(partition_cols) if finalize else self._placed(df)
        if not self.spec.bulky:
            df = self._gathered(df)
        if finalize:
            # A projection that only changes column comments would be optimized away, so the files would lack them.
            df, column_metadata = finalize(df), {
                field.name: field.metadata for field in self.spec.schema
            }
            df = df.select(
                *[
                    col(name).alias(name, metadata=column_metadata.get(name, {}))
                    for name in df.columns
                ]
            )
            df = self.spec.conform(df, *[df.schema[name] for name in partition_cols])
        self._stage(df, strict, periods, {})

    def _stage(
        self,
        df: DataFrame,
        strict: bool,
        periods: Collection[str] | None,
        patch_counts: dict[str, int],
    ) -> None:
        if self.version and not self.spec.evolves:
            self._check_definition()
        if self.version and periods is not None and not periods:
            return
        version = new_attempt_folder(self.path, self.edition.number + 1).rpartition(
            "/"
        )[2]
        unchanged_parts = (
            []
            if periods is None
            else [part for part in self._parts() if part.period not in periods]
        )
        parts = unchanged_parts + self._write(df, version)
        if strict and (
            rejected_paths := [
                f"{self.path}/{part.folder}" for part in parts if part.rejected
            ]
        ):
            raise DataQualityError(
                f"{self.spec.name}: rows lack required values or are out of range, see {rejected_paths[0]}"
            )
        manifest = {
            "schema": self.spec.schema.jsonValue(),
            "period": self.spec.period,
            "parts": parts,
        }
        unchanged_periods = {part.period for part in unchanged_parts}
        manifest["patches"] = {
            period: count
            for period, count in self._patches().items()
            if period in unchanged_periods
        } | patch_counts
        self.edition.files.create(
            f"{self.path}/{version}/{VERSION_FILE}", json.dumps(manifest)
        )
        self.edition.stage(self._name, version)

    def stage_change(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        key_cols: Sequence[str],
        strict: bool = False,
    ) -> TableChanges:
        """Stage a version that replaces the rows in ``old_df`` with those in ``new_df``, and return the changes.

        Each row of ``old_df`` must be the only stored row with its ``key_cols`` values. Rows present in both inputs are
        treated as unchanged, and only periods with added or removed rows are rewritten. The remaining rows of those
        periods are copied without a shuffle, except for a compaction every ``PATCHES_PER_COMPACTION`` updates.
        """
        diff_df = diff_row_counts(
            self.spec.conform(old_df), self.spec.conform(new_df), _GAINED
        )
        diff_df = materialize(diff_df, f"{self.spec.name}-change")
        count_delta = col(_GAINED)
        added_df = diff_df.filter(count_delta > 0).withColumn(
            _GAINED, explode(sequence(lit(1), count_delta))
        )
        changes = TableChanges(
            diff_df.filter(count_delta < 0).drop(_GAINED), added_df.drop(_GAINED)
        )
        periods = self.periods_of(diff_df)
        previous_counts = self._patches()
        removed_keys = changes.removed.select(*key_cols)
        patch_counts = {
            period: count
            for period in periods
            if (count := previous_counts.get(period, 0) + 1) < PATCHES_PER_COMPACTION
        }
        patched_df = self.read_periods(patch_counts)
        key_filter = Sieve.of(removed_keys)
        to_shuffle_df = null_safe_anti_join(
            key_filter.caught(patched_df).union(
                self.read_periods(periods - patch_counts.keys())
            ),
            removed_keys,
        )
        output_df = self._placed(key_filter.passed(patched_df)).union(
            self._gathered(self._placed(to_shuffle_df.union(changes.added)))
        )
        self._stage(output_df, strict, periods, patch_counts)
        return changes

    def remember(self, run_id: str) -> None:
        """Mark the current version as written by this run, so ``recall`` can restore it after an interruption."""
        self.edition.files.create(f"{self.path}/{self.version}/{_run_marker(run_id)}")

    def recall(self, run_id: str) -> bool:
        """Restage the latest version written by this run unless it is stale. Return whether a version was staged."""
        run_versions = self.edition.files.folders_holding(
            self.path, _run_marker(run_id)
        )
        current = self.version or ""
        candidates = [
            version
            for version in run_versions
            if version == current
            or version.partition("-")[0] > current.partition("-")[0]
        ]
        if candidates:
            self.edition.stage(self._name, candidates[-1])
        return bool(candidates)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and append the partition columns."""
        return self.spec.conform(df).withColumns(self.spec.partitions())

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns. Unlike a repartition, this splits a skewed period across tasks."""
        return (
            df.hint("rebalance", *map(col, self.spec.partitions()))
            if self.spec.partition_by
            else df
        )

    def _patches(self) -> dict[str, int]:
        """Return the number of updates to each period since it was last compacted or overwritten."""
        return (
            self._description(self.version).get("patches", {}) if self.version else {}
        )

    def _write(self, df: DataFrame, version: str) -> list[_Part]:
        partition_cols = self.spec.partitions()
        sort_cols = self.spec.cluster_by
        if self.spec.partition_by and self.spec.period != DAILY:
            sort_cols = (to_date(self.spec.partition_by), *sort_cols)
        if sort_cols:
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False for name in self.spec.varied
        }
        writer = df.write.options(**encoding_options).option(
            "parquet.compression.codec.zstd.level", 1
        )
        writer.partitionBy(*partition_cols).parquet(
            f"{self.path}/{version}", compression="zstd"
        )

        folders, root, list_names = (
            [version],
            escape_glob(self.path),
            self.edition.files.names,
        )
        for column in partition_cols:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in list_names(f"{root}/{folder}/{column}=*")
            ]
        return list(map(_Part.at, folders))

    def _parts(self, months: Collection[str] | None = None) -> list[_Part]:
        parts = map(
            _Part._make,
            self._description(self.version)["parts"] if self.version else [],
        )
        return [
            part
            for part in parts
            if months is None or part.rejected or part.period[: len(MONTHLY)] in months
        ]

    def _describe(self, version: str) -> dict:
        return json.loads(
            self.edition.files.read(f"{self.path}/{version}/{VERSION_FILE}")
        )

    def _open(self, *parts: _Part) -> DataFrame:
        folders = [f"{escape_glob(self.path)}/{part.folder}" for part in parts]
        return read_parquet_folders(self.edition.spark, self.spec.schema, folders)

    def _check_definition(self) -> None:
        stored_schema = self.written_schema()
        if stored_schema.simpleString() != self.spec.schema.simpleString():
            raise DataQualityError(
                f"{self.spec.name} already exists with other columns: {stored_schema.simpleString()}"
            )
        if self._description(self.version)["period"] != self.spec.period:
            raise DataQualityError(
                f"{self.spec.name} already exists with other periods"
            )


def _run_marker(run_id: str) -> str:
    return f"_RUN_{run_id.encode().hex()}"
