"""Cleaning, typing and deduplication of a raw table, driven by a description of its columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from wattledger import schemas
from wattledger.functions import all_not_null, dates, decimals, text
from wattledger.operators.ranking import first_per_key
from wattledger.operators.sieves import Sieve
from wattledger.schemas import INGESTED_AT
from wattledger.sinks.tables import DAILY, TableSpec

SOURCE_VERSION_TIME = "ingestion_time"
KEYLESS_ID = "_keyless_id"
_KEY_HASH = "key-hash"


@dataclass(frozen=True)
class Kind:
    """How a column arrives, what it becomes, and the expression that cleans it."""

    raw_type: DataType
    trusted_type: DataType
    clean: Callable[[str], Column]

    @property
    def widens(self) -> bool:
        """Whether cleaning only turns a whole number into a decimal, which changes neither order nor equality."""
        return (self.raw_type, self.trusted_type) == (schemas.LONG, schemas.DECIMAL)


TEXT = Kind(schemas.TEXT, schemas.TEXT, text.clean_text)
CODE = Kind(schemas.TEXT, schemas.TEXT, lambda name: upper(text.clean_text(name)))
NOTE = Kind(
    schemas.TEXT, schemas.TEXT, lambda name: text.clean_text(name, placeholders=("-",))
)
DATE = Kind(schemas.TEXT, schemas.DATE, dates.parse_date)
TIME = Kind(schemas.TEXT, schemas.TIME, dates.parse_timestamp)
INTEGER = Kind(schemas.LONG, schemas.LONG, col)
CENTS = Kind(schemas.LONG, schemas.DECIMAL, decimals.from_cents)
MEASURE = Kind(schemas.DOUBLE, schemas.DECIMAL, decimals.to_amount)
WHOLE_MEASURE = Kind(schemas.LONG, schemas.DECIMAL, decimals.to_amount)
TEXT_MEASURE = Kind(schemas.TEXT, schemas.DECIMAL, decimals.parse_amount)
LOAD_TIME = Kind(schemas.TIME, schemas.TIME, col)


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type: its raw table, the kinds of its columns in table order, its key and its layout."""

    name: str
    raw_name: str
    columns: Sequence[tuple[Kind, str]]
    key: tuple[str, ...]
    also_required: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    period: str = DAILY
    bulky: bool = False
    varied: tuple[str, ...] = ()

    @cached_property
    def kinds(self) -> dict[str, Kind]:
        """Every column with its kind, the load time last."""
        return {
            name: kind for kind, names in self.columns for name in names.split()
        } | {INGESTED_AT: LOAD_TIME}

    @property
    def required(self) -> tuple[str, ...]:
        """The columns without which a record cannot be trusted."""
        return self.key + self.also_required

    @cached_property
    def raw_schema(self) -> StructType:
        """The schema of the raw table."""
        return schemas.schema(
            *[(kind.raw_type, name) for name, kind in self.kinds.items()]
        )

    @cached_property
    def table(self) -> TableSpec:
        """The definition of the trusted table."""
        schema = schemas.schema(
            *[(kind.trusted_type, name) for name, kind in self.kinds.items()]
        )
        layout = {
            "period": self.period,
            "bulky": self.bulky,
            "varied": self.varied,
            "finish": self.widen,
        }
        return TableSpec(
            self.name,
            schema,
            self.required,
            self.partition_by,
            self.cluster_by,
            **layout
        )

    @cached_property
    def precedence(self) -> list[str]:
        """The columns that rank the versions of a key, each descending with nulls last.

        The newest load wins, then the newest source version. The remaining columns break ties, so that the winner
        never depends on row order or partitioning.
        """
        times = [
            name for name in (INGESTED_AT, SOURCE_VERSION_TIME) if name in self.kinds
        ]
        return times + [name for name in self.kinds if name not in (*times, *self.key)]

    def clean(self, raw: DataFrame) -> DataFrame:
        """Type every raw row. An unreadable value becomes null and no row is dropped."""
        return raw.select(*self._cleaned.values())

    def clean_compactly(self, raw: DataFrame) -> DataFrame:
        """Like ``clean``, but cents and whole measures stay integers until a winner is chosen.

        They rank alike, and take a third of a decimal's space in the sorts and the shuffle of the deduplication.
        """
        return raw.select(
            *[
                name if kind.widens else self._cleaned[name]
                for name, kind in self.kinds.items()
            ]
        )

    def tie_breakers(self, wanted: Sequence[str]) -> list[str]:
        """The part of the precedence that decides the wanted columns.

        Columns that rank after the last wanted one cannot change the wanted values. Leaving them out of the ordering
        lets the scan skip them, long payloads and descriptions included.
        """
        depth = max(
            (rank for rank, name in enumerate(self.precedence, 1) if name in wanted),
            default=0,
        )
        return self.precedence[:depth]

    def winners(self, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The given columns of each key's winning row, complete or not."""
        return self._finish(self._winning_rows(versions, columns), columns)

    def trusted(self, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The winners that have all required values. An older version never stands in for a rejected winner."""
        winners = self._winning_rows(versions, [*columns, *self.required])
        return self._finish(winners.filter(self.table.is_complete()), columns)

    def identify_keyless(self, versions: DataFrame) -> DataFrame:
        """Give rows without a full key a fingerprint, so that they are not mistaken for versions of one record."""
        fingerprint = sha2(to_json(struct("*")), 256)
        return versions.withColumn(
            KEYLESS_ID, when(~all_not_null(self.key), fingerprint)
        )

    def load_candidates(self, versions: DataFrame) -> DataFrame:
        """All that a load must either accept or quarantine: each key's winner and every row without a key."""
        return self.widen(self._candidates(versions))

    def sift_candidates(self, raw: DataFrame) -> DataFrame:
        """The ``load_candidates`` of a whole raw table, where most records have one version. They are not yet widened.

        A pass over the keys first finds those with several versions. The other rows are neither sorted nor shuffled.
        Rows are parted before they are cleaned, or else both parts would clean all of them.
        """
        keyed = raw.withColumn(
            _KEY_HASH, xxhash64(*[self._cleaned[name] for name in self.key])
        )
        repeats = Sieve.of_repeats(keyed.select(_KEY_HASH))
        unrivalled, rivals = map(
            self.clean_compactly, (repeats.passed(keyed), repeats.caught(keyed))
        )
        return unrivalled.unionByName(self._candidates(rivals))

    def widen(self, rows: DataFrame) -> DataFrame:
        """Turn into decimals the columns that ``clean_compactly`` left as integers."""
        return self._finish(rows, rows.columns)

    def _candidates(self, versions: DataFrame) -> DataFrame:
        numbered = versions.withColumn(
            KEYLESS_ID, when(~all_not_null(self.key), monotonically_increasing_id())
        )
        return first_per_key(
            numbered, [*self.key, KEYLESS_ID], self._descending
        ).select(*self.kinds)

    @cached_property
    def _cleaned(self) -> dict[str, Column]:
        return {name: kind.clean(name).alias(name) for name, kind in self.kinds.items()}

    @cached_property
    def _descending(self) -> list[Column]:
        return [desc(name) for name in self.precedence]

    def _winning_rows(self, versions: DataFrame, wanted: Sequence[str]) -> DataFrame:
        order = self._descending[: len(self.tie_breakers(wanted))]
        return (
            first_per_key(versions, self.key, order)
            if order
            else versions.selectExpr(*self.key).distinct()
        )

    def _finish(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select columns in their trusted types, widening those that ``clean_compactly`` left as integers."""
        integers = {
            field.name for field in rows.schema if field.dataType == schemas.LONG
        } & self.kinds.keys()
        return rows.select(
            *[self._cleaned[name] if name in integers else name for name in columns]
        )
