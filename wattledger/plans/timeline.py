"""Point-in-time settlement and reporting for a range of monthly closes at once.

Closes are numbered by month, and each row carries a validity interval (``SPAN``) of close numbers. A customer month is
settled once per interval in which its inputs are unchanged, and plant months are aggregated the same way. Cost
therefore scales with the number of changes, not the number of closes. The business rules match those of a single close.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
    make_date,
    month,
    sequence,
    sort_array,
    year,
)

from wattledger.functions import ColumnLike, as_column, alias_columns
from wattledger.operators.intervals import (
    SINCE,
    SPAN,
    UNTIL,
    split_at_boundaries,
    temporal_join,
    collect_interval_boundaries,
)
from wattledger.operators.normalize import Entity
from wattledger.operators.ranking import first_per_key
from wattledger.operators.sets import union_with_label
from wattledger.operators.sieves import Sieve
from wattledger.plans import payout
from wattledger.plans.books import SETTLEMENT_INPUTS
from wattledger.plans.instruments import (
    INSTRUMENT_COUNTS,
    count_instruments,
    get_slip_billing_links,
)
from wattledger.plans.performance import is_closed, compute_performance, roll_up_plants
from wattledger.plans.reach import BILLING, NODE
from wattledger.plans.settlement import settle_customers
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, GRACE_DAYS, PLANT_MONTH_KEY
from wattledger.plans.vocabulary import get_column_mapping
from wattledger.schemas import INGESTED_AT
from wattledger.session import run_concurrently, materialize
from wattledger.sources import entities

CLOSE = "close"
# Column holding the first close in which a version is visible.
FIRST_CLOSE = "first_close"
# Columns that trace a settlement row back to its source records and are not used in any aggregate.
_LINEAGE_COLUMNS = (
    *(
        "installation",
        "charge_id",
        "place_id",
        "charge_status",
        "billing_status",
        "bucket",
    ),
    *("charge_created_at", "billing_created_at", "due_date", "original_due_date"),
)


def close_number(day: dt.date) -> int:
    """Return the number of the close that runs on the first of the month containing ``day``."""
    return day.year * 12 + day.month - 1


def close_run_date(close: ColumnLike) -> Column:
    """Return the run date for a close number."""
    return make_date(
        floor(as_column(close) / 12).cast("int"), as_column(close) % 12 + 1, lit(1)
    )


def first_visible_close() -> Column:
    """Return the number of the first close that runs on or after a row's UTC ingestion date."""
    day_before = date_sub(col(INGESTED_AT).cast("date"), 1)
    return year(day_before) * 12 + month(day_before)


class Timeline:
    """Computes consecutive ``closes`` from the cleaned ``versions`` of all entities, which must include ``FIRST_CLOSE``."""

    def __init__(
        self,
        versions: Mapping[Entity, DataFrame],
        closes: range,
        grace_days: int = GRACE_DAYS,
    ):
        self._versions = versions
        self._first = closes[0]
        self._last = closes[-1]
        self._grace_days = grace_days

    def trusted(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the complete versions that are current in at least one close, with business names and ``SPAN``.

        The latest ingested version always takes precedence, so deduplicating once per key and close covers all closes.
        A key with a single version stays valid through the last close and skips the sort and shuffle.
        """
        source_names = get_column_mapping(entity)
        selected_columns = {
            name: source_names[name] for name in columns or source_names
        }
        order_by = [
            desc(name)
            for name in entity.tie_breakers(
                [*selected_columns.values(), *entity.required, INGESTED_AT]
            )
        ]
        loaded = self._loaded(entity)
        duplicate_filter = Sieve.of_repeats(loaded.select(*entity.key))
        deduplicated = first_per_key(
            duplicate_filter.caught(loaded), [*entity.key, SINCE], order_by
        )
        single_versions = duplicate_filter.passed(loaded).withColumn(
            UNTIL, lit(self._last)
        )
        with_intervals = deduplicated.withColumn(
            UNTIL, self._until_next(entity.key)
        ).unionByName(single_versions)
        return with_intervals.filter(entity.table.is_complete()).select(
            *alias_columns(**selected_columns), *SPAN
        )

    def settlement(self) -> DataFrame:
        """Settle every customer month, returning one row per ``SPAN`` in which its source records are unchanged."""
        inputs = [
            self.trusted(entity, *columns, INGESTED_AT)
            for entity, columns in SETTLEMENT_INPUTS.items()
        ]
        inputs.append(self._instrument_counts())
        spark = inputs[0].sparkSession
        customers, charges, billings, counts = run_concurrently(
            spark, lambda df: materialize(df, "spans"), inputs
        )

        payment_intervals = billings.select(*BILLING, *SPAN).union(
            counts.select(*BILLING, *SPAN)
        )
        charge_payments = temporal_join(
            charges.select(*CUSTOMER_MONTH_KEY, *BILLING, *SPAN),
            payment_intervals,
            BILLING,
        )
        boundaries = materialize(
            collect_interval_boundaries(
                CUSTOMER_MONTH_KEY, customers, charges, charge_payments
            ),
            "turning-points",
        )
        charges = materialize(
            split_at_boundaries(charges, boundaries).drop(UNTIL), "charges"
        )
        billing_boundaries = charges.groupBy(*BILLING).agg(
            sort_array(collect_set(SINCE)).alias("points")
        )
        aggregations = {name: F.sum(name) for name in INSTRUMENT_COUNTS}
        aggregations = alias_columns(
            **aggregations, instruments_ingested_at=F.max("instruments_ingested_at")
        )
        counts = (
            split_at_boundaries(counts, billing_boundaries)
            .groupBy(*BILLING, SINCE)
            .agg(*aggregations)
        )
        billings = split_at_boundaries(billings, billing_boundaries).drop(UNTIL)
        return settle_customers(
            split_at_boundaries(customers, boundaries),
            charges,
            billings,
            counts,
            self._grace_days,
            [SINCE],
        )

    def rollup(self) -> DataFrame:
        """Aggregate every plant month, returning one row per ``SPAN`` in which its customer months are unchanged."""
        settlement = materialize(
            self.settlement().drop(*_LINEAGE_COLUMNS), "settlement"
        )
        return roll_up_plants(
            split_at_boundaries(
                settlement, collect_interval_boundaries(PLANT_MONTH_KEY, settlement)
            ),
            SPAN,
        )

    def reports(self, rollup: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the payout report and the withheld closed plant months for each ``CLOSE``, computed from ``rollup``."""
        plants = _explode_by_close(
            materialize(self.trusted(entities.PLANT_MONTHS), "plants")
        )
        closed_rollup = _explode_by_close(rollup).filter(
            is_closed(close_run_date(CLOSE))
        )
        performance = compute_performance(
            plants, closed_rollup, close_run_date(CLOSE), [CLOSE]
        ).filter("closed")
        banded = payout.assign_bands(
            performance, _explode_by_close(self.trusted(entities.RATE_BANDS)), [CLOSE]
        )
        banded = materialize(banded.select(*payout.REPORT_INPUTS, CLOSE), "banded")
        return payout.build_payout_report(
            banded, plants, self._grace_days, [CLOSE]
        ), payout.withheld(banded)

    def _instrument_counts(self) -> DataFrame:
        """Count instruments per billing and ``SPAN``, which bounds the row count however often a billing is reissued."""
        links = get_slip_billing_links(self._loaded(entities.EDGES), SINCE)
        links = links.groupBy(*NODE, SINCE).agg(F.max("billing_id").alias("billing_id"))
        max_billing_id = F.max("billing_id").over(
            Window.partitionBy(*NODE).orderBy(SINCE)
        )
        link_intervals = links.withColumns(
            {"billing_id": max_billing_id, UNTIL: self._until_next(NODE)}
        )
        slips = temporal_join(
            self.trusted(entities.BANK_SLIPS, *NODE, "status", INGESTED_AT),
            link_intervals,
            NODE,
        )
        transfers = self.trusted(
            entities.INSTANT_PAYMENTS, *BILLING, "status", INGESTED_AT
        )
        return count_instruments(
            union_with_label({"boleto": slips, "pix": transfers}, "instrument_type"),
            SPAN,
        )

    def _loaded(self, entity: Entity) -> DataFrame:
        visible_versions = self._versions[entity].filter(col(FIRST_CLOSE) <= self._last)
        return visible_versions.withColumn(
            SINCE, greatest(FIRST_CLOSE, lit(self._first))
        )

    def _until_next(self, key_columns: list[str] | tuple[str, ...]) -> Column:
        return (
            lead(SINCE, default=self._last + 1).over(
                Window.partitionBy(*key_columns).orderBy(SINCE)
            )
            - 1
        )


def _explode_by_close(df: DataFrame) -> DataFrame:
    return df.withColumn(CLOSE, explode(sequence(*SPAN))).drop(*SPAN)
