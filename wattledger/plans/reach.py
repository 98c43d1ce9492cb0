"""Change propagation: trace changed records through the joins of the close to the rows that depend on them.

Key sets use business column names. Each is materialized to scratch storage so that Spark knows its size: a small key
set filters a large table without shuffling it, while a large key set falls back to a regular join.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wattledger.functions import alias_columns
from wattledger.operators.joins import null_safe_semi_join
from wattledger.operators.normalize import Entity
from wattledger.operators.sets import union_all
from wattledger.plans.instruments import get_slip_billing_links
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, PLANT_MONTH_KEY
from wattledger.plans.vocabulary import get_column_mapping
from wattledger.session import materialize
from wattledger.sources.entities import (
    BANK_SLIPS,
    BILLINGS,
    CHARGES,
    CUSTOMER_MONTHS,
    EDGES,
    INSTANT_PAYMENTS,
)

BILLING, NODE = ["billing_id"], ["source"]


def get_distinct_keys(columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Materialize and return the distinct values of ``columns`` across all given DataFrames."""
    return materialize(union_all(df.select(*columns) for df in dfs).distinct(), "keys")


def rename_to_business_columns(entity: Entity, df: DataFrame) -> DataFrame:
    """Rename an entity's source columns to the business names used by key sets."""
    return df.select(*alias_columns(**get_column_mapping(entity)))


def filter_by_keys(entity: Entity, df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the entity rows that match one of ``keys``."""
    return null_safe_semi_join(
        df, keys.toDF(*map(get_column_mapping(entity).get, keys.columns))
    )


class History:
    """Version history of all records. Joins use every version, so links that have since changed are still followed."""

    def __init__(self, versions: Mapping[Entity, DataFrame]):
        self.versions = versions
        self._claims = get_slip_billing_links(versions[EDGES])

    def touched_plant_months(
        self, filter_new: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the plant months whose settlement may depend on a version selected by ``filter_new``."""

        def get_changed_records(entity: Entity) -> DataFrame:
            return rename_to_business_columns(
                entity, self._all_versions(entity, filter_new(self.versions[entity]))
            )

        def lookup(entity: Entity, keys: DataFrame) -> DataFrame:
            return rename_to_business_columns(
                entity, filter_by_keys(entity, self.versions[entity], keys)
            )

        slip_keys = get_distinct_keys(
            NODE,
            get_changed_records(BANK_SLIPS),
            get_slip_billing_links(filter_new(self.versions[EDGES])),
        )
        changed_payments = get_changed_records(INSTANT_PAYMENTS), null_safe_semi_join(
            self._claims, slip_keys
        )
        billing_keys = get_distinct_keys(
            BILLING, filter_new(self.versions[BILLINGS]), *changed_payments
        )
        customers = rename_to_business_columns(
            CUSTOMER_MONTHS, filter_new(self.versions[CUSTOMER_MONTHS])
        )
        month_keys = get_distinct_keys(
            CUSTOMER_MONTH_KEY,
            customers,
            get_changed_records(CHARGES),
            lookup(CHARGES, billing_keys),
        )
        return get_distinct_keys(PLANT_MONTH_KEY, lookup(CUSTOMER_MONTHS, month_keys))

    def behind(self, plant_months: DataFrame) -> "History":
        """Return the subset of the history needed to settle ``plant_months``. Other plant months may be incomplete."""

        def get_records(entity: Entity, keys: DataFrame) -> DataFrame:
            return self._all_versions(
                entity, filter_by_keys(entity, self.versions[entity], keys)
            )

        customers = get_records(CUSTOMER_MONTHS, plant_months)
        charges = get_records(
            CHARGES,
            get_distinct_keys(
                CUSTOMER_MONTH_KEY,
                rename_to_business_columns(CUSTOMER_MONTHS, customers),
            ),
        )
        billing_keys = get_distinct_keys(BILLING, charges)
        slip_keys = get_distinct_keys(
            NODE, null_safe_semi_join(self._claims, billing_keys)
        )
        filtered_versions = {
            CUSTOMER_MONTHS: customers,
            CHARGES: charges,
            BILLINGS: null_safe_semi_join(self.versions[BILLINGS], billing_keys),
            INSTANT_PAYMENTS: get_records(INSTANT_PAYMENTS, billing_keys),
            BANK_SLIPS: get_records(BANK_SLIPS, slip_keys),
            EDGES: null_safe_semi_join(self.versions[EDGES], slip_keys.toDF("target")),
        }
        return History({**self.versions, **filtered_versions})

    def _all_versions(self, entity: Entity, df: DataFrame) -> DataFrame:
        return null_safe_semi_join(
            self.versions[entity],
            get_distinct_keys(entity.key, df.dropna(subset=list(entity.key))),
        )
