"""Skew-tolerant joins, and join cardinality computed without running the join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, equal_null, lit, when, xxhash64

from wattledger.functions import all_not_null, alias_columns
from wattledger.operators.sieves import Sieve

_KEY_HASH = "_key_hash"


def skew_aware_join(
    facts_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join potentially skewed facts to a DataFrame that was just aggregated or deduplicated by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A side that is
    already partitioned by the key would skip its shuffle and leave the hot key in one task; adding the key's hash to
    the join keys prevents that. Spark can still broadcast a side that is small enough.
    """
    key_hash = xxhash64(*keys)
    facts_df = facts_df.withColumn(_KEY_HASH, key_hash)
    dimension_df = dimension_df.withColumn(_KEY_HASH, key_hash)
    return facts_df.join(dimension_df, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns, using null-safe equality.

    If the key types match, a bitmap pre-filter is applied first, so that few non-matching rows are shuffled when
    ``keys_df`` is too large to broadcast.
    """
    if df.select(*keys_df.columns).dtypes == keys_df.dtypes:
        df = Sieve.of(keys_df).caught(df)
    return _null_safe_join(df, keys_df, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys_df``: the complement of ``null_safe_semi_join``."""
    return _null_safe_join(df, keys_df, "left_anti")


def aggregate_per_node(df: DataFrame, node_col: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate per graph node, for expressions that need sort-based aggregation, such as the minimum of a string.

    Spark's sort compares an eight-byte prefix cheaply and falls back to full rows on ties. Node IDs all start with
    their type, so their hash is used as the leading grouping key instead.
    """
    return (
        df.groupBy(xxhash64(node_col).alias(_KEY_HASH), node_col)
        .agg(*agg_exprs)
        .drop(_KEY_HASH)
    )


def count_join_matches(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Count the ``left_rows``, the ``right_rows`` and the ``matches`` per left row for each join key value.

    Both inputs contain only their key columns, paired by position. Null keys never match. Both sides are counted in
    one aggregation, so the cost is linear regardless of the size of the join output.
    """
    keys = [f"key_{position}" for position in range(len(left_df.columns))]
    combined_df = left_df.toDF(*keys).withColumn("is_left", lit(True))
    combined_df = combined_df.unionByName(
        right_df.toDF(*keys).withColumn("is_left", lit(False))
    )
    counts_df = combined_df.groupBy(*keys).agg(
        *alias_columns(
            left_rows=count_if("is_left"), right_rows=count_if(~col("is_left"))
        )
    )
    match_count = when(all_not_null(keys), col("right_rows")).otherwise(0)
    return counts_df.select("left_rows", "right_rows", match_count.alias("matches"))


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_aliases = {name: f"wanted-{name}" for name in keys_df.columns}
    return df.join(
        keys_df.toDF(*key_aliases.values()),
        [equal_null(*col_pair) for col_pair in key_aliases.items()],
        how,
    )
