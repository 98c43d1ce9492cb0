"""Union, unpivot and diff operations on DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from wattledger.functions import ColumnLike, as_column, alias_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def unpivot_values(
    values: Mapping[str, ColumnLike], label_col: str, value_col: str
) -> Column:
    """Build a generator expression that unpivots named values of the same type to one row each, in a single pass."""
    structs = [
        struct(lit(name).alias(label_col), as_column(value).alias(value_col))
        for name, value in values.items()
    ]
    return inline(array(*structs))


def aggregate_by_label(
    df: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates with the same schema in one pass, and return one labelled row per set.

    Every set produces a row, even if the input is empty.
    """
    structs = [
        struct(lit(label).alias(label_col), *alias_columns(**agg_exprs))
        for label, agg_exprs in aggs_by_label.items()
    ]
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the conditions that are true."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def symmetric_difference(
    left_df: DataFrame, right_df: DataFrame, side_labels: Sequence[str]
) -> DataFrame:
    """Return the distinct rows found in only one input, labelled with their ``side``. Comparison is null-safe.

    Each input is scanned once, whereas subtracting in both directions would scan it twice.
    """
    return (
        union_with_label(
            dict(zip(side_labels, (left_df, right_df), strict=True)), "side"
        )
        .groupBy(*left_df.columns)
        .agg(F.min("side").alias("side"), F.max("side").alias("last_side"))
        .filter(col("side") == col("last_side"))
        .select("side", *left_df.columns)
    )


def diff_row_counts(
    before_df: DataFrame, after_df: DataFrame, delta_col: str
) -> DataFrame:
    """Return each distinct row whose count differs between the inputs, with the net change in ``delta_col``."""
    signed_df = before_df.withColumn(delta_col, lit(-1)).unionByName(
        after_df.withColumn(delta_col, lit(1))
    )
    return (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum(delta_col).alias(delta_col))
        .filter(col(delta_col) != 0)
    )
