"""Top-N selection per key, global row numbering and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from wattledger.operators.joins import skew_aware_join
from wattledger.session import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Filtering directly on the row number lets Spark apply the limit in each map task before the shuffle, so a hot key
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number all rows from 1 in a total order, without a single-partition sort.

    Rows are range-partitioned and numbered locally; only the per-partition counts go through a single task. The
    partitions are materialized first, because recomputing them would sample different range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "ranges",
    )
    partition_sizes_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    offsets_df = partition_sizes_df.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last_serial")).alias(
            "_shift"
        ),
    )
    # Safe to broadcast: the offsets have at most one row per shuffle partition.
    with_offsets_df = partitioned_df.join(broadcast(offsets_df), "_range")
    return with_offsets_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Rank the rows of each key from 1 by descending score, without sorting a whole key in one task.

    Keys and scores must not be null. As with SQL ``RANK``, ties share the best rank and leave gaps. A rank is derived
    from the difference in global row number between the key's first row and its first row with that score.
    """
    salt = xxhash64(*df.columns)
    numbered_df = add_global_row_number(
        df, [*map(asc, keys), desc(score_col), salt], rank_col
    )
    score_starts_df = numbered_df.groupBy(*keys, score_col).agg(
        F.min(rank_col).alias(rank_col)
    )
    ranks_df = skew_aware_join(
        score_starts_df,
        score_starts_df.groupBy(*keys).agg(F.min(rank_col).alias("_first")),
        keys,
    )
    return skew_aware_join(
        df,
        ranks_df.withColumn(rank_col, col(rank_col) - col("_first") + 1).drop("_first"),
        [*keys, score_col],
    )
