"""Joins on validity intervals. Intervals are inclusive at both ends and are never exploded into individual points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    sequence,
    sort_array,
    struct,
    transform,
)

from wattledger.functions import alias_columns
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.sets import unpivot_values, union_all

# The columns holding the inclusive integer bounds of a row's validity interval.
SINCE, UNTIL = SPAN = ("since", "until")


def find_overlapping_pairs(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the ``earlier`` and ``later`` pairs of differing rows per key in which each starts by the other's end.

    A sweep line over each key's sorted endpoints indexes the days on which an interval starts. A row matches the rows
    whose start index lies between its own and the index reached at its end, and every such index has at least one row.
    The cost is therefore the sort plus the output size, regardless of interval length. Only distinct days are swept,
    so the date range bounds the window size of a hot key. Rows with a null key or endpoint are ignored.
    """
    df = df.dropna(subset=[*keys, start_col, end_col])
    intervals_df = df.select(
        *keys,
        start_col,
        end_col,
        struct(start_col, *df.drop(*keys, start_col).columns).alias("row")
    )
    endpoints_df = intervals_df.select(
        *keys, unpivot_values({"start": start_col, "end": end_col}, "event", "day")
    )
    days_df = endpoints_df.groupBy(*keys, "day").agg(
        bool_or(col("event") == "start").alias("has_start")
    )
    day_index_df = days_df.select(
        *keys,
        "day",
        count_if("has_start").over(Window.partitionBy(*keys).orderBy("day"))
    )

    indexed_df = skew_aware_join(
        intervals_df,
        day_index_df.toDF(*keys, start_col, "number"),
        [*keys, start_col],
        "inner",
    )
    active_df = skew_aware_join(
        indexed_df,
        day_index_df.toDF(*keys, end_col, "reached"),
        [*keys, end_col],
        "inner",
    ).filter("number <= reached")
    active_df = active_df.select(
        *keys,
        *alias_columns(earlier="row", number=explode(sequence("number", "reached")))
    )
    pairs_df = skew_aware_join(
        active_df,
        indexed_df.select(*keys, "number", *alias_columns(later="row")),
        [*keys, "number"],
        "inner",
    )
    earlier, later = col("earlier"), col("later")
    return pairs_df.filter(
        (earlier < later) & (earlier[start_col] <= later[end_col])
    ).drop("number")


def temporal_join(
    facts_df: DataFrame, versions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows with equal keys and overlapping ``SPAN`` intervals, narrowing each pair's span to the intersection."""
    right_df = versions_df.withColumnsRenamed(
        {SINCE: "other_since", UNTIL: "other_until"}
    )
    intersection = {
        SINCE: greatest(SINCE, "other_since"),
        UNTIL: least(UNTIL, "other_until"),
    }
    joined_df = skew_aware_join(facts_df, right_df, keys, "inner").withColumns(
        intersection
    )
    return joined_df.filter(col(SINCE) <= col(UNTIL)).drop("other_since", "other_until")


def collect_interval_boundaries(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Collect, per key, the sorted ``points`` at which a row of any input becomes valid or stops being valid."""
    boundary = explode(array(SINCE, col(UNTIL) + 1)).alias("point")
    boundaries_df = union_all(df.select(*keys, boundary) for df in dfs)
    return boundaries_df.groupBy(*keys).agg(
        sort_array(collect_set("point")).alias("points")
    )


def split_at_boundaries(df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Split each row's ``SPAN`` into segments that start at its key's boundary ``points``.

    DataFrames split at the same boundaries can then be joined or grouped on ``SINCE``.
    """

    def build_segment(point: Column, index: Column) -> Column:
        return struct(
            point.alias(SINCE),
            coalesce(get("points", index + 1) - 1, UNTIL).alias(UNTIL),
        )

    points_in_span = F.filter(
        "points", lambda point: point.between(col(SINCE), col(UNTIL))
    )
    joined_df = skew_aware_join(
        df, boundaries_df, boundaries_df.drop("points").columns, "inner"
    ).withColumn("points", points_in_span)
    return joined_df.select(
        *df.drop(*SPAN).columns, inline(transform("points", build_segment))
    )
