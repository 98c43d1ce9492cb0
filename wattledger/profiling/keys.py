"""Profiling of candidate keys, functional dependencies and join cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    lit,
    struct,
    unix_micros,
    when,
)

from wattledger.functions import all_not_null, alias_columns
from wattledger.operators.joins import count_join_matches
from wattledger.operators.normalize import Entity
from wattledger.operators.sets import unpivot_values, aggregate_by_label
from wattledger.schemas import INGESTED_AT


def profile_candidate_keys(
    df: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """For each candidate key, return exact counts of rows, rows with a null key column, and distinct and duplicate keys."""
    columns = list(
        dict.fromkeys(name for candidate in candidates for name in candidate)
    )
    key_counts = df.groupingSets(
        [[col(name) for name in candidate] for candidate in candidates], *columns
    ).agg(*alias_columns(left_out=grouping_id(), rows=F.count("*")))
    metrics = {}
    for candidate in candidates:
        # The grouping ID has one bit per column (last column least significant), set if the column is not in the grouping set.
        in_grouping_set = col("left_out") == sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in candidate
        )
        is_non_null_key = in_grouping_set & all_not_null(candidate)
        metrics["+".join(candidate)] = {
            "row_count": _coalesce_zero(F.sum(when(in_grouping_set, col("rows")))),
            "null_rows": _coalesce_zero(
                F.sum(when(in_grouping_set & ~is_non_null_key, col("rows")))
            ),
            "distinct_keys": count_if(is_non_null_key),
            "repeated_keys": count_if(is_non_null_key & (col("rows") > 1)),
            "max_rows": _coalesce_zero(F.max(when(is_non_null_key, col("rows")))),
        }
    return aggregate_by_label(key_counts, "key_columns", metrics)


def find_duplicate_keys(entity: Entity, versions: DataFrame) -> DataFrame:
    """Return duplicate keys with their load and variant counts, and whether rows conflict within the latest load."""
    content = struct(
        *[name for name in entity.kinds if name not in (*entity.key, INGESTED_AT)]
    ).alias("content")
    ingested_micros = unix_micros(INGESTED_AT)
    max_latest_content = F.max(struct(ingested_micros, "content"))["content"]
    min_latest_content = F.min(struct(-ingested_micros, "content"))["content"]
    return (
        versions.filter(all_not_null(entity.key))
        .select(*entity.key, INGESTED_AT, content)
        .groupBy(*entity.key)
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                loads=count_distinct(INGESTED_AT),
                variants=count_distinct("content"),
            ),
            (max_latest_content != min_latest_content).alias("conflict"),
        )
        .filter(col("row_count") > 1)
    )


def check_functional_dependencies(
    df: DataFrame, left_column: str, right_columns: Sequence[str]
) -> DataFrame:
    """Check whether ``left_column`` maps one-to-one to each of ``right_columns``, reporting both directions."""
    directions = {
        f"{from_column}>{to_column}": (from_column, to_column)
        for right_column in right_columns
        for from_column, to_column in (
            (left_column, right_column),
            (right_column, left_column),
        )
    }
    pairs = {
        name: struct(*alias_columns(value=from_column, partner=to_column))
        for name, (from_column, to_column) in directions.items()
    }
    distinct_counts = (
        df.select(unpivot_values(pairs, "direction", "pair"))
        .select("direction", "pair.*")
        .dropna()
        .groupBy("direction", "value")
        .agg(count_distinct("partner").alias("partners"))
    )
    metrics = {}
    for name, (from_column, to_column) in directions.items():
        fan_out = when(col("direction") == name, col("partners"))
        metrics[name] = {
            "from_column": lit(from_column),
            "to_column": lit(to_column),
            "from_values": F.count(fan_out),
            "single_valued": count_if(fan_out == 1),
            "multi_valued": count_if(fan_out > 1),
            "max_partners": _coalesce_zero(F.max(fan_out)),
        }
    return aggregate_by_label(distinct_counts, "direction", metrics).drop("direction")


def build_match_histogram(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Count left rows by their number of matching right rows, including zero."""
    match_counts = count_join_matches(left_keys, right_keys).filter(
        col("left_rows") > 0
    )
    return match_counts.groupBy("matches").agg(F.sum("left_rows").alias("left_rows"))


def predict_join_size(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Compute the exact row counts of the inner and left joins using only per-key row counts."""
    left_rows = col("left_rows")
    inner_join_rows = left_rows * col("matches")
    left_join_rows = greatest(inner_join_rows, left_rows)
    measures = {
        "left_rows": F.sum(left_rows),
        "right_rows": F.sum("right_rows"),
        "inner_rows": F.sum(inner_join_rows),
        "left_join_rows": F.sum(left_join_rows),
        "added_rows": F.sum(left_join_rows - left_rows),
        "largest_key_rows": F.max(inner_join_rows),
    }
    return count_join_matches(left_keys, right_keys).agg(
        *[_coalesce_zero(value).alias(name) for name, value in measures.items()]
    )


def _coalesce_zero(count: Column) -> Column:
    return coalesce(count, lit(0))
