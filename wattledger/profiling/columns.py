"""Column-level profiling. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattledger import schemas
from wattledger.functions import ColumnLike, all_not_null, as_column, alias_columns
from wattledger.functions.text import clean_text, strip
from wattledger.operators import normalize
from wattledger.operators.sets import unpivot_values, aggregate_by_label

# 2^14 registers give a standard error below 1% in a few kilobytes per column.
SKETCH_BITS = 14
MAX_TRACKED_KEYS = 10_000
NUM_MERGE_GROUPS = 1024


def rounded_quotient(numerator: Column, count: Column, data_type: str) -> Column:
    """Divide a scale-2 sum by a count, rounding half away from zero to ``data_type``. Return null if the count is 0."""
    return try_divide(
        numerator.cast("decimal(22,2)"), count.cast("decimal(19,0)")
    ).cast(data_type)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, nullability, and null and blank counts."""
    row_count = F.count("*")
    metrics = {}
    for position, field in enumerate(df.schema, 1):
        column = col(f"`{field.name}`")
        metrics[field.name] = {
            "position": lit(position),
            "data_type": lit(field.dataType.simpleString()),
            "nullable": lit(field.nullable),
            "row_count": row_count,
            "null_count": row_count - F.count(column),
            "blanks": (
                count_if(strip(column) == "")
                if field.dataType == schemas.TEXT
                else lit(0).cast("bigint")
            ),
        }
    null_percent = rounded_quotient(
        col("null_count") * 100, col("row_count"), "decimal(5,2)"
    )
    return aggregate_by_label(df, "column_name", metrics).select(
        *(
            "column_name",
            "position",
            "data_type",
            "nullable",
            "row_count",
            "null_count",
        ),
        *alias_columns(null_percent=null_percent, blanks="blanks"),
    )


def describe_dates(entity: normalize.Entity, raw_df: DataFrame) -> DataFrame:
    """Profile each raw date or timestamp column: missing and unparseable values, range, and times before ``create_at``."""
    date_types = {
        name: field_type
        for name, field_type in entity.kinds.items()
        if field_type in (normalize.DATE, normalize.TIME)
    }
    parsed_df = raw_df.select(
        *[
            field_type.clean(name).cast("timestamp").alias(name)
            for name, field_type in date_types.items()
        ],
        *[clean_text(name).isNull().alias(f"{name}_missing") for name in date_types],
    )
    metrics = {}
    for name, field_type in date_types.items():
        missing_count = count_if(f"{name}_missing")
        is_comparable = (
            field_type is normalize.TIME
            and name != "create_at"
            and "create_at" in date_types
        )
        before_creation = (
            count_if(col(name) < col("create_at"))
            if is_comparable
            else lit(None).cast("bigint")
        )
        metrics[name] = {
            "missing": missing_count,
            "unreadable": F.count("*") - missing_count - F.count(name),
            "readable": F.count(name),
            "earliest": F.min(name),
            "latest": F.max(name),
            "before_creation": before_creation,
        }
    return aggregate_by_label(parsed_df, "column_name", metrics)


def count_missing_required_values(
    entity: normalize.Entity, versions: DataFrame
) -> DataFrame:
    """For each required column, count the cleaned rows where it is null and the keys whose latest record it would fail."""
    # If only the key is required, no latest record can be rejected, so the largest tables skip deduplication here.
    flagged_df = (
        _append_latest_records(entity, versions)
        if entity.also_required
        else versions.withColumn("wins", lit(False))
    )
    is_latest = col("wins")
    metrics = {
        name: {
            "missing_rows": count_if(col(name).isNull() & ~is_latest),
            "rejected_keys": count_if(col(name).isNull() & is_latest),
        }
        for name in entity.required
    }
    return aggregate_by_label(flagged_df, "column_name", metrics)


def count_row_outcomes(entity: normalize.Entity, versions: DataFrame) -> DataFrame:
    """Return a single row that counts all raw rows by outcome: null key, superseded, rejected or trusted."""
    has_key = all_not_null(entity.key)
    is_complete = entity.table.is_complete()
    flagged_df = _append_latest_records(entity, versions)
    is_raw, is_latest = ~col("wins"), col("wins")
    return flagged_df.agg(
        *alias_columns(
            raw_rows=count_if(is_raw),
            keyless_rows=count_if(is_raw & ~has_key),
            superseded_rows=count_if(is_raw & has_key) - count_if(is_latest),
            rejected_rows=count_if(is_latest & ~is_complete),
            trusted_rows=count_if(is_latest & is_complete),
        )
    )


def aggregate_by_segment(
    df: DataFrame, dimensions: Mapping[str, ColumnLike], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate by each of several dimensions in one pass, returning one row per ``dimension`` and ``segment``."""
    string_dimensions = {
        name: as_column(value).cast("string") for name, value in dimensions.items()
    }
    segmented_df = df.select(
        "*", unpivot_values(string_dimensions, "dimension", "segment")
    )
    return segmented_df.groupBy("dimension", "segment").agg(*measures)


def count_rule_outcomes(
    df: DataFrame, rules: Mapping[str, Column], output_columns: Sequence[str]
) -> DataFrame:
    """Count the outcomes of each nullable boolean rule, returning one row per rule.

    ``output_columns`` names the five result columns: the rule, then its total, true, false and null row counts.
    """
    outcomes = df.select(*alias_columns(**rules))
    counts = {
        rule: (
            F.count("*"),
            count_if(rule),
            count_if(~col(rule)),
            count_if(col(rule).isNull()),
        )
        for rule in rules
    }
    return aggregate_by_label(
        outcomes,
        output_columns[0],
        {
            rule: dict(zip(output_columns[1:], counts[rule], strict=True))
            for rule in rules
        },
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    Only sketches are shuffled. Values are hashed first because the sketch supports neither doubles nor timestamps
    and would skip empty strings.
    """
    partial_aggs, metrics = [], {}
    for position, name in enumerate(df.columns):
        column = col(f"`{name}`")
        partial_agg = col(f"part_{position}")
        sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)
        partial_aggs.append(
            struct(*alias_columns(values=F.count(column), sketch=sketch)).alias(
                f"part_{position}"
            )
        )
        metrics[name] = {
            "non_null": coalesce(F.sum(partial_agg["values"]), lit(0)),
            "distinct_estimate": hll_sketch_estimate(
                hll_union_agg(partial_agg["sketch"])
            ),
        }
    return aggregate_by_label(
        _group_for_sketch_merge(df).agg(*partial_aggs), "column_name", metrics
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return every value that exceeds ``min_share`` of a column's non-null rows, and none below half that share.

    A fixed-size frequent-items sketch avoids shuffling the keys. Its count error is at most 3.5 / ``MAX_TRACKED_KEYS``
    of the rows, so a threshold of three quarters of ``min_share`` satisfies both guarantees.
    """
    if min_share / 4 < 3.5 / MAX_TRACKED_KEYS:
        raise ValueError(
            f"A share of {min_share} is below what the sketch can tell apart"
        )
    sketch = call_function(
        "approx_top_k_accumulate", col(column), lit(MAX_TRACKED_KEYS)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_KEYS)
    )
    candidates = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / min_share))
    )
    return (
        _group_for_sketch_merge(df.filter(col(column).isNotNull()))
        .agg(*alias_columns(sketch=sketch, rows=F.count("*"), whole_column=lit(True)))
        .groupBy("whole_column")
        .agg(*alias_columns(candidates=candidates, total_rows=F.sum("rows")))
        .select(inline("candidates"), "total_rows")
        .select(
            *alias_columns(
                column_name=lit(column), key_value="item", row_estimate="count"
            ),
            "total_rows",
        )
        .filter(col("row_estimate") >= col("total_rows") * min_share * 0.75)
    )


def _group_for_sketch_merge(df: DataFrame) -> GroupedData:
    """Group by input partition so that sketches merge in two stages and no single task receives all of them."""
    return df.withColumn(
        "merge-group", spark_partition_id() % NUM_MERGE_GROUPS
    ).groupBy("merge-group")


def _append_latest_records(entity: normalize.Entity, versions: DataFrame) -> DataFrame:
    """Union the required columns of all rows with a copy of each key's latest record, flagged by ``wins``."""
    latest_df = entity.winners(versions, entity.required).filter(
        all_not_null(entity.key)
    )
    all_rows_df = versions.select(*entity.required, lit(False).alias("wins"))
    return all_rows_df.unionByName(latest_df.withColumn("wins", lit(True)))
