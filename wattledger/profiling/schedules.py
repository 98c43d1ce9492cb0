"""Audits of the effective-dated fee schedules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    least,
    sequence,
    struct,
    when,
)

from wattledger.functions import alias_columns
from wattledger.functions.dates import month_start
from wattledger.operators.intervals import find_overlapping_pairs

_SCHEDULE_OWNER_KEY = ["generator", "utility"]
_VALIDITY_COLUMNS = ["schedule_id", "valid_from", "valid_to"]


def band_integrity(bands: DataFrame) -> DataFrame:
    """Summarize each schedule's coverage and count its empty bands, reversed dates, gaps, overlaps and rate decreases."""
    band_window = Window.partitionBy("schedule_id").orderBy("band_min")
    lagged_df = bands.withColumns(
        {
            f"previous_{name}": lag(name).over(band_window)
            for name in ("band_max", "rate")
        }
    )
    return lagged_df.groupBy("schedule_id").agg(
        *alias_columns(
            generator=F.min("generator"),
            utility=F.min("utility"),
            bands=count("*"),
            covers_from=F.min("band_min"),
            covers_to=F.max("band_max"),
            valid_from=F.min("valid_from"),
            valid_to=F.max("valid_to"),
            min_rate=F.min("rate"),
            max_rate=F.max("rate"),
            empty_bands=count_if(col("band_max") <= col("band_min")),
            reversed_dates=count_if(col("valid_from") > col("valid_to")),
            gap_count=count_if(col("band_min") > col("previous_band_max")),
            overlap_count=count_if(col("band_min") < col("previous_band_max")),
            falling_rates=count_if(col("rate") < col("previous_rate")),
        )
    )


def schedule_overlaps(bands: DataFrame) -> DataFrame:
    """Return one row per pair of schedules whose validity periods overlap for the same generator and utility."""
    pairs = find_overlapping_pairs(
        bands.select(*_SCHEDULE_OWNER_KEY, *_VALIDITY_COLUMNS).distinct(),
        _SCHEDULE_OWNER_KEY,
        "valid_from",
        "valid_to",
    )
    pairs = pairs.filter("earlier.schedule_id != later.schedule_id")
    periods = [
        struct(*[f"{side}.{field}" for field in _VALIDITY_COLUMNS])
        for side in ("earlier", "later")
    ]
    period_by_side = {"a": least(*periods), "b": greatest(*periods)}
    field_by_prefix = dict(
        zip(("schedule", "start", "end"), _VALIDITY_COLUMNS, strict=True)
    )
    return pairs.select(
        *_SCHEDULE_OWNER_KEY,
        *[
            period[field].alias(f"{prefix}_{side}")
            for side, period in period_by_side.items()
            for prefix, field in field_by_prefix.items()
        ],
    )


def schedule_coverage(facts: DataFrame, bands: DataFrame, by: str) -> DataFrame:
    """Count fact rows per group and month by their number of valid schedules. Facts are aggregated before the join."""
    group_columns = [by, *_SCHEDULE_OWNER_KEY, "accrual_month"]
    periods = bands.select(
        *alias_columns(owner="generator", area="utility"), *_VALIDITY_COLUMNS
    ).distinct()
    join_condition = expr(
        "generator = owner AND utility = area AND accrual_month BETWEEN valid_from AND valid_to"
    )
    return (
        facts.groupBy(*group_columns)
        .agg(count("*").alias("rows"))
        .join(periods, join_condition, "left")
        .groupBy(*group_columns, "rows")
        .agg(count_distinct("schedule_id").alias("schedules"))
        .groupBy(by, "accrual_month", "schedules")
        .agg(F.sum("rows").alias("row_count"))
    )


def rate_calendar(bands: DataFrame, plants: DataFrame) -> DataFrame:
    """Explode each band into one row per month whose first day it covers, within the date range of ``plants``."""
    date_range = plants.agg(
        struct(
            *alias_columns(
                first=month_start(F.min("accrual_month")), last=F.max("accrual_month")
            )
        )
    ).scalar()
    first_full_month = date_add(last_day(date_sub("valid_from", 1)), 1)
    start = greatest(first_full_month, "span.first")
    end = least("valid_to", "span.last")
    months = sequence(start, end, expr("INTERVAL 1 MONTH"))
    covered_months = when(col("span.first").isNotNull() & (start <= end), months)
    return bands.withColumn("span", date_range).select(
        "schedule_id",
        "band_min",
        explode(covered_months).alias("accrual_month"),
        *_SCHEDULE_OWNER_KEY,
        "band_max",
        "rate",
    )
