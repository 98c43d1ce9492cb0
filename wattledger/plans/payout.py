"""Fee band assignment and the revenue split between generator and platform for closed months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_if, greatest, lit

from wattledger.functions import alias_columns
from wattledger.functions.decimals import (
    add,
    multiply,
    zero_if_null,
    overflowed,
    subtract,
    total,
    try_multiply,
    zero,
)
from wattledger.functions.text import trailing_number
from wattledger.operators.ranking import first_per_key
from wattledger.plans.terms import CLOSED_STATUS, GRACE_DAYS, PLANT_KEY, PLANT_MONTH_KEY

REPORT_INPUTS = """
    generator plant utility accrual_month close_date closed installations injected credits credits_on_time eligible
    performance bands schedule_id band_min band_max rate gross gross_issued settled_on_time settled_late penalties
    out_of_range
""".split()
REPORT_COLUMNS = """
    generator generator_id plant plant_id utility accrual_month close_date grace_days close_status
    installations injected credits credits_on_time eligible performance schedule_id band_min band_max rate
    gross_issued revenue settled_late unsettled penalties payout_before_fee fee_month grid_fee
    generator_payout platform_share generator_penalties platform_penalties
""".split()


def join_bands(
    facts: DataFrame,
    bands: DataFrame,
    month_col: str,
    how: str = "left",
    per: Sequence[str] = (),
) -> DataFrame:
    """Join each fact row to every fee band that matches its generator, utility, month and ``performance``.

    The month's date must fall in the validity period, inclusive at both ends. The performance range is
    ``[band_min, band_max)``, null performance is treated as 0, and schedule status is ignored. This is an equi-join
    with a residual condition. Throughout this module, ``per`` lists extra key columns shared by all inputs, such as
    the close number.
    """
    join_keys = {f"band_{name}": name for name in ("generator", "utility", *per)}
    bands = bands.select(
        *alias_columns(**join_keys),
        "schedule_id",
        "valid_from",
        "valid_to",
        "band_min",
        "band_max",
        "rate",
    )
    performance = coalesce("performance", lit(0))
    join_conditions = [
        *[col(band_col) == col(fact_col) for band_col, fact_col in join_keys.items()],
        col(month_col).between(col("valid_from"), col("valid_to")),
        (performance >= col("band_min")) & (performance < col("band_max")),
    ]
    return facts.join(bands, join_conditions, how).drop(*join_keys)


def assign_bands(
    performance: DataFrame, bands: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per plant month with its first matching band and the number of matches in ``bands``.

    Also sets ``out_of_range`` if either party's share at that band's rate would overflow the decimal type.
    """
    matches = join_bands(performance, bands, "accrual_month", per=per).withColumn(
        "bands", count("schedule_id").over(Window.partitionBy(*PLANT_MONTH_KEY, *per))
    )
    banded = first_per_key(
        matches, [*PLANT_MONTH_KEY, *per], [asc("schedule_id"), asc("band_min")]
    )
    max_amount = greatest(F.abs("settled_on_time"), F.abs("penalties"))
    max_share = try_multiply(max_amount, greatest("rate", subtract(lit(1), "rate")))
    return banded.withColumn(
        "out_of_range", col("out_of_range") | overflowed(max_share, "rate")
    )


def find_band_violations(banded: DataFrame) -> DataFrame:
    """Return the plant months, open or closed, that do not match exactly one band. These must not be published."""
    return banded.filter(col("bands") != 1).select(
        *PLANT_MONTH_KEY, "performance", "closed", "bands"
    )


def is_publishable() -> Column:
    """Return whether a row from ``assign_bands`` qualifies for the payout report."""
    return col("closed") & (col("bands") == 1) & ~col("out_of_range")


def withheld(banded: DataFrame) -> DataFrame:
    """Return the closed plant months that are excluded from the payout report."""
    return banded.filter(col("closed") & ~is_publishable())


def sum_fee_deductions(plants: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum each plant's grid fees by the month they are deducted, not the month they were incurred."""
    with_fee_month = plants.filter(col("fee_month").isNotNull())
    return with_fee_month.groupBy(*PLANT_KEY, "fee_month", *per).agg(
        total("grid_fee").alias("grid_fee")
    )


def generator_share(amount_col: str, rate_col: str = "rate") -> Column:
    """Return the amount net of the platform's take rate."""
    return multiply(amount_col, subtract(lit(1), rate_col))


def split_payout(df: DataFrame) -> DataFrame:
    """Split ``revenue`` and ``penalties`` according to ``rate`` and deduct ``grid_fee``. The payout may be negative."""
    shares = {
        "payout_before_fee": multiply("revenue", "generator_rate"),
        "platform_share": multiply("revenue", "rate"),
        "generator_penalties": multiply("penalties", "generator_rate"),
        "platform_penalties": multiply("penalties", "rate"),
    }
    with_shares = (
        df.withColumn("generator_rate", subtract(lit(1), "rate"))
        .withColumns(shares)
        .drop("generator_rate")
    )
    return with_shares.withColumn(
        "generator_payout", subtract("payout_before_fee", "grid_fee")
    )


def build_payout_report(
    banded: DataFrame,
    plants: DataFrame,
    grace_days: int = GRACE_DAYS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute the generator and platform shares for every closed plant month that matches exactly one band.

    Revenue includes only amounts settled within the grace window; late recoveries are reported but not distributed.
    """
    fees = sum_fee_deductions(plants, per).withColumn("accrual_month", col("fee_month"))
    closed = (
        banded.filter(is_publishable())
        .drop("fee_month", "grid_fee")
        .join(fees, [*PLANT_MONTH_KEY, *per], "left")
    )
    enriched = closed.withColumns(
        {
            "generator_id": trailing_number("generator"),
            "plant_id": trailing_number("plant"),
            "grace_days": lit(grace_days).cast("bigint"),
            "close_status": lit(CLOSED_STATUS),
            "revenue": col("settled_on_time"),
            "unsettled": greatest(subtract("gross", "settled_on_time"), zero()),
            "grid_fee": zero_if_null("grid_fee"),
        }
    )
    return split_payout(enriched).selectExpr(*REPORT_COLUMNS, *per)


def generator_statements(report: DataFrame) -> DataFrame:
    """Aggregate the payout report by generator and month, and add a running total per generator."""
    sum_columns = (
        "gross_issued",
        "revenue",
        "settled_late",
        "unsettled",
        "penalties",
        "grid_fee",
    )
    monthly_totals = report.groupBy("generator", "accrual_month").agg(
        *alias_columns(
            plants=count("*"), negative_plants=count_if(col("generator_payout") < 0)
        ),
        *[F.sum(name).alias(name) for name in sum_columns],
        F.sum(add("generator_payout", "generator_penalties")).alias("generator_total"),
        F.sum(add("platform_share", "platform_penalties")).alias("platform_total"),
    )
    cumulative_window = Window.partitionBy("generator").orderBy("accrual_month")
    return monthly_totals.withColumn(
        "generator_to_date", F.sum("generator_total").over(cumulative_window)
    )
