"""Plant-month aggregates: customer totals, close dates and performance ratios."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from wattledger.functions import all_not_null, is_true, alias_columns
from wattledger.functions.decimals import (
    add,
    null_if_zero,
    zero_if_null,
    overflowed,
    strict_least,
    total,
    try_ratio,
    try_sum_amounts,
)
from wattledger.plans.terms import PLANT_MONTH_KEY

ROLLUP_COUNTS = (
    "installations",
    "issued_count",
    "paid_count",
    "on_time_count",
    "late_count",
    "multi_paid_count",
)
_ENERGY_SUMS = (
    "credits_received",
    "credits",
    "credits_paid",
    "credits_on_time",
    "official_gross",
    "gross",
)
_BILLING_SUMS = ("charge_amount", "billing_amount", "paid_total", "principal")
_SETTLEMENT_SUMS = ("settled", "settled_on_time", "settled_late", "interest", "fine")
# Sums that need an overflow check. The others come from 64-bit source columns and are safe for ten billion rows.
_UNBOUNDED_SUMS = (
    "credits_received",
    "official_gross",
    "gross",
    "gross_issued",
    *_SETTLEMENT_SUMS,
)
ROLLUP_AMOUNTS = (
    *_ENERGY_SUMS,
    "gross_issued",
    *_BILLING_SUMS,
    *_SETTLEMENT_SUMS,
    "penalties",
)
PENALTY_PARTS = ("interest_on_time", "fine_on_time")

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "injected_vs_contracted": ("injected", "contracted"),
    "injected_vs_generated": ("injected", "generated"),
    "received_vs_injected": ("credits_received", "injected"),
    "billed_vs_received": ("credits", "credits_received"),
    "fill_ratio": ("credits", "eligible"),
    "performance": ("credits_on_time", "eligible"),
}
# Metrics that determine a plant month's fee band and close.
PERFORMANCE_METRICS = (
    *("installations", "issued_count", "on_time_count", "late_count"),
    *(
        "injected",
        "contracted",
        "generated",
        "eligible",
        "credits_received",
        "credits",
        "credits_on_time",
    ),
    *(
        "gross",
        "gross_issued",
        "settled_on_time",
        "settled_late",
        "penalties",
        *RATIOS,
        "close_date",
        "closed",
    ),
)


def eligible_energy() -> Column:
    """Return the baseline for plant performance: injected energy, capped at the contracted amount."""
    return strict_least("injected", "contracted")


def is_closed(run_date: dt.date | Column) -> Column:
    """Return whether a plant month's close date is on or before ``run_date``."""
    return is_true(col("close_date") <= lit(run_date))


def roll_up_plants(settlement: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum the settlement's energy and monetary columns by plant month in a single aggregation.

    A month can close once its last grace window has expired. An issued billing without a due date keeps it open.
    A month is flagged ``out_of_range`` if any of its rows is flagged or any of its sums overflows the decimal type.
    """
    on_time_interest = total("interest", where="on_time")
    on_time_fine = total("fine", where="on_time")
    has_missing_deadline = bool_or(col("issued") & col("deadline").isNull())
    rollup = settlement.groupBy(*PLANT_MONTH_KEY, *per).agg(
        count("*").alias("installations"),
        *[
            count_if(flag).alias(f"{flag}_count")
            for flag in ("issued", "paid", "on_time", "late", "multi_paid")
        ],
        *[
            try_sum_amounts(name).alias(name)
            for name in (*_ENERGY_SUMS, *_BILLING_SUMS, *_SETTLEMENT_SUMS)
        ],
        *alias_columns(
            gross_issued=try_sum_amounts(when(col("issued"), col("gross"))),
            interest_on_time=on_time_interest,
            fine_on_time=on_time_fine,
            penalties=add(on_time_interest, on_time_fine),
            close_date=when(~has_missing_deadline, F.max("deadline")),
            ingested_at=F.max("ingested_at"),
            out_of_range=bool_or("out_of_range"),
        ),
    )
    return rollup.withColumn(
        "out_of_range", col("out_of_range") | ~all_not_null(_UNBOUNDED_SUMS)
    )


def compute_performance(
    plants: DataFrame,
    rollup: DataFrame,
    run_date: dt.date | Column,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each plant record with its customer totals (0 if it has no customers), ratios and ``closed`` flag."""
    with_totals = plants.join(rollup, [*PLANT_MONTH_KEY, *per], "left").withColumns(
        {
            **{name: coalesce(name, lit(0)) for name in ROLLUP_COUNTS},
            **{name: zero_if_null(name) for name in (*ROLLUP_AMOUNTS, *PENALTY_PARTS)},
            "eligible": eligible_energy(),
            "closed": is_closed(run_date),
            "has_customers": col("installations").isNotNull(),
            "has_billings": is_true(col("issued_count") > 0),
            "ingested_at": greatest("_ingested_at", "ingested_at"),
        }
    )
    with_ratios = with_totals.withColumns(
        {name: try_ratio(*operands) for name, operands in RATIOS.items()}
    )
    overflow_flags = [
        overflowed(name, numerator, null_if_zero(divisor))
        for name, (numerator, divisor) in RATIOS.items()
    ]
    return with_ratios.withColumn(
        "out_of_range", greatest("out_of_range", *overflow_flags)
    )
