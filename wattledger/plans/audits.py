"""Audits of the payout report: excluded records, drift, and differences between report versions."""

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from wattledger.functions import all_not_null, alias_columns
from wattledger.functions.decimals import add, subtract, total
from wattledger.operators.ranking import top_n_per_key
from wattledger.operators.sets import union_with_label
from wattledger.plans.terms import PLANT_KEY, PLANT_MONTH_KEY


def value_outside_report(rollup_df: DataFrame, banded_df: DataFrame) -> DataFrame:
    """Total the customer months by accrual month and outcome: reported, or the first reason for exclusion."""
    outcome = (
        when(~all_not_null(PLANT_KEY), "no_plant_key")
        .when(col("bands").isNull(), "no_plant_record")
        .when(col("close_date").isNull(), "no_close_date")
        .when(~col("closed"), "still_open")
        .when(col("bands") != 1, "band_problem")
        .when(col("out_of_range"), "out_of_range")
        .otherwise("reported")
    )
    return (
        rollup_df.drop("out_of_range")
        .join(
            banded_df.select(*PLANT_MONTH_KEY, "closed", "bands", "out_of_range"),
            PLANT_MONTH_KEY,
            "left",
        )
        .groupBy("accrual_month", outcome.alias("outcome"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("installations", "gross", "settled_on_time")
            ]
        )
    )


def find_undeducted_fees(plants_df: DataFrame, banded_df: DataFrame) -> DataFrame:
    """Return the grid fees whose deduction month is null or absent from the payout report, with the reason."""
    deduction_months_df = banded_df.select(
        *PLANT_KEY,
        *alias_columns(fee_month="accrual_month"),
        "closed",
        "bands",
        "out_of_range",
    )
    reason = (
        when(col("fee_month").isNull(), "no_fee_month")
        .when(col("bands").isNull(), "no_plant_record")
        .when(~col("closed"), "not_closed")
        .when(col("bands") != 1, "band_problem")
        .when(col("out_of_range"), "out_of_range")
    )
    return (
        plants_df.filter(col("grid_fee") != 0)
        .join(deduction_months_df, [*PLANT_KEY, "fee_month"], "left")
        .select(*PLANT_MONTH_KEY, "fee_month", "grid_fee", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def close_drift(snapshot_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the plant months of an earlier payout report that are missing or changed in the current one."""
    tracked_cols = {
        "rate": "rate",
        "revenue": "revenue",
        "settled_late": "settled_late",
        "payout": "generator_payout",
    }
    metrics = struct(*alias_columns(**tracked_cols))
    joined_df = snapshot_df.select(*PLANT_MONTH_KEY, metrics.alias("frozen")).join(
        current_df.select(*PLANT_MONTH_KEY, metrics.alias("current")),
        PLANT_MONTH_KEY,
        "left",
    )
    return joined_df.filter(~col("frozen").eqNullSafe(col("current"))).select(
        *PLANT_MONTH_KEY,
        when(col("current").isNull(), "withdrawn").otherwise("changed").alias("drift"),
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in tracked_cols
            for side in ("frozen", "current")
        ],
    )


def rank_overdue_installations(
    settlement_df: DataFrame, run_date: dt.date, top_n: int = 10
) -> DataFrame:
    """Return each generator's top installations by gross amount still unpaid after the grace period."""
    overdue_df = settlement_df.filter(
        col("generator").isNotNull()
        & col("issued")
        & ~col("paid")
        & (col("deadline") < lit(run_date))
    )
    debts_df = overdue_df.groupBy("generator", "installation").agg(
        *alias_columns(
            overdue_months=count("*"),
            overdue_gross=total("gross"),
            oldest_due=F.min("due_on"),
        )
    )
    ranked_df = top_n_per_key(
        debts_df,
        ["generator"],
        [desc("overdue_gross"), asc("installation")],
        top_n,
        "debt_rank",
    )
    return ranked_df.select(
        "generator",
        "debt_rank",
        "installation",
        "overdue_months",
        "overdue_gross",
        "oldest_due",
    )


def compare_reports(
    reports: Mapping[str, DataFrame],
    keys: Sequence[str],
    measures: Mapping[str, str],
    shown: Sequence[str] = (),
) -> DataFrame:
    """Compare two named reports side by side per key, including keys found in only one of them.

    ``measures`` maps an output name to a column for which both values and their difference are returned; ``shown``
    columns are returned without a difference. If a report has duplicate keys, the maximum value is used.
    """

    def max_for_side(side, column):
        return F.max(when(col("side") == side, col(column)))

    old_side, new_side = reports
    agg_exprs = [
        count_if(col("side") == side).alias(f"{side}_rows") for side in reports
    ]
    for name, column in measures.items():
        agg_exprs += [
            max_for_side(side, column).alias(f"{side}_{name}") for side in reports
        ]
        agg_exprs.append(
            subtract(
                max_for_side(new_side, column), max_for_side(old_side, column)
            ).alias(f"{name}_change")
        )
    agg_exprs += [
        max_for_side(side, column).alias(f"{side}_{column}")
        for column in shown
        for side in reports
    ]
    return union_with_label(reports, "side").groupBy(*keys).agg(*agg_exprs)


def build_payout_bridge(
    stages: Mapping[str, DataFrame], keys: Sequence[str], effect_names: Sequence[str]
) -> DataFrame:
    """Return the generator's total in each successive report, and the deltas between them named by ``effect_names``.

    The result has one row per key of the last report. If a report has duplicate keys, the maximum total is used.
    """
    owed_df = union_with_label(stages, "stage").select(
        *keys, "stage", add("generator_payout", "generator_penalties").alias("owed")
    )
    stage_totals = {
        f"{stage}_total": F.max(when(col("stage") == stage, col("owed")))
        for stage in stages
    }
    pivoted_df = owed_df.groupBy(*keys).agg(
        *alias_columns(**stage_totals, is_final=bool_or(col("stage") == [*stages][-1]))
    )
    first_col, *_, last_col = stage_totals
    deltas = {
        effect: subtract(new_col, old_col)
        for effect, (old_col, new_col) in zip(
            effect_names, pairwise(stage_totals), strict=True
        )
    }
    return pivoted_df.filter("is_final").select(
        *keys,
        *stage_totals,
        *alias_columns(**deltas, gap=subtract(last_col, first_col)),
    )


def compare_cutoff_to_close(
    payouts_df: DataFrame, cutoff_report_df: DataFrame
) -> DataFrame:
    """Per month, count the plants that each method reports and total both methods' amounts over the plants in both."""
    close_df = payouts_df.select(
        *PLANT_MONTH_KEY,
        *alias_columns(
            in_close=lit(True), close_revenue="revenue", close_payout="generator_payout"
        ),
        col("fee_month").isNull().alias("without_fee"),
    )
    cutoff_df = cutoff_report_df.groupBy(
        *PLANT_KEY, col("report_month").alias("accrual_month")
    ).agg(
        *alias_columns(
            in_cutoff=lit(True),
            cutoff_revenue=F.max("revenue"),
            cutoff_payout=F.max("generator_payout"),
        )
    )
    in_both = col("in_close") & col("in_cutoff")
    amount_cols = ("close_revenue", "cutoff_revenue", "close_payout", "cutoff_payout")
    return (
        close_df.join(cutoff_df, PLANT_MONTH_KEY, "full")
        .groupBy("accrual_month")
        .agg(
            *alias_columns(
                both_keys=count_if(in_both),
                close_only=count_if(col("in_cutoff").isNull()),
                cutoff_only=count_if(col("in_close").isNull()),
                close_without_fee=count_if("without_fee"),
            ),
            *[total(name, where=in_both).alias(name) for name in amount_cols],
        )
    )
