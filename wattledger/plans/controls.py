"""Post-load data quality checks and summaries. Each check returns its violating rows; an empty result means it passed."""

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from wattledger.functions import is_true, alias_columns
from wattledger.functions.decimals import (
    AMOUNT_TYPE,
    CENT,
    add,
    exceeds_tolerance,
    multiply,
    zero_if_null,
    subtract,
    total,
    try_sum_amounts,
)
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.sets import unpivot_values, union_with_label
from wattledger.plans.closes import CLOSE_KEY, rename_to_report_columns
from wattledger.plans.payout import sum_fee_deductions, generator_share
from wattledger.plans.settlement import (
    LEDGER_KEY,
    NO_DUE_DATE,
    ON_TIME_CLASS,
    RECOVERY_CLASS,
)
from wattledger.plans.terms import (
    CLOSED_STATUS,
    CUSTOMER_MONTH_KEY,
    GRACE_DAYS,
    PLANT_MONTH_KEY,
)

# Reason codes reported to the finance team for closes with a zero platform share.
NO_REVENUE = "sem_receita_liquidada_d60"
ZERO_RATE = "faixa_take_rate_zero"
NEEDS_REVIEW = "revisar_arredondamento_ou_regra"

CLOSE_RULES = "repeated_key status grace_days future_close payout_before_fee generator_payout platform_share".split()
LINEAGE_RULES = ("shares", "untraced", "closed_early")


def summarize_aging(settlement: DataFrame) -> DataFrame:
    """Count customer months and sum their principal and settled value per aging bucket."""
    return settlement.groupBy("bucket").agg(
        *alias_columns(
            row_count=count("*"), principal=total("principal"), settled=total("settled")
        )
    )


def accrual_cash_matrix(settlement: DataFrame) -> DataFrame:
    """Aggregate on-time and late settlements by accrual month and cash month. Unpaid rows have a null cash month."""
    return settlement.groupBy("accrual_month", "cash_month").agg(
        *alias_columns(
            row_count=count("*"),
            on_time_count=count_if("on_time"),
            late_count=count_if("late"),
        ),
        *alias_columns(
            settled_on_time=total("settled_on_time"), settled_late=total("settled_late")
        ),
    )


def find_settlement_split_violations(
    settlement: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return rows whose on-time and late flags or amounts are inconsistent.

    A paid row must have exactly one flag set and an unpaid row neither. The two amounts must sum to the settled total.
    """
    flag_count = col("on_time").cast("int") + col("late").cast("int")
    difference = subtract(
        zero_if_null("settled"),
        zero_if_null("settled_on_time"),
        zero_if_null("settled_late"),
    )
    return settlement.select(
        *(*CUSTOMER_MONTH_KEY, "billing_id", "bucket", "paid", "on_time", "late"),
        *alias_columns(
            bad_flags=flag_count != col("paid").cast("int"),
            bad_split=F.abs(difference) > lit(tolerance),
            difference=difference,
        ),
    ).filter("bad_flags OR bad_split")


def find_ledger_mismatches(
    settlement: DataFrame, ledger: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return the keys, from either side, where the stored ledger does not reconcile with the settlement detail."""
    return compare_ledger(settlement, ledger).filter(
        F.abs("difference") > lit(tolerance)
    )


def compare_ledger(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the settled amounts of the ledger and the settlement detail for every key on either side.

    The detail is aggregated independently of the code that builds the ledger, so a bug there cannot affect both sides
    and go undetected.
    """
    settlement_class = f"CASE WHEN on_time THEN '{ON_TIME_CLASS}' WHEN late THEN '{RECOVERY_CLASS}' END"
    detail_totals = (
        settlement.dropna(subset=[*PLANT_MONTH_KEY, "cash_month"])
        .withColumn(
            "settlement_class", coalesce(expr(settlement_class), lit(NO_DUE_DATE))
        )
        .groupBy(*LEDGER_KEY)
        .agg(try_sum_amounts("settled").alias("detail_settled"))
    )
    joined = detail_totals.join(
        ledger.groupBy(*LEDGER_KEY).agg(F.sum("settled").alias("ledger_settled")),
        LEDGER_KEY,
        "full",
    )
    return joined.withColumn(
        "difference",
        subtract(zero_if_null("detail_settled"), zero_if_null("ledger_settled")),
    )


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate key values with their ``row_count``."""
    return (
        rows.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_close_rule_violations(
    closes: DataFrame,
    run_date: dt.date,
    grace_days: int = GRACE_DAYS,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Count violations per close key and rule: duplicate keys, invalid or premature closes, and payout formula mismatches."""
    row_rules = {
        "status": col("close_status") != CLOSED_STATUS,
        "grace_days": col("grace_days") != grace_days,
        "future_close": col("close_date") > lit(run_date),
        "payout_before_fee": exceeds_tolerance(
            "payout_before_fee", generator_share("revenue"), tolerance
        ),
        "generator_payout": exceeds_tolerance(
            "generator_payout", subtract("payout_before_fee", "grid_fee"), tolerance
        ),
        "platform_share": exceeds_tolerance(
            "platform_share", multiply("revenue", "rate"), tolerance
        ),
    }
    count_exprs = {
        "repeated_key": when(count("*") > 1, count("*")),
        **{rule: count_if(is_violated) for rule, is_violated in row_rules.items()},
    }
    violation_counts = (
        rename_to_report_columns(closes)
        .groupBy(*PLANT_MONTH_KEY)
        .agg(*alias_columns(**count_exprs))
        .toDF(*CLOSE_KEY, *count_exprs)
    )
    unpivot_expr = unpivot_values(
        {rule: rule for rule in count_exprs}, "rule", "offending_rows"
    )
    return violation_counts.select(*CLOSE_KEY, unpivot_expr).filter(
        col("offending_rows") > 0
    )


def find_close_lineage_violations(
    closes: DataFrame, performance: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return closes whose shares do not sum to the total, that have no performance row, or that predate its close date."""
    earliest_closes = performance.groupBy(*PLANT_MONTH_KEY).agg(
        *alias_columns(earliest_close=F.max("close_date"), traced=lit(True))
    )
    revenue_mismatch = exceeds_tolerance(
        add("payout_before_fee", "platform_share"), "revenue", tolerance
    )
    penalties_mismatch = exceeds_tolerance(
        add("generator_penalties", "platform_penalties"), "penalties", tolerance
    )
    violation_flags = alias_columns(
        shares=is_true(revenue_mismatch | penalties_mismatch),
        untraced=col("traced").isNull(),
        closed_early=is_true(col("close_date") < col("earliest_close")),
    )
    flagged = skew_aware_join(
        rename_to_report_columns(closes), earliest_closes, PLANT_MONTH_KEY
    ).select(*PLANT_MONTH_KEY, *violation_flags)
    return flagged.filter(greatest(*LINEAGE_RULES))


def find_fee_mismatches(
    closes: DataFrame, plants: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Return closes whose grid fee differs from the fee that the plant records assign to their month."""
    expected_fees = sum_fee_deductions(plants).toDF(*CLOSE_KEY, "expected_fee")
    stored_fees = closes.select(
        *CLOSE_KEY, *alias_columns(stored_fee="vlr_tusd_descontada_gerador_brl")
    )
    return (
        skew_aware_join(stored_fees, expected_fees, CLOSE_KEY)
        .withColumn("expected_fee", zero_if_null("expected_fee"))
        .withColumn("difference", subtract("stored_fee", "expected_fee"))
        .filter(F.abs("difference") > lit(tolerance))
    )


def explain_zero_share(closes: DataFrame) -> DataFrame:
    """Return closes with a zero platform share, each with a reason code."""
    revenue = col("vlr_receita_bruta_gerador_brl")
    rate = col("perc_take_rate_aplicado")
    reason = (
        when(revenue == 0, NO_REVENUE)
        .when(rate == 0, ZERO_RATE)
        .otherwise(NEEDS_REVIEW)
    )
    return closes.filter(col("vlr_repasse_plataforma_brl") == 0).select(
        *CLOSE_KEY, "perc_desempenho_plataforma", rate, revenue, reason.alias("reason")
    )


def close_population(closes: DataFrame) -> DataFrame:
    """Count the close table's rows, distinct plants, and rows with and without a fee month, per accrual month."""
    fee_month = col("fee_month")
    return (
        rename_to_report_columns(closes)
        .groupBy("accrual_month")
        .agg(
            *alias_columns(
                row_count=count("*"),
                distinct_keys=count_distinct(struct("generator", "plant", "utility")),
            ),
            *alias_columns(
                with_fee_month=count(fee_month),
                without_fee_month=count_if(fee_month.isNull()),
            ),
        )
    )


def compute_control_totals(
    tables: Mapping[str, tuple[DataFrame, str | None]],
) -> DataFrame:
    """Return each table's row count and, if it has a control column, the sum of that column."""
    return union_with_label(
        {
            name: df.agg(
                *alias_columns(
                    row_count=count("*"),
                    control_total=(
                        total(column) if column else lit(None).cast(AMOUNT_TYPE)
                    ),
                )
            )
            for name, (df, column) in tables.items()
        },
        "table_name",
    )
