"""Reconciliation of customer credit balances and tariffs, and of plant energy and grid fees."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lag,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from wattledger.functions import is_true, alias_columns
from wattledger.functions.dates import months_apart
from wattledger.functions.decimals import (
    add,
    exceeds_tolerance,
    float_ratio,
    ratio,
    subtract,
)
from wattledger.functions.unrounded import Unrounded
from wattledger.operators.ranking import add_global_row_number
from wattledger.plans.terms import CUSTOMER_MONTH_KEY, PLANT_MONTH_KEY

# The sources round energy and money to two decimal places, and balances and unit prices to six.
COARSE_TOLERANCE = Decimal("0.02")
FINE_TOLERANCE = Decimal("0.000001")

# Billing exception categories, each mapped to the lowercase phrase that identifies it in the free text.
EXCEPTION_CATEGORIES = {
    "cancellation": "cancelamento",
    "other_sources": "energia de outras fontes",
    "low_income": "baixa renda",
    "billing_adjustment": "ajuste de cobran",
}
TARIFF_CHECKS = ("discount_off", "official_off", "gross_off", "fee_off")


def profile_installation_stability(customers: DataFrame) -> DataFrame:
    """Return the months each installation spans and whether it changed plant, generator or utility.

    An installation has at most one row per date, so the number of dates bounds the size of each collected list.
    """
    distinct_count_columns = {
        "plants": "plant",
        "generators": "generator",
        "utilities": "utility",
    }
    plant_assignments = collect_list(
        when(col("plant").isNotNull(), struct("accrual_month", "plant"))
    )
    summary_df = customers.groupBy("installation").agg(
        *alias_columns(
            month_count=count("*"),
            first_month=F.min("accrual_month"),
            last_month=F.max("accrual_month"),
        ),
        *[
            size(collect_set(column)).cast("bigint").alias(name)
            for name, column in distinct_count_columns.items()
        ],
        sort_array(plant_assignments)["plant"].alias("stays"),
    )
    plant_sequence = F.filter(
        "stays", lambda plant, index: ~plant.eqNullSafe(get("stays", index - 1))
    )
    return summary_df.withColumns(
        {
            "moved": greatest(*distinct_count_columns) > 1,
            "plant_history": when(col("plants") > 0, array_join(plant_sequence, ">")),
        }
    ).drop("stays")


def balance_continuity(
    customers: DataFrame, tolerance: Decimal = FINE_TOLERANCE
) -> DataFrame:
    """Count, per month, how many opening balances match the previous calendar month's closing balance."""
    installation_window = Window.partitionBy("installation").orderBy("accrual_month")
    transitions = customers.select(
        "accrual_month",
        months_apart(
            "accrual_month", lag("accrual_month").over(installation_window)
        ).alias("months"),
        F.abs(
            subtract(
                "opening_balance", lag("closing_balance").over(installation_window)
            )
        ).alias("difference"),
    )
    difference = col("difference")
    return (
        transitions.filter(col("months") == 1)
        .groupBy("accrual_month")
        .agg(
            *alias_columns(
                transitions=count("*"),
                matching=count_if(difference <= lit(tolerance)),
                broken=count_if(difference > lit(tolerance)),
                undecided=count_if(difference.isNull()),
                max_difference=F.max(difference),
            )
        )
    )


def roll_balances_forward(customers: DataFrame) -> DataFrame:
    """Compute how far each customer month's closing balance and billed credits deviate from its credit movements."""
    offset_credits = add("credits_offset", "credits_offset_earlier")
    available_credits = add(
        "opening_balance", "credits_received", "credits_received_earlier"
    )
    return customers.select(
        *CUSTOMER_MONTH_KEY,
        *alias_columns(
            balance_gap=subtract(
                "closing_balance", subtract(available_credits, offset_credits)
            ),
            billing_gap=subtract("credits", offset_credits),
            negative_offset=is_true(col("credits_offset") < 0),
            churn_is_balance=is_true(
                (col("churn") > 0)
                & ~exceeds_tolerance("churn", "closing_balance", FINE_TOLERANCE)
            ),
        ),
    )


def rank_balance_discrepancies(
    roll_forward_df: DataFrame, tolerance: Decimal = COARSE_TOLERANCE
) -> DataFrame:
    """Rank customer months with a gap or a negative offset by largest gap first. Rows with a null gap rank last."""
    balance_gap = F.abs("balance_gap")
    billing_gap = F.abs("billing_gap")
    max_gap = greatest(balance_gap, billing_gap)
    severity = when(balance_gap.isNotNull() & billing_gap.isNotNull(), max_gap)
    discrepancies = roll_forward_df.filter(
        col("negative_offset") | (max_gap > lit(tolerance))
    )
    return add_global_row_number(
        discrepancies, [severity.desc(), *map(asc, CUSTOMER_MONTH_KEY)], "severity_rank"
    )


def count_balance_outcomes(
    roll_forward_df: DataFrame, tolerance: Decimal = COARSE_TOLERANCE
) -> DataFrame:
    """Return a single row that counts the reconciled, divergent, negative-offset and churn customer months."""
    counts = {"row_count": count("*")}
    for check in ("balance", "billing"):
        within_tolerance = F.abs(f"{check}_gap") <= lit(tolerance)
        counts |= {
            f"{check}_reconciled": count_if(within_tolerance),
            f"{check}_divergent": count_if(~within_tolerance),
        }
    return roll_forward_df.agg(
        *alias_columns(
            **counts,
            negative_offsets=count_if("negative_offset"),
            churn_rows=count_if("churn_is_balance"),
        )
    )


def reconcile_tariffs(
    customers: DataFrame, tolerance: Decimal = COARSE_TOLERANCE
) -> DataFrame:
    """Recompute each month's unit discount and gross values, and flag reported values that do not match.

    A flag is null if it cannot be evaluated. Nothing is rounded before the comparison, regardless of magnitude.
    Billed credits are whole kWh in the source.
    """
    pretax_tariff = (
        Unrounded.of("tariff") - Unrounded.of("federal_tax") - Unrounded.of("state_tax")
    )
    expected_discount = Unrounded.product("tariff", "generator_discount")
    expected_official = (
        pretax_tariff - Unrounded.product("tariff", "customer_discount")
    ).times("credits")
    expected_gross = (pretax_tariff - Unrounded.of("unit_discount")).times(
        "credits"
    ) + Unrounded.of("adjustment")
    expected_fee = Unrounded.of("official_gross") - Unrounded.of("gross")
    is_billed = col("credits") > 0
    result_columns = alias_columns(
        expected_discount=expected_discount.as_double(),
        expected_official=expected_official.as_double(),
        expected_gross=expected_gross.as_double(),
        discount_off=expected_discount.is_off("unit_discount", FINE_TOLERANCE),
        official_off=when(
            is_billed, expected_official.is_off("official_gross", tolerance)
        ),
        gross_off=when(is_billed, expected_gross.is_off("gross", tolerance)),
        fee_off=when(is_billed, expected_fee.is_off("platform_fee", tolerance)),
    )
    return customers.select(*CUSTOMER_MONTH_KEY, *result_columns)


def find_tariff_mismatches(reconciled_df: DataFrame) -> DataFrame:
    """Return the customer months in which either gross value fails reconciliation."""
    return reconciled_df.filter("official_off OR gross_off").fillna(
        False, list(TARIFF_CHECKS)
    )


def count_tariff_outcomes(reconciled_df: DataFrame) -> DataFrame:
    """Return a single row that counts the customer months passing each of the four tariff checks."""
    pass_counts = [
        count_if(~col(check)).alias(check.replace("_off", "_passes"))
        for check in TARIFF_CHECKS
    ]
    return reconciled_df.agg(count("*").alias("row_count"), *pass_counts)


def count_exception_categories(
    customers: DataFrame,
    group_columns: Sequence[str],
    categories: Mapping[str, str] = EXCEPTION_CATEGORIES,
) -> DataFrame:
    """Count billing exceptions per group and category. Categories match by substring and may overlap."""
    return (
        customers.withColumn("lowered", lower("exceptions"))
        .groupBy(*group_columns)
        .agg(
            *alias_columns(
                row_count=count("*"),
                zero_credits=count_if(col("credits") == 0),
                no_exception=count_if(col("exceptions").isNull()),
                distinct_texts=count_distinct("exceptions"),
            ),
            *[
                count_if(col("lowered").contains(phrase)).alias(name)
                for name, phrase in categories.items()
            ],
        )
    )


def compute_generation_variance(plants: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare contracted, generated, injected, received and billed energy per plant month.

    Customer metrics are null for plant months with no customers.
    """
    customer_totals = customers.groupBy(*PLANT_MONTH_KEY).agg(
        *alias_columns(
            installations=count("*"),
            received=F.sum("credits_received"),
            billed=F.sum("credits"),
        )
    )
    return plants.join(customer_totals, PLANT_MONTH_KEY, "left").select(
        *(*PLANT_MONTH_KEY, "contracted", "generated", "injected"),
        subtract("generated", "injected").alias("generated_minus_injected"),
        subtract("injected", "contracted").alias("injected_minus_contracted"),
        *("installations", "received", "billed"),
        *alias_columns(
            injected_vs_generated=ratio("injected", "generated"),
            received_vs_injected=ratio("received", "injected"),
            billed_vs_received=ratio("billed", "received"),
        ),
    )


def profile_grid_fees(plants: DataFrame) -> DataFrame:
    """Summarize grid fees by generator, accrual month and deduction month: total deducted, fee per kWh and share deducted."""
    fee_per_kwh = float_ratio("fee_incurred", "injected")
    deducted_share = float_ratio("grid_fee", "fee_incurred")
    return plants.groupBy("generator", "accrual_month", "fee_month").agg(
        *alias_columns(
            month_shift=months_apart("fee_month", "accrual_month"),
            plants=count("*"),
            fully_deducted=count_if(~exceeds_tolerance("fee_incurred", "grid_fee")),
            deducted=F.sum("grid_fee"),
            min_fee_per_kwh=F.min(fee_per_kwh),
            max_fee_per_kwh=F.max(fee_per_kwh),
            min_share=F.min(deducted_share),
            max_share=F.max(deducted_share),
        )
    )
