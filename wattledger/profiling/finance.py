"""Profiling of billings, charges and payment instruments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    percentile_approx,
    regexp_substr,
    struct,
    when,
)

from wattledger.functions import alias_columns
from wattledger.functions.dates import month_start
from wattledger.functions.decimals import add, exceeds_tolerance, subtract, zero
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.sets import unpivot_values, union_with_label, union_all
from wattledger.plans.terms import CUSTOMER_MONTH_KEY
from wattledger.profiling.columns import (
    aggregate_by_segment,
    rounded_quotient,
    count_rule_outcomes,
)
from wattledger.profiling.energy import COARSE_TOLERANCE

# Punctuality labels used by the finance team.
UNPAID = "sem_pagamento"
PAID_BY_DUE_DATE = "pago_ate_o_vencimento"
PAID_AFTER_DUE_DATE = "pago_apos_o_vencimento"

PERCENTILES = (50, 90, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_MONEY_TYPE = "decimal(38,2)"


def summarize_billing_segments(billings: DataFrame) -> DataFrame:
    """Count and sum billings by status, receiver, reschedule count and the month embedded in the billing ID."""
    dimensions = {
        "status": "status",
        "receiver_type": "billing_receiver_type",
        "receiver": "billing_receiver_id",
        "reschedules": "billing_rescheduled_times",
        "id_month": regexp_substr("billing_id", lit(r"(?<=#)\d{4}-\d\d-\d\d\z")),
    }
    measures = alias_columns(
        billings=count("*"),
        no_payment_date=count_if(col("billing_payment_date").isNull()),
        no_paid_total=count_if(col("paid_total").isNull()),
        due_changed=count_if(col("due_date") != col("original_due_date")),
        amount=F.sum("amount"),
    )
    return aggregate_by_segment(billings, dimensions, measures)


def payment_completeness(df: DataFrame) -> DataFrame:
    """Count null payment fields and non-null cancellation dates per status, skipping columns absent from ``df``."""
    null_checks = {
        "no_payment_date": "payment_date",
        "no_expected_total": "expected_total",
        "no_paid_total": "paid_total",
    }
    counts = {
        name: count_if(isnull(column))
        for name, column in null_checks.items()
        if column in df.columns
    }
    if "cancelled_at" in df.columns:
        counts["with_cancel_date"] = count("cancelled_at")
    return df.groupBy("status").agg(*alias_columns(row_count=count("*"), **counts))


def monthly_portfolio(customers: DataFrame, charges: DataFrame) -> DataFrame:
    """Count installations, plants, generators and charges for each accrual month present in either table."""
    # An installation has one row per month, so no distinct count is needed.
    customer_counts = customers.groupBy("accrual_month").agg(
        *alias_columns(
            installations=count("*"),
            plants=count_distinct("plant"),
            generators=count_distinct("generator"),
        )
    )
    status = col("status")
    charge_counts = charges.groupBy("accrual_month").agg(
        *alias_columns(
            charges=count("*"), charged_installations=count_distinct("installation")
        ),
        *alias_columns(
            paid_charges=count_if(status == "paid"),
            waiting_charges=count_if(status == "waitingPayment"),
        ),
    )
    return customer_counts.join(charge_counts, "accrual_month", "full").fillna(0)


def summarize_amounts(df: DataFrame) -> DataFrame:
    """Return the min, mean, max and sum of ``amount`` per status, plus a grand total row."""
    partial_aggs = df.groupBy("status").agg(
        *alias_columns(
            rows=count("*"),
            known=count("amount"),
            low=F.min("amount"),
            high=F.max("amount"),
        ),
        F.sum("amount").alias("amount"),
    )
    measures = alias_columns(
        row_count=coalesce(F.sum("rows"), lit(0)),
        null_amounts=coalesce(F.sum("rows") - F.sum("known"), lit(0)),
        min_amount=F.min("low").cast(_MONEY_TYPE),
        mean_amount=rounded_quotient(F.sum("amount"), F.sum("known"), _MONEY_TYPE),
        max_amount=F.max("high").cast(_MONEY_TYPE),
        total_amount=F.sum("amount").cast(_MONEY_TYPE),
    )
    by_status = (
        partial_aggs.groupBy("status")
        .agg(*measures)
        .select(lit(False).alias("is_total"), "*")
    )
    return union_all(
        [by_status, partial_aggs.agg(lit(True).alias("is_total"), *measures)]
    )


def summarize_punctuality(instruments: DataFrame) -> DataFrame:
    """Count unpaid, on-time and late instruments per instrument type, with the mean delay in days."""
    delay_days = datediff("payment_date", "due_date")
    label = (
        when(col("payment_date").isNull(), UNPAID)
        .when(delay_days <= 0, PAID_BY_DUE_DATE)
        .otherwise(PAID_AFTER_DUE_DATE)
    )
    return instruments.groupBy("instrument_type", label.alias("punctuality")).agg(
        *alias_columns(
            instruments=count("*"),
            mean_days=rounded_quotient(
                F.sum(delay_days), count(delay_days), "decimal(12,2)"
            ),
        )
    )


def build_amount_rules(record_type: str) -> dict[str, Column]:
    """Build the amount validation rules for a record type, each a struct of ``actual``, ``expected`` and ``broken``."""

    def build_equality_rule(actual, expected):
        return struct(
            *alias_columns(
                actual=actual, expected=expected, broken=col(actual) != expected
            )
        )

    rules = {}
    if record_type in ("billing", "charge"):
        rules["discount"] = build_equality_rule(
            "amount", subtract("amount_without_discounts", "temporary_discount_amount")
        )
    if record_type != "charge":
        for prefix in ("expected", "paid"):
            rules[f"{prefix}_total"] = build_equality_rule(
                f"{prefix}_total", add("amount", f"{prefix}_interest", f"{prefix}_fine")
            )
    if record_type == "billing":
        rules["paid_vs_expected"] = build_equality_rule(
            "paid_total", col("expected_total")
        )
    if record_type in ("boleto", "pix"):
        principal = subtract("paid_total", "paid_interest", "paid_fine")
        rules["negative_principal"] = struct(
            *alias_columns(actual=principal, expected=zero(), broken=principal < 0)
        )
    return rules


def find_amount_violations(
    df: DataFrame, key_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record and violated rule from ``build_amount_rules``. A null input is not a violation."""
    checked_df = df.select(
        col(key_column).cast("string").alias("entity_id"),
        unpivot_values(rules, "rule", "check"),
    )
    return checked_df.filter(col("check.broken")).select(
        "entity_id", "rule", "check.actual", "check.expected"
    )


def compare_linked_records(
    charges: DataFrame,
    billings: DataFrame,
    customers: DataFrame,
    instruments: DataFrame,
) -> DataFrame:
    """Count the joined record pairs that match, differ or cannot be compared, per link and attribute."""
    compared_columns = (
        "amount",
        "status",
        "place_id",
        "paid_total",
        "billing_payment_date",
    )
    billings = billings.select("billing_id", struct(*compared_columns).alias("billing"))

    def matches_billing(name):
        return col(name) == col(f"billing.{name}")

    def count_matches(joined_df, **rules):
        return count_rule_outcomes(
            joined_df,
            rules,
            ("attribute", "pairs", "agreeing", "differing", "undecided"),
        )

    counts_by_link = {
        "charge_billing": count_matches(
            skew_aware_join(charges, billings, ["billing_id"], "inner"),
            amount=matches_billing("amount"),
            status=matches_billing("status"),
            place=matches_billing("place_id"),
            payment_date=col("payment_date")
            == col("billing.billing_payment_date").cast("date"),
        ),
        "charge_customer": count_matches(
            skew_aware_join(charges, customers, CUSTOMER_MONTH_KEY, "inner"),
            amount=~exceeds_tolerance("amount", "official_gross", COARSE_TOLERANCE),
        ),
        "instrument_billing": count_matches(
            skew_aware_join(
                instruments.filter(col("status") == "paid"),
                billings,
                ["billing_id"],
                "inner",
            ),
            amount=matches_billing("amount"),
            place=matches_billing("place_id"),
            paid_total=matches_billing("paid_total"),
            principal=subtract("paid_total", "paid_interest", "paid_fine")
            == col("billing.amount"),
        ),
    }
    return union_with_label(counts_by_link, "link")


def estimate_payment_quantiles(
    aging_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of payment delay and billing amount per due month, using mergeable quantile summaries."""
    measures = {
        name: col(name).cast("double") for name in ("days_to_pay", "billing_amount")
    }
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        aging_df.select(
            month_start("due_on").alias("due_month"),
            unpivot_values(measures, "measure", "value"),
        )
        .dropna()
        .groupBy("due_month", "measure")
        .agg(
            *alias_columns(
                value_count=count("*"),
                estimate=estimates,
                percentile=lit(list(percentiles)),
            )
        )
        .select(
            "due_month",
            "measure",
            "value_count",
            inline(arrays_zip("percentile", "estimate")),
        )
        .select("due_month", "measure", "percentile", "value_count", "estimate")
    )
