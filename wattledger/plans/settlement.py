"""Settlement per customer month: the amounts collected and whether they were paid within the grace window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from wattledger.functions import ColumnLike, all_not_null, is_true, alias_columns
from wattledger.functions.dates import month_start
from wattledger.functions.decimals import (
    null_if_zero,
    zero_if_null,
    overflowed,
    subtract,
    try_multiply,
    try_ratio,
    try_sum_amounts,
    zero,
)
from wattledger.functions.text import has_paid_status
from wattledger.operators.joins import skew_aware_join
from wattledger.plans.instruments import INSTRUMENT_COUNTS
from wattledger.plans.terms import (
    CUSTOMER_MONTH_KEY,
    GRACE_DAYS,
    PLANT_KEY,
    PLANT_MONTH_KEY,
)

# Aging bucket and ledger class labels, in the finance team's terminology.
PENDING = "pendente"
NO_DUE_DATE = "vencimento_ausente"
BUCKETS_BY_LAST_DAY = {0: "em_dia", 30: "atraso_1_30", 60: "atraso_31_60"}
LAST_BUCKET = "atraso_acima_60"
ON_TIME_CLASS = "dentro_d60"
RECOVERY_CLASS = "recuperacao_apos_d60"

LEDGER_KEY = [*PLANT_MONTH_KEY, "cash_month", "settlement_class"]


def classify_payment_aging(
    billings: DataFrame, grace_days: int = GRACE_DAYS, keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Classify each billing's payment against its due date and the grace window, passing through the ``keep`` columns.

    A billing with a paid status but no payment date counts as paid, but neither on time nor late.
    """
    due_on = coalesce("due_date", "original_due_date")
    deadline = date_add(due_on, grace_days)
    paid_on = col("billing_payment_date").cast("date")
    days_to_pay = datediff(paid_on, due_on).cast("bigint")
    bucket = when(paid_on.isNull(), PENDING).when(due_on.isNull(), NO_DUE_DATE)
    for max_days, label in BUCKETS_BY_LAST_DAY.items():
        bucket = bucket.when(days_to_pay <= max_days, label)
    return billings.select(
        "billing_id",
        *alias_columns(
            due_on=due_on,
            deadline=deadline,
            paid_on=paid_on,
            cash_month=month_start(paid_on),
            days_to_pay=days_to_pay,
            bucket=bucket.otherwise(LAST_BUCKET),
            issued=col("create_at").isNotNull(),
            paid=has_paid_status() | paid_on.isNotNull(),
            on_time=is_true(paid_on <= deadline),
            late=is_true(paid_on > deadline),
            billing_amount="amount",
            paid_total="paid_total",
            interest="paid_interest",
            fine="paid_fine",
            principal=subtract(
                "paid_total", zero_if_null("paid_interest"), zero_if_null("paid_fine")
            ),
        ),
        *keep,
    )


def settle_customers(
    customers: DataFrame,
    charges: DataFrame,
    billings: DataFrame,
    instrument_counts: DataFrame,
    grace_days: int = GRACE_DAYS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per customer month, billed or not, with the generator's share of the amount paid.

    The generator is credited ``gross * principal / billing_amount``. Money is prorated, while energy credits count
    in full as soon as the billing is paid. Rows whose settled amount overflows the decimal type are flagged
    ``out_of_range`` for quarantine. ``per`` lists extra key columns shared by all inputs, such as the close number.
    """
    linked_charges = _link_charges(
        charges, billings, instrument_counts, grace_days, per
    )
    settlement = _join_latest_charge(
        customers, linked_charges, [*CUSTOMER_MONTH_KEY, *per]
    ).withColumns(
        {
            "ingested_at": greatest("_ingested_at", "linked_at"),
            "bucket": coalesce("bucket", lit(PENDING)),
            "settled": try_multiply("gross", try_ratio("principal", "billing_amount")),
            **{flag: is_true(flag) for flag in ("issued", "paid", "on_time", "late")},
            **{name: coalesce(name, lit(0)) for name in INSTRUMENT_COUNTS},
        }
    )
    return settlement.withColumns(
        {
            "settled_on_time": _value_if_flagged("on_time", "settled"),
            "settled_late": _value_if_flagged("late", "settled"),
            "credits_paid": _value_if_flagged("paid", "credits"),
            "credits_on_time": _value_if_flagged("on_time", "credits"),
            "not_paid_on_time": ~col("on_time"),
            "multi_paid": col("paid_instruments") > 1,
            "out_of_range": overflowed(
                "settled", "gross", "principal", null_if_zero("billing_amount")
            ),
        }
    )


def book_cash(settlement: DataFrame) -> DataFrame:
    """Sum dated receipts by plant month, cash month and settlement class, so late recoveries are reported separately."""
    settlement_class = (
        when(col("on_time"), ON_TIME_CLASS)
        .when(col("late"), RECOVERY_CLASS)
        .otherwise(NO_DUE_DATE)
    )
    return (
        settlement.filter(col("cash_month").isNotNull())
        .withColumn("settlement_class", settlement_class)
        .groupBy(*LEDGER_KEY)
        .agg(
            count_distinct("billing_id").alias("billings"),
            # An installation has one row per accrual month, so a plain count avoids a second distinct aggregation.
            count("*").alias("installations"),
            F.sum("credits_paid").alias("credits_paid"),
            *[
                try_sum_amounts(name).alias(name)
                for name in (
                    "billing_amount",
                    "principal",
                    "settled",
                    "interest",
                    "fine",
                )
            ],
            F.max("ingested_at").alias("ingested_at"),
        )
    )


def unbooked_receipts(settlement: DataFrame) -> DataFrame:
    """Return the dated receipts that cannot be posted to the ledger because a plant key column is null."""
    return settlement.filter(col("cash_month").isNotNull() & ~all_not_null(PLANT_KEY))


def _link_charges(
    charges: DataFrame,
    billings: DataFrame,
    instrument_counts: DataFrame,
    grace_days: int,
    per: Sequence[str],
) -> DataFrame:
    """Join each charge to its billing and instrument counts, with their latest ingestion time as ``linked_at``."""
    billing_details = alias_columns(
        due_date="due_date",
        original_due_date="original_due_date",
        billing_status="status",
        billing_created_at="create_at",
        billing_ingested_at="_ingested_at",
    )
    join_keys = ["billing_id", *per]
    per_billing = classify_payment_aging(
        billings, grace_days, [*billing_details, *per]
    ).join(instrument_counts, join_keys, "full")
    charges = charges.select(
        *(*CUSTOMER_MONTH_KEY, *per),
        *("charge_id", "billing_id", "place_id"),
        *alias_columns(
            charge_amount="amount",
            charge_status="status",
            charge_created_at="create_at",
            linked_at="_ingested_at",
        ),
    )
    timestamp_columns = ("billing_ingested_at", "instruments_ingested_at")
    joined = skew_aware_join(charges, per_billing, join_keys)
    return joined.withColumn(
        "linked_at", greatest("linked_at", *timestamp_columns)
    ).drop(*timestamp_columns)


def _join_latest_charge(
    customers: DataFrame, linked_charges: DataFrame, month: list[str]
) -> DataFrame:
    """Join each customer month to one charge, ranked by latest ingestion time of customer and charge, then charge ID.

    Each month has only two candidates: the latest charge and the one with the highest ID. The latter is selected when
    the customer row is at least as recent as every charge, because all charges then tie on time. Pre-aggregating to
    these two keeps the join one-to-one regardless of how many charges a month has.
    """
    charge_struct = struct(
        *[name for name in linked_charges.columns if name not in month]
    )
    # Build the struct before aggregating so that each charge is copied as raw bytes rather than field by field.
    packed = linked_charges.select(
        *month, "linked_at", "charge_id", charge_struct.alias("charge")
    )
    candidates = packed.groupBy(*month).agg(
        *alias_columns(
            newest=max_by("charge", struct("linked_at", "charge_id")),
            greatest=max_by("charge", "charge_id"),
        )
    )
    selected_charge = when(
        col("newest.linked_at") > col("_ingested_at"), col("newest")
    ).otherwise(col("greatest"))
    joined = customers.join(candidates, month, "left")
    return joined.withColumn("winner", selected_charge).select(
        *customers.columns, "winner.*"
    )


def _value_if_flagged(flag: str, value: str) -> Column:
    return when(col(flag), col(value)).otherwise(zero())
