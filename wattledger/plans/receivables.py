"""Monthly roll-forward of generator receivables (amounts billed but not yet paid)."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lit,
    sequence,
    to_date,
    transform,
    when,
)

from wattledger.functions import is_true, alias_columns
from wattledger.functions.dates import month_start
from wattledger.functions.decimals import total
from wattledger.operators.joins import skew_aware_join


def roll_forward(
    settlement: DataFrame,
    billings: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Return the opening balance, movements and closing balance by aging bucket for each generator and month end.

    A customer month's receivable opens when its billing is created. It clears on the payment date, falling back to
    the billing's ``cancelled_at``, but never before it opened. Rows are pre-aggregated by opening and clearing month
    before being exploded across the reporting months.
    """
    opened_in = last_day("billing_created_at")
    cleared_in = last_day(coalesce("paid_on", to_date("cancelled_at")))
    group_columns = alias_columns(
        opened_in=opened_in,
        cleared_in=when(cleared_in.isNotNull(), greatest(cleared_in, opened_in)),
        by_payment=col("paid_on").isNotNull(),
        aged_from=when(~col("paid") | col("paid_on").isNotNull(), col("due_on")),
    )
    issued = skew_aware_join(
        settlement.filter("issued"),
        billings.select("billing_id", "cancelled_at"),
        ["billing_id"],
    )
    aggregated = issued.groupBy("generator", *group_columns).agg(
        total("gross").alias("gross")
    )

    months = sequence(
        month_start(lit(first_month)),
        month_start(lit(last_month)),
        expr("INTERVAL 1 MONTH"),
    )
    month_end = col("month_end")
    opened = col("opened_in")
    cleared = col("cleared_in")
    is_open = (opened <= month_end) & ~is_true(cleared <= month_end)
    days_overdue = datediff(month_end, "aged_from")
    conditions = {
        "opening": (opened < month_end) & ~is_true(cleared < month_end),
        "issued": opened == month_end,
        "paid": (cleared == month_end) & col("by_payment"),
        "cancelled": (cleared == month_end) & ~col("by_payment"),
        "closing": is_open,
        "undated": is_open & days_overdue.isNull(),
        "not_due": is_open & (days_overdue <= 0),
        "overdue_1_30": is_open & days_overdue.between(1, 30),
        "overdue_31_60": is_open & days_overdue.between(31, 60),
        "overdue_over_60": is_open & (days_overdue > 60),
    }
    exploded = aggregated.withColumn(
        "month_end", explode(transform(months, lambda month: last_day(month)))
    )
    sums = [
        total("gross", where=condition).alias(name)
        for name, condition in conditions.items()
    ]
    return exploded.groupBy("generator", "month_end").agg(*sums)
