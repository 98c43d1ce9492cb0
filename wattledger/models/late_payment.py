"""Model the probability that a billing is not paid by its due date.

Places differ consistently in how often they pay late, but each has only a few billings. The model is beta-binomial:
a place's overdue rate is shrunk toward the overall rate, more strongly the fewer billings it has. The prior strength
is estimated from the overdispersion between places.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from wattledger.functions import is_true, alias_columns
from wattledger.functions.decimals import ratio
from wattledger.operators.joins import skew_aware_join

# Bounds on the estimated within-place correlation, which keep the prior strength between 0.05 and 99 billings.
MIN_CORRELATION, MAX_CORRELATION = 0.01, 0.95


def label_overdue(aging_df: DataFrame, last_due: dt.date) -> DataFrame:
    """Return the billings due by ``last_due``, whose outcome is therefore known, with an ``overdue`` label."""
    is_overdue = ~is_true(col("paid_on") <= col("due_on"))
    due_df = aging_df.filter(col("due_on") <= lit(last_due))
    return due_df.select(
        "billing_id", "place_id", "due_on", is_overdue.alias("overdue")
    )


def predict_risk(history_df: DataFrame, billings_df: DataFrame) -> DataFrame:
    """Add a ``risk`` column to billings, using only their ``place_id`` and the historical ``overdue`` labels."""
    place_counts_df = history_df.groupBy("place_id").agg(
        *alias_columns(seen=count("*"), missed=count_if("overdue"))
    )
    features_df = skew_aware_join(billings_df, place_counts_df, ["place_id"]).fillna(
        0, ["seen", "missed"]
    )
    posterior = expr(
        "(missed + prior.strength * prior.share) / (seen + prior.strength)"
    )
    return features_df.withColumn("prior", _fit_prior(place_counts_df).scalar()).select(
        *billings_df.columns, posterior.alias("risk")
    )


def _fit_prior(place_counts_df: DataFrame) -> DataFrame:
    """Estimate the prior mean, and the prior strength from how often two billings of one place are both overdue.

    Places are weighted equally, so a large one cannot dominate the prior. Averaging decimals makes the result
    independent of row order.
    """
    billing_count = col("seen").cast("decimal(19,0)")
    overdue_count = col("missed").cast("decimal(19,0)")
    mean_rate = coalesce(
        avg(ratio(overdue_count, billing_count)).cast("double"), lit(0.5)
    )
    both_overdue_rate = avg(
        ratio(overdue_count * (overdue_count - 1), billing_count * (billing_count - 1))
    ).cast("double")
    correlation = try_divide(
        both_overdue_rate - mean_rate * mean_rate, mean_rate * (1 - mean_rate)
    )
    correlation = least(
        greatest(correlation, lit(MIN_CORRELATION)), lit(MAX_CORRELATION)
    )
    return place_counts_df.agg(
        struct(*alias_columns(share=mean_rate, strength=1 / correlation - 1))
    )
