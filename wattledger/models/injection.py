"""Forecast the energy that a plant will inject.

The forecast is the product of the contracted energy, a seasonal factor shared by all plants, and the plant's long-term
yield. Both factors are medians, which minimize absolute error and are robust to outages and readings in the wrong unit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, median, month, when

from wattledger.functions import alias_columns
from wattledger.operators.joins import skew_aware_join

# A monthly ratio of injected to contracted energy outside this range indicates an outage or a unit error.
PLAUSIBLE_YIELD_RANGE = (0.02, 50.0)
# Rounding yields to this many decimal places bounds the exact median's aggregation state at 50,000 counters.
YIELD_DECIMAL_PLACES = 3


def forecast_injection(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add a ``forecast`` in kWh to each target row, using only its plant, month and contracted energy.

    Without a valid contract, the baseline falls back to the plant's median deseasonalized output. Without any history,
    it falls back to the contracted energy, or else 0.
    """
    observed = history.select(
        "plant",
        *alias_columns(
            season=month("accrual_month"),
            energy=_positive_or_null("injected"),
            contract=_positive_or_null("contracted"),
        )
    ).withColumn("yield", col("energy") / col("contract"))
    is_plausible = col("yield").between(*PLAUSIBLE_YIELD_RANGE)
    # Safe to broadcast: one row per calendar month, so twelve at most.
    seasonality = broadcast(
        observed.filter(is_plausible)
        .groupBy("season")
        .agg(median(F.round("yield", YIELD_DECIMAL_PLACES)).alias("seasonal"))
    )
    seasonal_factor = coalesce("seasonal", lit(1.0))
    plant_stats = (
        observed.filter(is_plausible | col("contract").isNull())
        .join(seasonality, "season", "left")
        .groupBy("plant")
        .agg(
            *alias_columns(
                own_yield=median(col("yield") / seasonal_factor),
                usual_energy=median(col("energy") / seasonal_factor),
            )
        )
    )

    seasonal_targets = targets.withColumn("season", month("accrual_month")).join(
        seasonality, "season", "left"
    )
    contracted_energy = _positive_or_null("contracted")
    baseline = coalesce(
        contracted_energy * col("own_yield"),
        "usual_energy",
        contracted_energy,
        lit(0.0),
    )
    return skew_aware_join(seasonal_targets, plant_stats, ["plant"]).select(
        *targets.columns, (baseline * seasonal_factor).alias("forecast")
    )


def _positive_or_null(column_name: str) -> Column:
    return when(col(column_name) > 0, col(column_name).cast("double"))
