"""Monthly rank, period-over-period changes and distance to the fee band bounds for closed plant months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct, when

from wattledger.functions import alias_columns
from wattledger.functions.decimals import multiply, zero_if_null, subtract
from wattledger.operators.ranking import rank_rows
from wattledger.plans.terms import PLANT_KEY, PLANT_MONTH_KEY
from wattledger.session import materialize


def compute_band_changes(report_df: DataFrame) -> DataFrame:
    """Return each payout report row's monthly rank and band ``movement`` since the plant's previous reported month.

    Null performance is treated as 0. The last two columns give the kWh paid on time above the band's lower bound and
    short of its upper bound, and are null for months with no eligible energy.
    """
    tracked_values = struct("accrual_month", "score", "rate", "schedule_id", "band_min")
    previous_values = lag(tracked_values).over(
        Window.partitionBy(*PLANT_KEY).orderBy("accrual_month")
    )
    with_previous_df = report_df.withColumn(
        "score", zero_if_null("performance")
    ).withColumn("previous", previous_values)
    movement = (
        when(col("previous").isNull(), "first")
        .when(col("schedule_id") != col("previous.schedule_id"), "new_schedule")
        .when(col("band_min") > col("previous.band_min"), "up")
        .when(col("band_min") < col("previous.band_min"), "down")
        .otherwise("same")
    )
    has_eligible_energy = col("eligible") > 0
    change_exprs = {
        "previous_month": col("previous.accrual_month"),
        "performance_change": subtract("score", "previous.score"),
        "rate_change": subtract("rate", "previous.rate"),
        "movement": movement,
        "kwh_above_band_min": when(
            has_eligible_energy,
            subtract("credits_on_time", multiply("eligible", "band_min")),
        ),
        "kwh_below_band_max": when(
            has_eligible_energy,
            subtract(multiply("eligible", "band_max"), "credits_on_time"),
        ),
    }
    base_cols = [*PLANT_MONTH_KEY, "performance", "rate"]
    changes_df = materialize(
        with_previous_df.select(*base_cols, "score", *alias_columns(**change_exprs)),
        "band-changes",
    )
    return rank_rows(changes_df, ["accrual_month"], "score", "month_rank").select(
        *base_cols, "month_rank", *change_exprs
    )
