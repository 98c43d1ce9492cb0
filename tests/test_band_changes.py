"""Tests for monthly ranks and band changes on a synthetic payout report."""

from decimal import Decimal

from tests.support import row_multiset
from wattledger.plans.band_changes import compute_band_changes

REPORT_SQL = """
    SELECT 'Gen7' generator, plant, 'GRID' utility, make_date(2025, month, 1) accrual_month, schedule_id,
           performance, rate, band_min, band_max, credits_on_time, eligible
    FROM VALUES ('a', 1, 'T1', 0.5, 0.2, 0.5, 1.0, 50, 100), ('a', 3, 'T1', 0.25, 0.1, 0.0, 0.5, 25, 100),
                ('a', 4, 'T2', 0.75, 0.3, 0.5, 1.0, 75, 100), ('b', 1, 'T1', 0.5, 0.2, 0.5, 1.0, 5, 10),
                ('c', 1, 'T1', NULL, 0.1, 0.0, 0.5, 5, 0), ('c', 2, 'T1', 0.0, 0.1, 0.0, 0.5, 0, 0.000000001),
                ('c', 3, 'T1', 0.5, 0.2, 0.5, 1.0, 5, 10)
    AS report(plant, month, schedule_id, performance, rate, band_min, band_max, credits_on_time, eligible)
"""


def test_ties_share_rank_and_changes_are_relative_to_previous_closed_month(spark):
    changes_df = compute_band_changes(spark.sql(REPORT_SQL)).selectExpr(
        *(
            "plant",
            "month(accrual_month)",
            "month_rank",
            "month(previous_month)",
            "movement",
        ),
        *(
            "100 * performance_change",
            "100 * rate_change",
            "kwh_above_band_min",
            "kwh_below_band_max",
        ),
    )
    assert set(row_multiset(changes_df)) == {
        ("a", 1, 1, None, "first", None, None, 0, 50),
        ("b", 1, 1, None, "first", None, None, 0, 5),
        ("c", 1, 3, None, "first", None, None, None, None),
        ("c", 2, 1, 1, "same", 0, 0, 0, Decimal("1E-9")),
        ("c", 3, 1, 2, "up", 50, 10, 0, 5),
        ("a", 3, 2, 1, "down", -25, -10, 25, 25),
        ("a", 4, 1, 3, "new_schedule", 50, 20, 25, 25),
    }
