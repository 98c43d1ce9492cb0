"""Tests for the validity ranges of record versions across monthly closes."""

from tests.support import ScenarioBuilder, row_multiset, day, parse_datetime
from tests.test_sieves import count_shuffled_rows
from wattledger.plans.timeline import (
    FIRST_CLOSE,
    Timeline,
    close_number,
    first_visible_close,
)
from wattledger.sources.entities import BILLINGS
from wattledger.sources.raw import read_input


def test_only_records_with_multiple_versions_are_ranked(spark, tmp_path):
    scenario = ScenarioBuilder()
    start = close_number(day("2025-02-01"))
    results = []
    for i in range(1000):
        scenario.billing(f"b{i}")
    scenario.billing("b0", amount=500, _ingested_at=parse_datetime("2025-03-15"))
    raw_df = read_input(spark, scenario.write(tmp_path), BILLINGS.raw_name)
    versions = {
        BILLINGS: BILLINGS.clean(raw_df).withColumn(FIRST_CLOSE, first_visible_close())
    }
    trusted_df = Timeline(versions, range(start, start + 4)).trusted(
        BILLINGS, "billing_id", "amount"
    )
    assert (
        count_shuffled_rows(spark, lambda: results.append(row_multiset(trusted_df)))
        < 1100
    )
    unchanged = {(f"b{i}", 100, start, start + 3): 1 for i in range(1, 1000)}
    assert results == [
        unchanged
        | {("b0", 100, start, start + 1): 1, ("b0", 5, start + 2, start + 3): 1}
    ]
