"""Tests for sweep-line overlap detection against brute force, temporal joins and interval splitting."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from tests.support import row_multiset
from wattledger.operators.intervals import (
    split_at_boundaries,
    temporal_join,
    find_overlapping_pairs,
    collect_interval_boundaries,
)


def test_finds_each_overlap_once_with_tied_reversed_and_open_ended_intervals(spark):
    rng = random.Random(6)
    days = [dt.date(2025, 1, 1) + dt.timedelta(offset) for offset in range(25)] + [
        dt.date(9999, 12, 31),
        None,
    ]
    rows = [
        (rng.choice(["a", "a", "b", None]), row_id, rng.choice(days), rng.choice(days))
        for row_id in range(150)
    ]
    non_null_rows = [row for row in rows if None not in row]
    expected = [
        (a[1], b[1])
        for a, b in combinations(non_null_rows, 2)
        if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]
    ]
    intervals_df = spark.createDataFrame(
        rows, "owner string, id int, first date, last date"
    )
    pairs_df = find_overlapping_pairs(intervals_df, ["owner"], "first", "last")
    assert row_multiset(
        pairs_df.selectExpr(
            "least(earlier.id, later.id)", "greatest(earlier.id, later.id)"
        )
    ) == Counter(expected)


def test_overlap_detection_is_subquadratic_and_independent_of_interval_length(spark):
    starts_df = spark.range(100_000).selectExpr(
        "'hot' AS owner", "id * 10000000000000 AS first"
    )
    pairs_df = find_overlapping_pairs(
        starts_df.selectExpr("*", "first + 10000000000000 AS last"),
        ["owner"],
        "first",
        "last",
    )
    assert pairs_df.count() == 99_999


def test_temporal_join_and_split_use_boundaries_from_both_sides(spark):
    prices_df = spark.sql(
        "VALUES (1, 'low', 1, 4), (1, 'high', 5, 9) AS prices(id, price, since, until)"
    )
    offers_df = spark.sql("VALUES (1, 3, 6), (2, 1, 9) AS offers(id, since, until)")
    assert row_multiset(temporal_join(prices_df, offers_df, ["id"])) == {
        (1, "low", 3, 4): 1,
        (1, "high", 5, 6): 1,
    }
    segments = row_multiset(
        split_at_boundaries(
            prices_df, collect_interval_boundaries(["id"], prices_df, offers_df)
        ),
        "price",
        "since",
        "until",
    )
    assert segments == Counter(
        [("low", 1, 2), ("low", 3, 4), ("high", 5, 6), ("high", 7, 9)]
    )
