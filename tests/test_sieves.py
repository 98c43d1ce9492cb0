"""Tests that key prefilters keep unaffected rows out of shuffles without changing results."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from tests.support import row_multiset, settings
from wattledger.operators import sieves
from wattledger.operators.joins import null_safe_semi_join
from wattledger.schemas import DATE, LONG, schema
from wattledger.sinks.editions import Edition
from wattledger.sinks.tables import PATCHES_PER_COMPACTION, Table, TableSpec


def count_shuffled_rows(spark, action):
    """Run an action and return the number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("words", [1, sieves.SIEVE_WORDS])
def test_prefilter_of_any_size_keeps_all_matches_with_null_and_duplicate_keys(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    rows = [(i % 150 or None, "a" if i % 2 else None) for i in range(200)]
    keys = [(None, None), (7, "a"), (7, "a"), (8, "a"), (100, None)]
    df, keys_df = (
        spark.createDataFrame(data, "id long, kind string") for data in (rows, keys)
    )
    prefilter = sieves.Sieve.of(keys_df)
    assert row_multiset(prefilter.caught(df)) + row_multiset(
        prefilter.passed(df)
    ) == row_multiset(df)
    assert row_multiset(null_safe_semi_join(df, keys_df)) == {
        (None, None): 2,
        (7, "a"): 2,
        (100, None): 1,
    }


def test_update_shuffles_only_changed_rows_until_partition_is_compacted(
    spark, tmp_path
):
    spec = TableSpec(
        "readings", schema((LONG, "id reading"), (DATE, "day")), ("id",), "day"
    )
    table = Table(Edition(spark, tmp_path), "trusted", spec)
    df = spark.range(5000).select(
        "id", lit(0).alias("reading"), lit(dt.date(2025, 1, 1)).alias("day")
    )
    table.replace(df)

    def update_reading(row_id):
        old_df = null_safe_semi_join(table.read(), spark.range(row_id, row_id + 1))
        table.stage_change(
            old_df, df.filter(col("id") == row_id).withColumn("reading", lit(1)), ["id"]
        )

    assert 0 < count_shuffled_rows(spark, lambda: update_reading(0)) < 100
    for row_id in range(1, PATCHES_PER_COMPACTION):
        update_reading(row_id)
    assert len(table.read().inputFiles()) == 1
    assert row_multiset(table.read(), "id", "reading") == {
        (i, int(i < PATCHES_PER_COMPACTION)): 1 for i in range(5000)
    }
