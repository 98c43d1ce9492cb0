"""Tests for the query plan properties needed to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import row_multiset, settings
from wattledger.operators.joins import skew_aware_join
from wattledger.operators.ranking import add_global_row_number
from wattledger.plans.books import Books
from wattledger.profiling.keys import predict_join_size
from wattledger.queries import cutoff, finance
from wattledger.session import CHECKPOINT_SETTING, materialize, new_scratch_path

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_skewed_join_key_is_split_across_tasks(spark, capsys):
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    dimension_df = (
        spark.range(90_000).groupBy((col("id") % 50_000).alias("key")).count()
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        joined_df = skew_aware_join(fact_df, dimension_df, ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_payout_plan_prunes_columns_and_needs_no_broadcast_or_single_partition(
    spark, sample, capsys
):
    with settings(spark, NO_BROADCAST):
        plan = get_query_plan(Books.read(spark, sample).payouts, capsys, "formatted")
    assert not re.search("Broadcast|Cartesian|NestedLoop|SinglePartition|Python", plan)
    assert "row_number(), 1, Partial" in plan
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert "gmv_gerador_brl" in read_schemas
    assert not re.search(
        "pix_code|excecoes|tarifa_de_saida|subscription_id", read_schemas
    )


def test_candidate_report_pushes_month_filter_below_joins(spark, sample):
    cutoff.cutoff_report_candidate(spark, sample)
    plan = (
        spark.table("cutoff_candidate_events")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    filter_child_nodes = re.findall(r"<= 2025-01-31.*?\+- (\w+)", plan, re.DOTALL)
    assert sorted(filter_child_nodes) == ["Relation", "Window"]


@pytest.mark.parametrize("job", [finance.edge_integrity, cutoff.legacy_payment_events])
def test_reports_that_reuse_edges_do_not_rescan_raw_table(spark, sample, job):
    assert not [
        path for path in job(spark, sample).inputFiles() if "finance_relations" in path
    ]


def test_global_row_numbers_are_contiguous_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(
            spark.range(5000).repartition(7), [desc("id")], "position"
        )
        assert len(numbered_df.inputFiles()) == 8
        assert row_multiset(numbered_df) == {
            (row_id, 5000 - row_id): 1 for row_id in range(5000)
        }


def test_predicts_trillion_row_join_size_without_executing_join(spark):
    hot_key_df = spark.range(1_000_000).select(lit("hot"))
    assert row_multiset(predict_join_size(hot_key_df, hot_key_df), "inner_rows") == {
        (10**12,): 1
    }


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_spark, "anything")
