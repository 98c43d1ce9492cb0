"""Tests for sharded streaming state, where multiple keys share one state store row."""

from tests.support import ScenarioBuilder, row_multiset, parse_datetime
from wattledger.sources.entities import BILLINGS
from wattledger.sources.raw import stream_input
from wattledger.streaming.runner import run_available_batches, get_checkpoint_path
from wattledger.streaming.winners import stream_version_changes


def test_shard_tracks_keys_independently_across_restarts(spark, tmp_path):
    scenario = ScenarioBuilder()
    output_dir = str(tmp_path / "out")
    batches = []

    def run_stream():
        raw_df = stream_input(spark, scenario.write(tmp_path / "in"), BILLINGS.raw_name)
        changes_df = stream_version_changes(BILLINGS, raw_df, shards=2)
        run_available_batches(
            changes_df,
            output_dir,
            "winners",
            lambda df, _: batches.append(
                row_multiset(df, "billing_id", "amount", "sign")
            ),
        )

    for i in range(50):
        scenario.billing(f"b{i}")
    run_stream()
    scenario.billing("b1", amount=500, _ingested_at=parse_datetime("2025-03-01"))
    scenario.billing("b2", amount=500, _ingested_at=parse_datetime("2025-01-01"))
    scenario.billing("b3")
    run_stream()
    assert batches == [
        {(f"b{i}", 100, 1): 1 for i in range(50)},
        {("b1", 100, -1): 1, ("b1", 5, 1): 1},
    ]
    assert (
        spark.read.format("statestore")
        .load(get_checkpoint_path(output_dir, "winners"))
        .count()
        == 2
    )
