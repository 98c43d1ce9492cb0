"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from itertools import count

import pytest

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    index_by,
    day,
    parse_datetime,
    get_fields,
)
from wattledger.queries import streams
from wattledger.sources.entities import BILLINGS, CHARGES
from wattledger.sources.raw import stream_input
from wattledger.streaming import closing
from wattledger.streaming.records import maintain_entity
from wattledger.streaming.runner import run_available_batches
from wattledger.streaming.winners import stream_version_changes

STREAM_SOURCES = {
    "stream_current_charges": ["finance_charges"],
    "stream_daily_cash": ["finance_billings"],
    "stream_slip_linking": ["finance_boletos", "finance_relations"],
    "stream_edge_arrivals": ["finance_relations"],
    "stream_reissue_bursts": ["finance_pixs"],
}


def test_rejected_latest_version_supersedes_older_valid_version(spark, tmp_path):
    scenario = ScenarioBuilder()
    scenario.charge(
        "c1", "home", "b1", place_id="", _ingested_at=parse_datetime("2025-03-01")
    )
    scenario.write(tmp_path / "in")
    scenario.charge("c1", "home", "b1")
    raw_df = stream_input(
        spark, scenario.write(tmp_path / "in"), CHARGES.raw_name, files_per_batch=1
    )
    table = maintain_entity(CHARGES, raw_df, str(tmp_path / "out"))
    assert table.rows.isEmpty()
    assert row_multiset(table.rejected, "charge_id", "place_id") == {("c1", None): 1}


def test_new_version_retracts_previous_and_stale_version_emits_nothing(spark, tmp_path):
    scenario, batches = ScenarioBuilder(), []
    for amount in (None, 900, 1000, 1000):
        scenario.billing("tie", amount=amount)
    scenario.billing("quiet", amount=200)
    scenario.billing(None)
    scenario.write(tmp_path / "in")
    scenario.billing("quiet", amount=200)
    scenario.billing(
        "quiet", amount=900, _ingested_at=parse_datetime("2025-01-31 23:59:59.999999")
    )
    scenario.billing("tie", amount=500, ingestion_time="0001-01-01")
    raw_df = stream_input(
        spark, scenario.write(tmp_path / "in"), BILLINGS.raw_name, files_per_batch=1
    )

    def collect_batch(batch_df, _):
        batches.append(
            row_multiset(batch_df, "billing_id", "amount", "due_date", "sign")
        )

    run_available_batches(
        stream_version_changes(BILLINGS, raw_df),
        str(tmp_path / "out"),
        "winners",
        collect_batch,
    )
    due_date = day("2025-02-10")
    assert batches == [
        {("tie", 10, due_date, 1): 1, ("quiet", 2, due_date, 1): 1},
        {("tie", 10, due_date, -1): 1, ("tie", 5, due_date, 1): 1},
    ]


def test_late_arriving_event_merges_two_reissue_bursts(spark, tmp_path):
    scenario = ScenarioBuilder()
    output_dir = tmp_path / "out"
    for created_at in (
        "01 09:00:00",
        "01 10:00:00",
        "03 10:00:00",
        "04 10:00:00",
        "05 10:00:00.000001",
    ):
        scenario.transfer(created_at, "b1", create_at=f"2025-01-{created_at}")
    assert row_multiset(
        streams.stream_reissue_bursts(
            spark, scenario.write(tmp_path / "in"), output_dir
        ),
        "issues",
    ) == {(2,): 2}
    scenario.transfer("bridge", "b1", create_at="2025-01-02 10:00:00")
    bursts = row_multiset(
        streams.stream_reissue_bursts(
            spark, scenario.write(tmp_path / "in"), output_dir
        )
    )
    assert bursts == {
        (
            "b1",
            parse_datetime("2025-01-01 09:00"),
            parse_datetime("2025-01-04 10:00"),
            5,
        ): 1
    }


def test_closes_advance_with_ingestion_time_and_keep_published_rows_unchanged(
    spark, tmp_path
):
    scenario = ScenarioBuilder()
    scenario.band(0.0, 1.0, 0.25, _ingested_at=parse_datetime("2025-05-01 23:59:59"))
    for name, credits in (("prompt", 100), ("withheld", 2000)):
        scenario.plant(name)
        scenario.billed_customer(name, name, credits)

    def run_close():
        input_dir = scenario.write(tmp_path / "in")
        output_dir = tmp_path / "out"
        df = streams.stream_monthly_close(
            spark, input_dir, output_dir, first_run=day("2025-04-01"), run_date=None
        )
        return {
            name: get_fields(row, "published_on revenue")
            for name, row in index_by("plant", df).items()
        }

    assert run_close() == {"prompt": (day("2025-05-01"), 80)}
    scenario.band(1.0, 10.0, 0.5, _ingested_at=parse_datetime("2025-06-01"))
    for name in ("prompt", "withheld"):
        scenario.billing(
            name, billing_paid_total=5000, _ingested_at=parse_datetime("2025-06-01")
        )
    assert run_close() == {
        "prompt": (day("2025-05-01"), 80),
        "withheld": (day("2025-06-01"), 40),
    }


def test_closes_are_recomputed_when_their_input_arrives_late(
    spark, tmp_path, monkeypatch
):
    scenario = ScenarioBuilder()
    input_dir = tmp_path / "in"
    executed_closes = []
    scenario.band(0.0, 10.0, 0.25)
    for name in ("early", "corrected"):
        scenario.plant(name)
        scenario.billed_customer(
            name, name, due_date="2025-02-10" if name == "early" else "2025-06-10"
        )
    original_run = closing.SavedCloses.run
    monkeypatch.setattr(
        closing.SavedCloses,
        "run",
        lambda *args: executed_closes.extend(args[2]) or original_run(*args),
    )

    def run_close():
        df = streams.stream_monthly_close(
            spark,
            scenario.write(input_dir),
            tmp_path / "out",
            first_run=day("2025-08-01"),
        )
        return {
            name: (row["published_on"].month, row["revenue"])
            for name, row in index_by("plant", df).items()
        }

    assert run_close() == {"early": (8, 80), "corrected": (9, 80)}
    scenario.LOADED = parse_datetime("2025-09-01 23:59:59")
    scenario.plant("late")
    scenario.billed_customer("late", "late")
    for name in ("early", "corrected"):
        scenario.billing(name, billing_paid_total=5000)
    assert (
        run_close()
        == run_close()
        == {"early": (8, 80), "corrected": (9, 40), "late": (9, 80)}
    )
    assert [close_number % 12 + 1 for close_number in executed_closes] == [8, 9, 9]
