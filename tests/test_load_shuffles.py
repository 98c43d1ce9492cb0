"""Tests that full-load deduplication shuffles whole rows only for multi-version records, and just a hash for the rest."""

import pytest

from tests.support import ScenarioBuilder, row_multiset, parse_datetime
from tests.test_scaling import get_query_plan
from tests.test_sieves import count_shuffled_rows
from wattledger.functions.decimals import AMOUNT_TYPE
from wattledger.jobs.loads import prepare_full_load_rows, load_entity
from wattledger.sinks.tables import Table
from wattledger.sources.entities import BILLINGS, CHARGES, EDGES
from wattledger.sources.raw import read_input


def test_single_version_records_skip_deduplication_shuffle(spark, tmp_path):
    scenario, loaded_dfs = ScenarioBuilder(), []
    for index in range(1000):
        scenario.charge(f"c{index}", "home", "b1")
    scenario.charge(
        "c0",
        "home",
        "b1",
        month="2025-02-01",
        amount=500,
        _ingested_at=parse_datetime("2025-03-01"),
    )
    raw_df = read_input(spark, scenario.write(tmp_path / "in"), CHARGES.raw_name)
    assert (
        count_shuffled_rows(
            spark,
            lambda: loaded_dfs.append(
                load_entity(CHARGES, raw_df, str(tmp_path / "out"))
            ),
        )
        < 1100
    )
    assert row_multiset(loaded_dfs[0], "charge_id", "amount") == {
        (f"c{i}", 100 if i else 5): 1 for i in range(1000)
    }


@pytest.mark.parametrize(
    "entity, column, kind",
    [(BILLINGS, "amount", AMOUNT_TYPE), (EDGES, "source_id", "string")],
)
def test_final_schema_is_applied_after_shuffle(
    spark, sample, tmp_path, monkeypatch, entity, column, kind
):
    shuffled_dtypes = []
    original_gathered = Table._gathered
    monkeypatch.setattr(
        Table,
        "_gathered",
        lambda table, df: shuffled_dtypes.extend(df.dtypes)
        or original_gathered(table, df),
    )
    loaded_df = load_entity(
        entity, read_input(spark, sample, entity.raw_name), str(tmp_path)
    )
    assert shuffled_dtypes and (column, kind) not in shuffled_dtypes
    assert (column, kind) in loaded_df.dtypes and not loaded_df.dropna(
        subset=column
    ).isEmpty()


def test_semi_join_runs_before_date_parsing(spark, sample, capsys):
    plan = get_query_plan(
        prepare_full_load_rows(EDGES, read_input(spark, sample, EDGES.raw_name)), capsys
    )
    post_join_plan, _, pre_join_plan = plan.partition("LeftSemi")
    assert "regexp_extract" in post_join_plan
    assert "FileScan" in pre_join_plan and "regexp_extract" not in pre_join_plan


def test_deduplicates_keys_that_match_only_after_cleaning(spark, tmp_path):
    scenario = ScenarioBuilder()
    scenario.charge("c0", "home", "b1")
    scenario.charge(
        " c0\xa0", "home", "b1", amount=500, _ingested_at=parse_datetime("2025-03-01")
    )
    raw_df = read_input(spark, scenario.write(tmp_path / "in"), CHARGES.raw_name)
    assert row_multiset(
        load_entity(CHARGES, raw_df, str(tmp_path / "out")), "charge_id", "amount"
    ) == {("c0", 5): 1}
