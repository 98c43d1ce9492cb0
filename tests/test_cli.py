"""Tests for the command-line interface."""

import pytest

from tests.support import ScenarioBuilder, row_multiset, day, run_reference_sql
from wattledger import cli


def test_cli_options_match_job_parameters():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["monthly_close_run", "in", "--run-date", "2025-10-01", "--strict"]
    )
    assert (args.run_date, args.strict, args.output_dir) == (
        day("2025-10-01"),
        True,
        None,
    )
    assert "payout_report" in parser.format_help()


def test_save_writes_result_as_parquet(spark, sample, tmp_path):
    cli.main(["edge_census", sample, "--save", str(tmp_path / "census")])
    assert row_multiset(spark.read.parquet(str(tmp_path / "census"))) == row_multiset(
        run_reference_sql("edge_census", sample)
    )


def test_strict_load_failure_exits_with_error_message(spark, tmp_path):
    scenario = ScenarioBuilder()
    scenario.plant("P1", gerador=" ")
    with pytest.raises(SystemExit, match="lack required values"):
        cli.main(["load_plant_months", scenario.write(tmp_path), "--strict"])


def test_saved_table_is_visible_to_other_sessions(spark, sample):
    cli.main(["close_population", sample, "--save-table", "kept_population"])
    assert spark.newSession().table("kept_population").count() > 0
