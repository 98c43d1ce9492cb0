"""Tests for reading and validating the tables published by a monthly close."""

import shutil
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    ScenarioBuilder,
    append_input_file,
    row_multiset,
    index_by,
    day,
    parse_datetime,
    get_fields,
)
from tests.test_close import make_close_row
from wattledger.errors import DataQualityError
from wattledger.jobs import close
from wattledger.jobs.loads import get_entity_table, get_trusted_table
from wattledger.plans import controls, tables
from wattledger.queries import closes
from wattledger.sinks.editions import Edition
from wattledger.sources.entities import CUSTOMER_MONTHS


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    scenario = ScenarioBuilder()
    base_dir = tmp_path_factory.mktemp("published")
    scenario.band(0.0, 10.0, 0.25)
    scenario.band(10.0, None, 0.5, gerador="")
    for plant, credits in (("frozen", 100), ("fresh", 100), ("no band", 99_000)):
        scenario.plant(plant)
        scenario.billed_customer(plant, plant, credits)
        late_payment = {
            "billing_payment_date": "2025-04-12",
            "billing_paid_total": 10_300,
            "billing_paid_fine": 300,
        }
        scenario.billed_customer(f"late {plant}", plant, **late_payment)
    scenario.billed_customer("homeless", None, billing_paid_total=None)
    scenario.slip(7, None, amount=250)
    for _ in range(2):
        scenario.billing(None, place_id=None)
    scenario.tables["stored_closes"] += [
        make_close_row("frozen", dt_fechamento_competencia=day("2025-04-10")),
        make_close_row(
            "frozen",
            processado_em=parse_datetime("2025-06-01"),
            perc_take_rate_aplicado=Decimal(0),
        ),
        make_close_row(
            "retired",
            vlr_repasse_plataforma_brl=Decimal(60),
            vlr_tusd_descontada_gerador_brl=None,
        ),
    ]
    input_dir = scenario.write(base_dir / "in")
    output_dir = str(base_dir / "out")
    closes.monthly_close_run(spark, input_dir, output_dir)
    return input_dir, output_dir


def test_controls_count_violations_and_detect_ledger_modified_after_close(
    spark, folders, tmp_path
):
    input_dir = folders[0]
    output_dir = str(shutil.copytree(folders[1], tmp_path / "out"))
    ledger_table = get_trusted_table(Edition(spark, output_dir), tables.CASH_LEDGER)
    ledger_table.replace(
        ledger_table.read().filter(
            "plant != 'fresh' OR settlement_class = 'dentro_d60'"
        )
    )
    control_results = index_by(
        "control",
        closes.verify_published_close(spark.newSession(), input_dir, output_dir),
    )
    assert len(control_results) == 16
    assert {
        name: get_fields(row, "checked offending")
        for name, row in control_results.items()
        if not row["passed"]
    } == {
        "band_coverage": (3, 1),
        "ledger_rollup": (6, 1),
        "repeated_key": (4, 2),
        "payout_before_fee": (4, 1),
        "platform_share": (4, 2),
        "grid_fee": (4, 2),
        "shares": (4, 1),
        "untraced": (4, 1),
        "closed_early": (4, 1),
    }
    assert len(list(tmp_path.glob("out/refined/closes/*"))) == 1


def test_quarantined_rows_include_key_and_missing_columns(spark, folders):
    assert row_multiset(
        closes.quarantined_rows(spark, *folders).drop("ingested_at")
    ) == {
        (
            "load_rate_bands",
            "missing_value",
            "T1",
            "10.000000000",
            "desempenho_max,gerador",
            Decimal("0.5"),
        ): 1,
        ("load_billings", "no_key", None, None, "billing_id,place_id", 100): 2,
        (
            "payment_instruments",
            "missing_value",
            "boleto",
            "7",
            "billing_id",
            Decimal("2.5"),
        ): 1,
        ("cash_ledger", "missing_value", "homeless", "2025-01-01", "plant", None): 1,
    }


def test_inventory_lists_all_tables_with_row_and_quarantine_counts(spark, folders):
    inventory = index_by("table_name", closes.layer_inventory(spark, *folders))
    table_stats = {
        name: get_fields(row, "layer table_type row_count set_aside newest_at")
        for name, row in inventory.items()
    }
    assert len(table_stats) == 22
    assert table_stats["finance_billings"] == (
        "raw",
        "BASE TABLE",
        9,
        0,
        ScenarioBuilder.LOADED,
    )
    assert table_stats["load_billings"] == (
        "trusted",
        "BASE TABLE",
        7,
        2,
        ScenarioBuilder.LOADED,
    )
    assert table_stats["payment_instruments"] == ("trusted", "BASE TABLE", 0, 1, None)
    assert table_stats["publish_payouts_once"] == (
        "refined",
        "BASE TABLE",
        4,
        1,
        parse_datetime("2025-09-01 12:00"),
    )
    assert table_stats["payout_presentation"] == ("refined", "VIEW", 4, 0, None)
    assert inventory["load_edges"]["column_list"].startswith(
        "source string NOT NULL, source_type string,"
    )


def test_late_recoveries_are_split_at_take_rate_of_first_close(spark, folders):
    payouts_df = closes.late_recovery_payouts(spark, *folders)
    assert row_multiset(
        payouts_df,
        "plant",
        "status",
        "recovered",
        "penalties",
        "platform_share",
        "generator_owed",
    ) == {
        ("frozen", "payable", 80, 3, 8, Decimal("74.7")): 1,
        ("fresh", "payable", 80, 3, 20, Decimal("62.25")): 1,
        ("no band", "no_close", 80, 3, None, None): 1,
    }


def test_new_session_registers_presentation_view_and_stored_closes_do_not_replace_it(
    spark, folders
):
    spark.sql(f"DROP VIEW IF EXISTS {close.PRESENTATION_VIEW}")
    assert closes.payout_presentation(spark.newSession(), *folders).count() == 4
    assert closes.payout_presentation(spark, folders[0]).count() == 3
    assert (
        spark.table(close.PRESENTATION_VIEW)
        .filter(col("usina") == "fresh")
        .first()
        .perc_take_rate_aplicado
        == 25
    )


def test_stored_closes_view_includes_appended_rows(spark, tmp_path):
    closes.payout_presentation(
        spark, append_input_file(tmp_path, "stored_closes", [make_close_row("first")])
    )
    append_input_file(tmp_path, "stored_closes", [make_close_row("second")])
    assert spark.table(closes.STORED_CLOSES_VIEW).count() == 2


def test_controls_raise_when_no_close_is_published(spark, folders, tmp_path):
    for control in (closes.verify_published_close, closes.check_stored_closes):
        with pytest.raises(DataQualityError):
            control(spark, folders[0], published_dir=str(tmp_path))


def test_customer_key_control_groups_only_candidate_duplicates(
    spark, folders, tmp_path, monkeypatch
):
    input_dir = folders[0]
    output_dir = str(shutil.copytree(folders[1], tmp_path / "out"))
    customers_table = get_entity_table(Edition(spark, output_dir), CUSTOMER_MONTHS)
    customers_table.replace(
        customers_table.read().union(
            customers_table.read().filter("numero_instalacao = 'fresh'")
        )
    )
    captured_dfs = []
    original_repeated_keys = controls.repeated_keys
    monkeypatch.setattr(
        controls,
        "repeated_keys",
        lambda df, key: captured_dfs.append(df) or original_repeated_keys(df, key),
    )
    control_results_df = closes.verify_published_close(
        spark, input_dir, output_dir
    ).filter("control = 'customer_key'")
    assert row_multiset(control_results_df, "checked", "offending") == {(8, 2): 1}
    assert row_multiset(captured_dfs[0], "installation") == {("fresh",): 2}
