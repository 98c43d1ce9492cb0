"""Tests for idempotent close publication, resuming interrupted runs, and close table validation."""

from decimal import Decimal

import pytest

from tests.support import (
    ScenarioBuilder,
    append_input_file,
    row_multiset,
    index_by,
    day,
    parse_datetime,
    get_fields,
    to_records,
)
from wattledger.errors import DataQualityError
from wattledger.jobs import close
from wattledger.plans import tables
from wattledger.plans.books import Books
from wattledger.queries import closes
from wattledger.sinks.editions import Edition
from wattledger.sources.raw import read_input


def make_close_row(plant, **overrides):
    amounts = {
        "perc_desempenho_min": "0",
        "perc_desempenho_max": "10",
        "perc_take_rate_aplicado": "0.1",
        "vlr_receita_bruta_gerador_brl": "500",
        "vlr_repasse_pre_tusd_gerador_brl": "450",
        "vlr_tusd_descontada_gerador_brl": "50",
        "vlr_repasse_gerador_brl": "400",
        "vlr_repasse_plataforma_brl": "50",
    }
    key = {
        "gerador": "Gen7",
        "usina": plant,
        "cod_distribuidora": "GRID",
        "dt_mes_referencia": day("2025-01-01"),
    }
    state = {
        "status_fechamento": "fechado",
        "dias_maturacao": 60,
        "processado_em": parse_datetime("2025-05-01"),
    }
    return (
        key
        | state
        | {"id_take_rate": "T0"}
        | {name: Decimal(value) for name, value in amounts.items()}
        | overrides
    )


@pytest.fixture
def world():
    scenario = ScenarioBuilder()
    scenario.band(0.0, 10.0, 0.25)
    for name in ("frozen", "former", "fresh"):
        scenario.plant(name)
        scenario.billed_customer(name, name)
    scenario.tables["stored_closes"] += [
        make_close_row("frozen"),
        make_close_row("former", status_fechamento=None),
    ]
    return scenario


def test_published_close_is_immutable(spark, world, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    first_run = index_by(
        "plant", closes.publish_payouts_once(spark, world.write(input_dir), output_dir)
    )
    assert {
        name: get_fields(row, "origin revenue") for name, row in first_run.items()
    } == {
        "frozen": ("stored", 500),
        "former": ("new", 80),
        "fresh": ("new", 80),
    }

    world.billing(
        "fresh", billing_paid_total=1, _ingested_at=parse_datetime("2025-09-15")
    )
    for name, credits in (("later", 100), ("no band", 99_000)):
        world.plant(name)
        world.billed_customer(name, name, credits)
    with pytest.raises(DataQualityError):
        closes.publish_payouts_once(
            spark, world.write(input_dir), output_dir, strict=True
        )
    assert (
        close.get_refined_table(Edition(spark, output_dir), tables.CLOSES)
        .read()
        .count()
        == 3
    )
    assert set(
        index_by(
            "plant",
            close.get_refined_table(Edition(spark, output_dir), tables.WITHHELD).read(),
        )
    ) == {"no band"}

    second_run = index_by(
        "plant",
        closes.publish_payouts_once(
            spark, str(input_dir), output_dir, run_date=day("2025-10-01")
        ),
    )
    assert second_run.pop("later")["processed_at"] == parse_datetime("2025-10-01 12:00")
    assert second_run == first_run
    assert spark.table(close.PRESENTATION_VIEW).count() == 4


def test_concurrent_run_inserts_only_missing_closes_and_abandoned_run_does_not_block(
    spark, world, tmp_path
):
    output_dir = str(tmp_path / "out")
    stored_df = read_input(spark, world.write(tmp_path / "in"), "stored_closes")

    def prepare_publication(run_date):
        return close.ClosePublication(
            Books.read(spark, world.write(tmp_path / "in"), day(run_date)),
            output_dir,
            stored_df,
        )

    first_run = prepare_publication("2025-05-01")
    _abandoned_run = prepare_publication("2025-06-01")
    world.billing(
        "fresh", billing_paid_total=5000, _ingested_at=parse_datetime("2025-08-15")
    )
    world.plant("later")
    world.billed_customer("later", "later")
    second_run = prepare_publication("2025-09-01")
    first_run.publish()
    expected = {
        ("frozen", 400): 1,
        ("former", 60): 1,
        ("fresh", 60): 1,
        ("later", 60): 1,
    }
    assert (
        row_multiset(second_run.publish(), "usina", "vlr_repasse_gerador_brl")
        == expected
    )
    edition = Edition(spark, output_dir)
    discarded_df = close.get_refined_table(edition, tables.DISCARDED_CLOSES).read()
    assert row_multiset(discarded_df, "usina", "vlr_repasse_gerador_brl") == {
        ("former", 60): 1,
        ("fresh", 30): 1,
    }
    prepare_publication("2025-09-01").publish()
    assert Edition(spark, output_dir).number == edition.number


def test_interrupted_run_resumes_without_rewriting_completed_tables(
    spark, world, tmp_path, monkeypatch
):
    input_dir = world.write(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(close, "book_cash", raise_interrupted)
        closes.monthly_close_run(spark, input_dir, output_dir, run_id="september")
    assert close.PublishedBooks.open(spark, output_dir).settlement.isEmpty()
    totals = index_by(
        "table_name",
        closes.monthly_close_run(spark, input_dir, output_dir, run_id="september"),
    )

    assert len(list(tmp_path.glob("out/trusted/billings/*"))) == 1
    assert get_fields(totals["publish_payouts_once"], "row_count control_total") == (
        3,
        520,
    )
    assert get_fields(totals["load_bank_slips"], "row_count control_total") == (0, 0)
    assert row_multiset(
        close.PublishedBooks.open(spark, output_dir).payouts, "generator_payout"
    ) == {(60,): 3}
    (findings_path,) = (tmp_path / "out/findings/fee_deductions").iterdir()
    assert row_multiset(
        spark.read.parquet(str(findings_path)), "usina", "difference"
    ) == {("frozen", 50): 1}


def test_each_injected_error_violates_only_its_own_rule(spark, tmp_path):
    overrides_by_rule = {
        "repeated_key": {},
        "status": {"status_fechamento": "Fechado"},
        "grace_days": {"dias_maturacao": 45},
        "future_close": {"dt_fechamento_competencia": day("2025-09-02")},
        "payout_before_fee": {
            "vlr_repasse_pre_tusd_gerador_brl": Decimal(451),
            "vlr_repasse_gerador_brl": None,
        },
        "generator_payout": {"vlr_repasse_gerador_brl": Decimal("400.010000001")},
        "platform_share": {"vlr_repasse_plataforma_brl": Decimal(0)},
    }
    rows = [
        make_close_row(rule, **overrides)
        for rule, overrides in overrides_by_rule.items()
    ]
    rows += [
        make_close_row("repeated_key"),
        make_close_row("within a cent", vlr_repasse_gerador_brl=Decimal("400.01")),
    ]
    input_dir = append_input_file(tmp_path, "stored_closes", rows)
    violations = row_multiset(
        closes.check_stored_closes(spark, input_dir), "usina", "rule", "offending_rows"
    )
    assert violations == {
        (rule, rule, 2 if rule == "repeated_key" else 1): 1
        for rule in overrides_by_rule
    }
    (explanation,) = to_records(closes.explain_zero_platform_share(spark, input_dir))
    assert explanation["reason"] == "revisar_arredondamento_ou_regra"
