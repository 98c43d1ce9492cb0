"""Tests for settlement and payout rules against hand-computed expected values."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    index_by,
    day,
    parse_datetime,
    get_fields,
)
from wattledger.functions.decimals import ratio
from wattledger.plans import audits, controls, payout
from wattledger.plans.books import Books
from wattledger.plans.performance import compute_performance
from wattledger.schemas import DECIMAL, schema
from wattledger.session import materialize

DELAY_BUCKETS = {
    0: "em_dia",
    1: "atraso_1_30",
    30: "atraso_1_30",
    31: "atraso_31_60",
    60: "atraso_31_60",
    61: "atraso_acima_60",
}


def add_payment_cases(scenario):
    for days in DELAY_BUCKETS:
        paid_on = day("2025-02-10") + dt.timedelta(days)
        scenario.billed_customer(
            f"day{days}", "unrecorded", billing_payment_date=f"{paid_on} 23:59:59"
        )
    scenario.billed_customer(
        "zone", "unrecorded", billing_payment_date="2025-04-11T22:00:00-03:00"
    )
    scenario.billed_customer(
        "undated", "unrecorded", billing_payment_date="", status=" PAID"
    )
    scenario.billed_customer(
        "fallback", "unrecorded", due_date="n/d", original_due_date="2025-02-05"
    )
    scenario.billed_customer("free", "unrecorded", amount=0)
    penalties = {"billing_paid_interest": 300, "billing_paid_fine": 200}
    scenario.billed_customer(
        "partial", "Partial12", billing_paid_total=5500, **penalties
    )
    scenario.customer("unbilled", "Partial12")
    scenario.billed_customer("reissued", "unrecorded")
    for i in range(2):
        scenario.slip(i, "reissued", status="paid" if i else "cancelled")
    for i in range(3):
        scenario.transfer(f"t{i}", "reissued", status="cancelled" if i else "Paid")
    for name, ingested_at in (("older", "2025-02-01"), ("newer", "2025-03-01")):
        scenario.customer(name, "unrecorded", _ingested_at=parse_datetime(ingested_at))
        scenario.charge(f"{name}1", name, f"{name}1")
        scenario.charge(f"{name}2", name, f"{name}2")
        scenario.transfer(name, f"{name}1", _ingested_at=parse_datetime("2025-03-01"))


def add_plant_cases(scenario):
    scenario.band(0.0, 0.3, 0.03, status="Inativo", data_final="2025-01-24")
    scenario.band(0.3, 0.5, 0.05)
    scenario.band(0.6, 10.0, 0.12)
    scenario.band(0.9, 1.0, 0.2, id_tr="T2")
    scenario.plant(
        "Partial12",
        tusd_descontada_gerador=30.0,
        mes_de_desconto_tusd_gerador="2025-01-01",
    )
    reassigned_fee = {
        "tusd_descontada_gerador": 20.0,
        "mes_de_desconto_tusd_gerador": "2025-01-01",
    }
    scenario.plant("Partial12", mes_referencia="2025-02-01", **reassigned_fee)
    for name, credits in {
        "boundary": 300,
        "gap": 550,
        "overlap": 950,
        "top": 10_000,
    }.items():
        scenario.plant(name)
        scenario.billed_customer(name, name, credits)
    undeducted_fee = {
        "tusd_descontada_gerador": 9.0,
        "mes_de_desconto_tusd_gerador": "2024-12-01",
    }
    scenario.plant("idle", creditos_injetados_k_wh=0, **undeducted_fee)
    scenario.plant("no contract", geracao_prevista_no_contrato_k_wh=float("nan"))
    scenario.plant("open ended")
    for name in ("idle", "no contract", "open ended"):
        scenario.billed_customer(name, name, 700)
    scenario.billed_customer("no due date", "open ended", due_date=None)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    scenario = ScenarioBuilder()
    add_payment_cases(scenario)
    add_plant_cases(scenario)
    books = Books.read(spark, scenario.write(tmp_path_factory.mktemp("settlement")))
    books.settlement = materialize(books.settlement, "settlement")
    books.banded = materialize(books.banded, "banded")
    return books


@pytest.fixture(scope="module")
def settled(books):
    return index_by("installation", books.settlement)


@pytest.fixture(scope="module")
def report(books):
    return index_by("plant", books.payouts)


@pytest.mark.parametrize(("days", "bucket"), DELAY_BUCKETS.items())
def test_payment_is_late_only_after_60_days(settled, days, bucket):
    assert get_fields(settled[f"day{days}"], "bucket on_time late") == (
        bucket,
        days <= 60,
        days > 60,
    )
    assert get_fields(settled[f"day{days}"], "settled_on_time settled_late") == (
        (80, 0) if days <= 60 else (0, 80)
    )


def test_payment_date_uses_utc(settled):
    assert get_fields(settled["zone"], "paid_on late") == (day("2025-04-12"), True)


def test_invalid_due_date_falls_back_to_original_due_date(settled):
    assert get_fields(settled["fallback"], "due_on days_to_pay") == (
        day("2025-02-05"),
        5,
    )


def test_partial_payment_prorates_amount_but_not_energy_credits(settled):
    assert get_fields(settled["partial"], "principal settled credits_paid") == (
        50,
        40,
        100,
    )


def test_zero_amount_billing_has_null_settled_amount(settled):
    assert get_fields(settled["free"], "settled settled_on_time settled_late") == (
        None,
        None,
        0,
    )


def test_unbilled_customer_is_retained(settled):
    assert get_fields(settled["unbilled"], "charge_id bucket issued paid slips") == (
        None,
        "pendente",
        False,
        False,
        0,
    )


def test_reissues_are_counted_without_duplicating_settled_amount(settled):
    assert get_fields(
        settled["reissued"], "slips pixs paid_instruments multi_paid settled"
    ) == (2, 3, 2, True, 80)


def test_latest_charge_is_selected_unless_customer_row_is_equally_recent(settled):
    assert (settled["older"]["charge_id"], settled["newer"]["charge_id"]) == (
        "older1",
        "newer2",
    )


def test_paid_billing_without_date_stays_pending_and_fails_split_check(books, settled):
    assert get_fields(settled["undated"], "paid on_time late bucket cash_month") == (
        True,
        False,
        False,
        "pendente",
        None,
    )
    assert set(
        index_by(
            "installation", controls.find_settlement_split_violations(books.settlement)
        )
    ) == {"undated", "no due date"}


def test_month_closes_on_latest_payment_deadline(books):
    for run_date, is_closed in (("2025-04-10", False), ("2025-04-11", True)):
        df = compute_performance(books.plants, books.rollup, day(run_date)).filter(
            "plant = 'boundary'"
        )
        assert row_multiset(df, "closed") == {(is_closed,): 1}


def test_report_includes_only_closed_plants_with_record_and_single_band(books, report):
    assert set(report) == {"Partial12", "boundary", "idle", "no contract"}
    violations_df = payout.find_band_violations(books.banded).filter("closed")
    assert set(row_multiset(violations_df, "plant", "bands")) == {
        ("gap", 0),
        ("overlap", 2),
        ("top", 0),
    }


def test_boundary_value_uses_upper_band_and_null_performance_uses_lowest(report):
    assert get_fields(report["boundary"], "performance rate") == (
        Decimal("0.3"),
        Decimal("0.05"),
    )
    for name in ("idle", "no contract"):
        assert get_fields(report[name], "performance rate") == (None, Decimal("0.03"))


def test_payout_splits_revenue_and_can_be_negative(report):
    row = report["Partial12"]
    assert get_fields(
        row, "generator_id plant_id revenue unsettled penalties grid_fee"
    ) == (7, 12, 40, 120, 5, 50)
    shares = get_fields(
        row,
        "platform_share payout_before_fee generator_payout platform_penalties generator_penalties",
    )
    assert shares == tuple(map(Decimal, ("1.2", "38.8", "-11.2", "0.15", "4.85")))


def test_fee_reassigned_to_month_without_close_is_not_deducted(books, report):
    assert get_fields(report["idle"], "fee_month grid_fee") == (None, 0)
    undeducted_df = audits.find_undeducted_fees(books.plants, books.banded)
    assert row_multiset(undeducted_df, "plant", "grid_fee", "reason") == {
        ("idle", 9, "no_plant_record"): 1
    }


def test_reproduces_historical_statements_exactly(spark):
    # Inputs: paid credits, eligible energy, revenue, rate, grid fee.
    # Expected: performance, generator payout, platform share.
    statements = {
        "75197 376600 60961.819359 0.03 29218.16528": "0.199673394 29914.79949823 1828.85458077",
        "5301 0 4184.55278216 0.07 2013.71557": "null 1877.918517409 292.918694751",
        "14623 190400 11995.76354369 0 4698.15158": "0.076801471 7297.61196369 0",
        "12293 390600 9706.5744716 0.052 0": "0.031472094 9201.832599077 504.741872523",
    }

    def parse_decimals(text):
        return tuple(
            None if token == "null" else Decimal(token) for token in text.split()
        )

    input_schema = schema((DECIMAL, "credits eligible revenue rate grid_fee penalties"))
    df = spark.createDataFrame(
        [(*parse_decimals(inputs), None) for inputs in statements], input_schema
    )
    result_df = payout.split_payout(df).select(
        ratio("credits", "eligible"), "generator_payout", "platform_share"
    )
    assert set(row_multiset(result_df)) == set(map(parse_decimals, statements.values()))
