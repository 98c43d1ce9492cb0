"""Tests for profiles and summaries on a small synthetic dataset, with hand-calculated expected values."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests.support import ScenarioBuilder, row_multiset, day, parse_datetime, to_records
from tests.test_close import make_close_row
from wattledger.cli import available_jobs

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    day(f"2025-0{month}-01") for month in range(1, 6)
)


def make_balances(closing_balance, offset=100.0, churn=None):
    """Return balance fields with an opening balance of 10 and 100 credits received."""
    received = {
        "creditos_recebidos_no_mes_k_wh": 90.0,
        "creditos_recebidos_de_meses_anteriores_k_wh": 10,
    }
    offsets = {
        "creditos_compensados_do_mes_k_wh": offset,
        "creditos_compensados_de_meses_anteriores_k_wh": 0.0,
    }
    return (
        {"saldo_bop_k_wh": 10.0, "saldo_eop_k_wh": closing_balance, "churn_k_wh": churn}
        | received
        | offsets
    )


def make_prices(official_gmv, unit_discount):
    """Return pricing fields that, for 100 credits, imply a unit discount of 0.2, official GMV of 100 and gross GMV of 80."""
    rates = {
        "desconto_cliente_percentage": 0.0,
        "desconto_gerador_percentage": 0.2,
        "ajuste_custo_disp_gerador_brl": 0,
    }
    taxes = {
        "pis_per_cofins_nao_compensado_plataforma_brl_k_wh": 0.0,
        "icms_nao_compensado_plataforma_brl_per_k_wh": 0,
    }
    reported = {
        "gmv_real_oficial_brl": official_gmv,
        "desconto_gerador_brl_per_k_wh": unit_discount,
    }
    return (
        {"tarifa_de_saida_brl_per_k_wh": 1.0, "take_rate_plataforma_brl": 20.0}
        | rates
        | taxes
        | reported
    )


def add_energy(scenario):
    fee_month = {"mes_de_desconto_tusd_gerador": "2025-03-01"}
    scenario.plant(
        "P1",
        geracao_realizada_gerador_k_wh=1500.0,
        tusd_descontada_gerador=1.25,
        **fee_month,
    )
    scenario.plant(
        "P1",
        mes_referencia="2025-02-01",
        creditos_injetados_k_wh=0,
        tusd_descontada_gerador=2.0,
        **fee_month,
    )
    scenario.plant(
        "P3", geracao_realizada_gerador_k_wh=0.0, tusd_descontada_gerador=9.0
    )
    note = "BAIXA RENDA;\nprecancelamento"
    scenario.customer(
        "i1",
        "P1",
        excecoes=note,
        **make_balances(10.02),
        **make_prices(100.02, 0.200001),
    )
    scenario.customer(
        "i2",
        "P1",
        excecoes=note,
        **make_balances(10.03, churn=10.030001),
        **make_prices(100.03, 0.2000011),
    )
    scenario.customer(
        "i3", "P1", 0, excecoes="baixa  renda", **make_balances(None, offset=-500.0)
    )
    scenario.customer("i4", None, excecoes=" - ", etapa="final", **make_balances(5.0))
    for month, plant in ((2, "P1"), (3, None), (4, "P2"), (5, "P1")):
        scenario.customer("i1", plant, month=f"2025-0{month}-01")


def add_finance(scenario):
    scenario.billing(
        "b1",
        status="old",
        _ingested_at=parse_datetime("2025-01-01"),
        due_date="2025-02-30",
    )
    paid_on_deadline = {
        "billing_payment_date": "2025-04-11 23:59:59",
        "ingestion_time": "2025-02-01 08:00:00",
    }
    scenario.billing(
        "b1",
        billing_energy_farm_id="f1",
        billing_expected_total=10_000,
        **paid_on_deadline,
    )
    paid_late = {
        "billing_payment_date": "2025-04-11T21:00:00-03:00",
        "ingestion_time": "2025-02-01 07:59:59",
    }
    partial_payment = {
        "billing_paid_total": 5300,
        "billing_paid_interest": 100,
        "billing_paid_fine": 200,
    }
    scenario.billing("b2", billing_energy_farm_id="f2", **paid_late, **partial_payment)
    discount = {"amount_without_discounts": 10_001, "temporary_discount_amount": 0}
    scenario.billing("b3", status="Paid", due_date=" ", place_id="shop", **discount)
    scenario.billing("rejected", place_id=None, source="Billing#rejected")
    scenario.billing(None)
    scenario.charge("c1", "i1", "b1", payment_date="2025-04-11", subscriber_id="s1")
    scenario.charge(
        "c2",
        "i2",
        "b2",
        payment_date="2025-04-11",
        subscriber_id="s1",
        billing_plan_id="plan",
    )
    scenario.charge("c3", "i3", "b3", payment_date=None, amount=None)
    due = {"due_date": "2025-02-10"}
    no_penalty = {"bank_slip_paid_interest": 0, "bank_slip_paid_fine": 0}
    paid = {
        "status": "paid",
        "amount": 10_000,
        "bank_slip_paid_total": 10_000,
        "payment_date": "2025-02-10",
    }
    scenario.slip(1, "b1", **due, **paid, **no_penalty)
    scenario.slip(2, "b1", amount=1, payment_date="2025-02-09", **due)
    scenario.slip(3, "b1", amount=2, payment_date="2025-02-09", **due)
    scenario.slip(4, None, status=None, payment_date="2025-02-09")
    negative_principal = {
        "pix_paid_total": 2,
        "pix_paid_interest": 1,
        "pix_paid_fine": 2,
    }
    scenario.transfer(
        "p1",
        "b2",
        status="paid",
        payment_date="2025-02-11",
        tx_id="p1",
        **due,
        **negative_principal,
    )
    scenario.transfer("p2", "b2", status="waitingPayment", tx_id="P2")
    scenario.edge("b2", "boleto#2")
    scenario.edge("b2", "boleto#2")
    scenario.add("finance_relations", source="Billing#b1", target="PIX#p1")
    scenario.add("finance_relations", source="billing#b3", target="note")


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the job for each selected test and yield the futures, keyed by test name.

    Each test must be named ``test_<job name>``. Jobs run concurrently because a single job leaves most cores idle.
    """
    scenario = ScenarioBuilder()
    add_energy(scenario)
    add_finance(scenario)
    close_rows = [
        make_close_row("P1"),
        make_close_row("P1"),
        make_close_row("P2", dt_mes_desconto_tusd_gerador=JANUARY),
    ]
    scenario.tables["stored_closes"] += close_rows
    input_dir = scenario.write(tmp_path_factory.mktemp("by-hand"))
    jobs = available_jobs()
    selected_tests = [
        item.name for item in request.session.items if item.module is request.module
    ]

    def run_job(test_name):
        return to_records(jobs[test_name.removeprefix("test_")](spark, input_dir))

    with ThreadPoolExecutor(6) as pool:
        yield {
            test_name: pool.submit(run_job, test_name) for test_name in selected_tests
        }


@pytest.fixture
def rows(request, results):
    """Return a function that filters the output of the current test's job by column values.

    The function drops the filter columns, asserts that there are no duplicates and returns the rows as a set.
    """

    def filter_rows(**filters):
        matching_rows = [
            row
            for row in results[request.node.name].result()
            if filters.items() <= row.items()
        ]
        row_counts = row_multiset(
            matching_rows,
            *[column for column in matching_rows[0] if column not in filters],
        )
        assert set(row_counts.values()) == {1}
        return set(row_counts)

    return filter_rows


def test_installation_stability(rows):
    assert rows(installation="i1") == {(5, JANUARY, MAY, 2, 1, 1, True, "P1>P2>P1")}
    assert rows(installation="i4") == {(1, JANUARY, JANUARY, 0, 1, 1, False, None)}


def test_balance_rollforward(rows):
    assert rows(accrual_month=JANUARY) == {
        ("i4", -5, 0, False, False, 1),
        ("i2", Decimal("0.03"), 0, False, True, 2),
        ("i3", None, 500, True, False, 3),
    }


def test_balance_rollforward_summary(rows):
    assert rows(row_count=8, negative_offsets=1, churn_rows=1) == {(1, 2, 3, 1)}


def test_tariff_reconciliation_summary(rows):
    assert rows(row_count=8) == {(1, 1, 2, 1)}


def test_exception_keyword_families(rows):
    assert rows(status=None) == {
        (None, 7, 1, 4, 2, 2, 0, 2, 0),
        ("final", 1, 0, 1, 0, 0, 0, 0, 0),
    }


def test_generation_variance(rows):
    ratios = Decimal("0.666666667"), Decimal("0.27"), Decimal("0.740740741")
    assert rows(generator="Gen7", utility="GRID", contracted=2000) == {
        ("P1", JANUARY, 1500, 1000, 500, -1000, 3, 270, 200, *ratios),
        ("P1", FEBRUARY, None, 0, None, -2000, 1, None, 100, None, None, None),
        ("P3", JANUARY, 0, 1000, -1000, -1000, *[None] * 6),
    }


def test_grid_fee_deductions(rows):
    assert rows() == {("Gen7", "P1", "GRID", MARCH, Decimal("3.25"))}


def test_aging_summary(rows):
    assert rows() == {
        ("atraso_31_60", 1, 100, 80),
        ("atraso_acima_60", 1, 50, 40),
        ("vencimento_ausente", 1, 100, 80),
        ("pendente", 5, 0, 0),
    }


def test_accrual_cash_matrix(rows):
    assert rows(accrual_month=JANUARY) == {
        (APRIL, 2, 1, 1, 80, 40),
        (FEBRUARY, 1, 0, 0, 0, 0),
        (None, 1, 0, 0, 0, 0),
    }
    assert rows(accrual_month=MAY) == {(None, 1, 0, 0, 0, 0)}


def test_instrument_counts(rows):
    assert rows(instruments_ingested_at=ScenarioBuilder.LOADED) == {
        ("b1", 2, 2, 0, 1),
        ("b2", 3, 1, 2, 1),
    }


def test_close_population(rows):
    assert rows() == {(JANUARY, 3, 2, 1, 2)}


def test_population_counts(rows):
    assert rows(table_name="finance_billings") == {(6, 1, 1, 1, 3)}
    assert rows(table_name="energy_generator_take_rates") == {(0, 0, 0, 0, 0)}


def test_duplicate_source_keys(rows):
    assert rows(row_count=2) == {
        ("finance_billings", "b1"),
        ("finance_relations", "billing#b2|boleto#2"),
    }


def test_profile_source_segments(rows):
    by_status = rows(table_name="finance_boletos", dimension="status")
    assert by_status == {
        ("paid", 1, 0, 100),
        ("cancelled", 2, 0, Decimal("0.03")),
        (None, 1, 1, None),
    }


def test_profile_keys(rows):
    billing_keys = rows(table_name="finance_billings", row_count=6)
    assert billing_keys == {
        ("source", 0, 5, 1, 2),
        ("billing_id", 1, 4, 1, 2),
        ("place_id", 1, 2, 1, 4),
    }
    assert rows(key_columns="our_number") == {("finance_boletos", 4, 4, 0, 0, 0)}


def test_profile_columns(rows):
    assert rows(
        table_name="finance_billings", column_name="due_date", nullable=True
    ) == {(9, "string", 6, 0, 0, 1)}
    amount_profile = rows(
        table_name="finance_charges", column_name="amount", nullable=True
    )
    assert amount_profile == {(5, "bigint", 3, 1, Decimal("33.33"), 0)}
    assert rows(column_name="id_tr", nullable=True) == {
        ("energy_generator_take_rates", 4, "string", 0, 0, None, 0)
    }


def test_profile_amounts(rows):
    assert rows(entity="boleto") == {
        (False, "paid", 1, 0, 100, 100, 100, 100),
        (False, "cancelled", 2, 0, *map(Decimal, ("0.01", "0.02", "0.02", "0.03"))),
        (False, None, 1, 1, None, None, None, None),
        (True, None, 4, 1, *map(Decimal, ("0.01", "33.34", "100", "100.03"))),
    }


def test_profile_dates(rows):
    due_date = parse_datetime("2025-02-10")
    ingestion_range = (
        parse_datetime("2025-02-01 07:59:59"),
        parse_datetime("2025-02-01 08:00"),
    )
    assert rows(table_name="finance_billings", column_name="due_date") == {
        (1, 1, 4, due_date, due_date, None)
    }
    assert rows(table_name="finance_billings", column_name="ingestion_time") == {
        (4, 0, 2, *ingestion_range, 1)
    }
    assert rows(table_name="finance_pixs", column_name="create_at") == {
        (2, 0, 0, None, None, None)
    }


def test_profile_id_formats(rows):
    assert rows() == {
        ("billing_node", 6, 4, 1, 1),
        ("charge_node", 3, 3, 0, 0),
        ("boleto_node", 4, 4, 0, 0),
        ("pix_node", 2, 2, 0, 0),
        ("billing_id", 3, 0, 1, 2),
        ("tx_id", 2, 1, 1, 0),
    }


def test_identifier_dependencies(rows):
    assert rows(to_column="disco_consumer_unit_id") == {
        ("place_id", 1, 0, 1, 3),
        ("subscriber_id", 1, 0, 1, 2),
        ("subscription_id", 0, 0, 0, 0),
        ("billing_plan_id", 1, 1, 0, 1),
    }
    assert rows(to_column="usina") == {("billing_energy_farm_id", 2, 2, 0, 1)}
    assert rows(from_column="usina") == {("billing_energy_farm_id", 1, 0, 1, 2)}


def test_join_coverage(rows):
    assert rows() == {
        *[("customer_plant", 0, 4), ("customer_plant", 1, 4)],
        *[("plant_customer", 0, 1), ("plant_customer", 1, 1), ("plant_customer", 3, 1)],
        *[
            ("customer_charge", 0, 5),
            ("customer_charge", 1, 3),
            ("charge_customer", 1, 3),
        ],
        *[("charge_billing", 1, 3), ("billing_pix", 0, 2), ("billing_pix", 2, 1)],
    }


def test_amount_identity_breaks(rows):
    assert rows() == {
        ("billing", "b2", "paid_total", 53, 103),
        ("billing", "b3", "discount", 100, Decimal("100.01")),
        ("pix", "p1", "negative_principal", Decimal("-0.01"), 0),
    }


def test_linked_record_agreement(rows):
    expected_charges = {
        ("amount", 2, 0, 1),
        ("status", 2, 1, 0),
        ("place", 2, 1, 0),
        ("payment_date", 1, 1, 1),
    }
    assert rows(link="charge_billing", pairs=3) == expected_charges
    assert rows(link="charge_customer") == {("amount", 3, 1, 1, 1)}
    expected_instruments = {
        ("amount", 1, 0, 1),
        ("place", 2, 0, 0),
        ("paid_total", 1, 1, 0),
        ("principal", 1, 1, 0),
    }
    assert rows(link="instrument_billing", pairs=2) == expected_instruments


def test_payment_punctuality(rows):
    assert rows() == {
        ("boleto", "pago_ate_o_vencimento", 3, Decimal("-0.67")),
        ("boleto", "pago_apos_o_vencimento", 1, None),
        ("pix", "pago_apos_o_vencimento", 1, 1),
        ("pix", "sem_pagamento", 1, None),
    }


def test_edge_census(rows):
    expected_by_target = {
        ("charge", 3, 3, 3),
        ("boleto", 4, 2, 3),
        ("pix", 3, 2, 3),
        ("note", 1, 1, 1),
    }
    assert rows(source_type="billing") == expected_by_target


def test_billing_degree_distribution(rows):
    assert rows(billings=1) == {(1, 3, 0, 4), (1, 1, 2, 4), (1, 0, 0, 2), (0, 0, 0, 1)}


def test_fanout_multiplicity(rows):
    assert rows() == {
        ("billing#b1", "charge#c1", 3, 0, 4),
        ("billing#b2", "charge#c2", 1, 2, 3),
        ("billing#b3", "charge#c3", 0, 0, 2),
    }


def test_instrument_status_mix(rows):
    assert rows(billings=1) == {
        ("paid", 1, 0, 0, 2),
        ("paid", 0, 1, 1, 1),
        ("Paid", 0, 0, 0, 0),
    }
