"""Tests that very large amounts stay exact when in range and are quarantined or withheld on overflow."""

import random
from decimal import Decimal, localcontext

import pytest

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    index_by,
    get_fields,
    to_records,
)
from wattledger.errors import DataQualityError
from wattledger.jobs.close import get_refined_table
from wattledger.jobs.loads import get_trusted_table
from wattledger.plans import tables
from wattledger.profiling.energy import TARIFF_CHECKS, reconcile_tariffs
from wattledger.queries import closes, energy, payouts, settlement
from wattledger.sinks.editions import Edition

MAX_LONG = 2**63 - 1


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    scenario = ScenarioBuilder()
    scenario.band(0.0, 10.0, 0.25)
    scenario.band(0.0, 10.0, 1e28, id_tr="T2", gerador="Greedy")
    for name, gross, paid_cents in (
        ("rich", 1e16, 10_000),
        ("overpaid", 80.0, MAX_LONG),
        ("beyond", 1e28, 10**6),
    ):
        scenario.plant(name)
        scenario.customer(name, name, gmv_gerador_brl=gross)
        scenario.charge(name, name, name)
        scenario.billing(name, billing_paid_total=paid_cents)
    scenario.billed_customer("neighbour", "beyond")
    scenario.plant(
        "high rate", gerador="Greedy", creditos_injetados_k_wh=MAX_LONG, tusd_brl=2.0
    )
    scenario.customer("high rate", "high rate", gerador="Greedy")
    scenario.charge("high rate", "high rate", "rich")
    return scenario.write(tmp_path_factory.mktemp("large"))


def test_settlement_is_exact_in_range_and_quarantined_on_overflow(
    spark, folder, tmp_path
):
    settlements = index_by(
        "installation", settlement.customer_settlement(spark, folder, tmp_path)
    )
    assert settlements["rich"]["settled"] == 10**16
    assert settlements["overpaid"]["settled"] == Decimal("73786976294838206.456")
    assert "beyond" not in settlements
    quarantine_df = get_trusted_table(
        Edition(spark, tmp_path), tables.SETTLEMENT
    ).quarantine()
    assert row_multiset(quarantine_df, "installation") == {("beyond",): 1}
    with pytest.raises(DataQualityError):
        settlement.customer_settlement(spark, folder, strict=True)


def test_close_withholds_only_out_of_range_plants(spark, folder, tmp_path):
    expected = {
        ("rich", 75 * 10**14): 1,
        ("overpaid", Decimal("55340232221128654.842")): 1,
    }
    assert (
        row_multiset(payouts.payout_report(spark, folder), "plant", "generator_payout")
        == expected
    )
    closes.monthly_close_run(spark, folder, tmp_path)
    closes_table, withheld_table = (
        get_refined_table(Edition(spark, tmp_path), spec)
        for spec in (tables.CLOSES, tables.WITHHELD)
    )
    assert (
        row_multiset(closes_table.read(), "usina", "vlr_repasse_gerador_brl")
        == expected
    )
    assert row_multiset(withheld_table.read(), "plant", "out_of_range") == {
        ("beyond", True): 1,
        ("high rate", True): 1,
    }
    reasons = row_multiset(
        closes.quarantined_rows(spark, folder, tmp_path), "load_name", "reason"
    )
    assert reasons == {
        ("customer_settlement", "out_of_range"): 1,
        ("plant_performance", "out_of_range"): 1,
    }
    assert (
        index_by("table_name", closes.layer_inventory(spark, folder, tmp_path))[
            "publish_payouts_once"
        ]["set_aside"]
        == 0
    )


def test_fee_per_kwh_handles_max_long_injection(spark, folder):
    assert (
        index_by("generator", energy.grid_fee_profile(spark, folder))["Greedy"][
            "max_fee_per_kwh"
        ]
        == 2 / MAX_LONG
    )


def test_tariff_reconciliation_handles_very_large_price(spark, tmp_path):
    scenario = ScenarioBuilder()
    prices = {
        "tarifa_de_saida_brl_per_k_wh": 1e22,
        "desconto_gerador_brl_per_k_wh": 0.0,
    }
    taxes = {
        "pis_per_cofins_nao_compensado_plataforma_brl_k_wh": 0.0,
        "icms_nao_compensado_plataforma_brl_per_k_wh": 0,
    }
    scenario.customer("dear", "P1", ajuste_custo_disp_gerador_brl=0, **prices, **taxes)
    (row,) = to_records(energy.tariff_reconciliation(spark, scenario.write(tmp_path)))
    assert get_fields(row, "expected_gross gross_off") == (1e24, True)


def generate_tariff_case(rng):
    """Return a random tariff row with its expected flags and prices, computed in exact arithmetic.

    Inputs can have any magnitude and sign. Most reported values fall on or next to a tolerance boundary.
    """

    def random_amount():
        digits = rng.choice([1, 9, 10, rng.randint(1, 38), 38])
        return Decimal(
            rng.choice([1, 1, -1])
            * rng.choice([rng.randrange(10**digits), 10**digits - 1])
        ).scaleb(-9)

    def sample_near_boundary(value, tolerance):
        reported = (
            round(value, 9)
            + rng.choice([-1, 1]) * tolerance
            + Decimal(rng.randint(-1, 1)).scaleb(-9)
        )
        return (
            reported
            if abs(reported) < 10**29 and rng.random() < 0.9
            else random_amount()
        )

    unit_tolerance = Decimal("0.000001")
    amount_tolerance = Decimal("0.02")
    row = {
        name: random_amount()
        for name in "tariff generator_discount customer_discount federal_tax adjustment".split()
    }
    row |= {
        "state_tax": random_amount(),
        "credits": Decimal(rng.choice([0, 1, 7, 10**9, MAX_LONG])),
    }
    net_tariff = row["tariff"] - row["federal_tax"] - row["state_tax"]
    discount = row["tariff"] * row["generator_discount"]
    row["unit_discount"] = sample_near_boundary(discount, unit_tolerance)
    official_gross = row["credits"] * (
        net_tariff - row["tariff"] * row["customer_discount"]
    )
    gross = row["credits"] * (net_tariff - row["unit_discount"]) + row["adjustment"]
    row |= {
        "official_gross": sample_near_boundary(official_gross, amount_tolerance),
        "gross": sample_near_boundary(gross, amount_tolerance),
    }
    fee = row["official_gross"] - row["gross"]
    row["platform_fee"] = sample_near_boundary(fee, amount_tolerance)
    differences = (
        row["official_gross"] - official_gross,
        row["gross"] - gross,
        row["platform_fee"] - fee,
    )
    amount_flags = [
        abs(difference) > amount_tolerance if row["credits"] else None
        for difference in differences
    ]
    flags = abs(row["unit_discount"] - discount) > unit_tolerance, *amount_flags
    return (
        row,
        flags,
        pytest.approx(
            tuple(map(float, (discount, official_gross, gross))), rel=1e-6, abs=0
        ),
    )


def test_tariff_flags_match_exact_arithmetic_across_full_amount_range(spark):
    rng = random.Random(4)
    with localcontext(prec=120):
        rows, expected_flags, expected_prices = zip(
            *(generate_tariff_case(rng) for _ in range(3000))
        )
    input_rows = [
        (index, None, *row.values())
        for index, row in enumerate([*rows, rows[0] | {"tariff": None}])
    ]
    schema = "installation int, accrual_month date, " + ", ".join(
        f"{name} decimal(38,9)" for name in rows[0]
    )
    *results, null_tariff_result = to_records(
        reconcile_tariffs(spark.createDataFrame(input_rows, schema).coalesce(1))
    )
    assert (
        tuple(tuple(row[check] for check in TARIFF_CHECKS) for row in results)
        == expected_flags
    )
    assert (
        tuple(
            get_fields(row, "expected_discount expected_official expected_gross")
            for row in results
        )
        == expected_prices
    )
    assert {
        row_flags[2]
        for row, row_flags in zip(rows, expected_flags)
        if row["gross"] > 10**20
    } == {None, True, False}
    assert (
        get_fields(
            null_tariff_result, "expected_official discount_off official_off gross_off"
        )
        == (None,) * 4
    )
