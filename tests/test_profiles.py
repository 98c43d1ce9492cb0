"""Tests for profiling edge cases that the sample data does not cover."""

import random

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    index_by,
    day,
    get_fields,
    run_reference_sql,
)
from wattledger.queries import energy, profiles


def test_overlaps_and_rate_calendar_handle_adjacent_reversed_and_open_ended_periods(
    spark, tmp_path
):
    scenario = ScenarioBuilder()
    rng = random.Random(5)
    dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-06-15",
        "2025-01-01",
        "2025-01-02",
        "9999-12-31",
    ]
    for i in range(40):
        period = {"data_inicio": rng.choice(dates), "data_final": rng.choice(dates)}
        scenario.band(float(i), 99.0, 0.1, id_tr=f"T{i % 30}", **period)
    scenario.plant("P1", mes_referencia="2024-05-20")
    scenario.plant("P1", mes_referencia="2025-02-03")
    input_dir = scenario.write(tmp_path)
    assert row_multiset(energy.schedule_overlaps(spark, input_dir)) == row_multiset(
        run_reference_sql("schedule_overlaps", input_dir)
    )
    calendar = energy.rate_calendar(spark, input_dir).toArrow()
    assert row_multiset(calendar) == row_multiset(
        run_reference_sql("rate_calendar", input_dir)
    )
    assert min(row_multiset(calendar, "accrual_month")) == (day("2024-05-01"),)


def test_tariff_tolerance_boundary_is_exact(spark, tmp_path):
    scenario = ScenarioBuilder()
    prices = {
        "tarifa_de_saida_brl_per_k_wh": 0.7,
        "desconto_cliente_percentage": 0.1,
        "pis_per_cofins_nao_compensado_plataforma_brl_k_wh": 0.03,
        "icms_nao_compensado_plataforma_brl_per_k_wh": 0,
    }
    scenario.customer("on the bound", "P1", gmv_real_oficial_brl=60.02, **prices)
    scenario.customer("beyond", "P1", gmv_real_oficial_brl=60.020000001, **prices)
    scenario.customer(
        "nothing billed", "P1", credits=0, gmv_real_oficial_brl=5.0, **prices
    )
    mismatches = index_by(
        "installation", energy.tariff_reconciliation(spark, scenario.write(tmp_path))
    )
    assert {
        name: get_fields(row, "expected_official gross_off")
        for name, row in mismatches.items()
    } == {"beyond": (60.0, False)}


def test_profiles_report_zero_counts_for_empty_tables(spark, tmp_path):
    input_dir = ScenarioBuilder().write(tmp_path)
    assert row_multiset(
        profiles.required_value_violations(spark, input_dir),
        "missing_rows",
        "rejected_keys",
    ) == {(0, 0): 32}
    assert row_multiset(
        profiles.profile_keys(spark, input_dir), "row_count", "max_rows"
    ) == {(0, 0): 20}
    assert row_multiset(
        profiles.identifier_dependencies(spark, input_dir),
        "from_values",
        "max_partners",
    ) == {(0, 0): 10}
    assert row_multiset(
        profiles.join_fanout(spark, input_dir), "inner_rows", "largest_key_rows"
    ) == {(0, 0): 5}
