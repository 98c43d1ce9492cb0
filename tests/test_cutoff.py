"""Tests for the differences between the four cut-off reports, using hand-computed values for one plant."""

from decimal import Decimal

import pytest

from tests.support import ScenarioBuilder, row_multiset, get_fields, to_records
from wattledger.queries import cutoff
from wattledger.session import run_concurrently


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    scenario = ScenarioBuilder()
    scenario.plant(
        "P1", tusd_descontada_gerador=1.0, mes_de_desconto_tusd_gerador="2025-01-01"
    )
    scenario.band(0.0, 1.0, 0.1)
    scenario.band(1.0, 1.25, 0.2)
    scenario.band(1.25, 10.0, 0.3)
    scenario.band(0.2, 0.4, 0.5, id_tr="T2", data_inicio="2025-01-01")
    scenario.billed_customer("half paid", "P1", credits=300, create_at="2025-03-02")
    scenario.slip(1, "half paid")
    paid_amounts = {
        "bank_slip_paid_total": 5_175,
        "bank_slip_paid_interest": 100,
        "bank_slip_paid_fine": 75,
    }
    scenario.slip(2, "half paid", status="paid", **paid_amounts)
    for transfer_id in "abc":
        scenario.transfer(transfer_id, "half paid", payment_date="2025-02-20")
    scenario.billed_customer("sets the cut-off", "P2", month="2025-03-01")
    return scenario.write(tmp_path_factory.mktemp("cutoff"))


@pytest.fixture(scope="module")
def reports(spark, folder):
    def run_report(version):
        return version, to_records(
            getattr(cutoff, f"cutoff_report_{version}")(spark, folder)
        )

    return dict(
        run_concurrently(
            spark, run_report, ("original", "legacy", "corrected", "candidate")
        )
    )


def test_legacy_events_have_one_row_per_bank_slip_and_transfer(spark, folder):
    events_df = cutoff.legacy_payment_events(spark, folder)
    expected = {
        ("P1", "boleto"): 2,
        ("P1", "pix"): 3,
        ("P2", "boleto"): 1,
        ("P2", "pix"): 1,
    }
    assert row_multiset(events_df, "plant", "branch") == expected


def test_legacy_report_overcounts_gross_and_truncates_cents(reports):
    (row,) = reports["legacy"]
    assert get_fields(row, "billed_current revenue penalties performance rate") == (
        400,
        400,
        1,
        1.5,
        Decimal("0.3"),
    )


def test_original_report_also_truncates_performance_into_lower_band(reports):
    (row,) = reports["original"]
    assert get_fields(row, "revenue performance rate generator_payout") == (
        400,
        1.0,
        Decimal("0.2"),
        319,
    )


def test_corrected_report_prorates_but_duplicates_rows_per_matching_band(reports):
    actual = row_multiset(
        reports["corrected"],
        "billed_current",
        "revenue",
        "penalties",
        "performance",
        "rate",
    )
    assert actual == {
        (80, 40, Decimal("1.75"), 0.3, Decimal(rate)): 1 for rate in ("0.1", "0.5")
    }


def test_candidate_report_uses_latest_band_and_actual_issue_months(reports):
    (row,) = reports["candidate"]
    assert get_fields(row, "billed_current revenue rate generator_payout") == (
        0,
        40,
        Decimal("0.5"),
        19,
    )


def test_intermediate_steps_are_queryable_as_views(spark, reports):
    assert row_multiset(
        spark.table("cutoff_legacy_ratings"), "plant", "performance"
    ) == {("P1", 1.5): 1}
