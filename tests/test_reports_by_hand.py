"""Tests for reports and audits on small scenarios, with hand-calculated expected values."""

from decimal import Decimal

import pytest

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    day,
    parse_datetime,
    get_fields,
    to_records,
)
from wattledger.cli import available_jobs
from wattledger.session import run_concurrently

DECEMBER, JANUARY, FEBRUARY, APRIL = map(
    day, ("2024-12-01", "2025-01-01", "2025-02-01", "2025-04-01")
)


def run(spark, scenario, tmp_path_factory, job_names):
    input_dir = scenario.write(tmp_path_factory.mktemp("scenario"))
    job_names = job_names.split()
    return dict(
        zip(
            job_names,
            run_concurrently(
                spark,
                lambda name: to_records(available_jobs()[name](spark, input_dir)),
                job_names,
            ),
        )
    )


@pytest.fixture(scope="module")
def close(spark, tmp_path_factory):
    """Run the close reports with a 25% take rate and return their rows by job name.

    Unless overridden, each customer has a gross value of 80 and billings are due on 10 February.
    """
    scenario = ScenarioBuilder()
    scenario.band(0.0, 1.0, 0.25)
    scenario.plant("A")
    with_fine = {"billing_paid_total": 10_400, "billing_paid_fine": 400}
    scenario.billed_customer(
        "on day 60", "A", billing_payment_date="2025-04-11", **with_fine
    )
    scenario.billed_customer(
        "on day 61",
        "A",
        credits=None,
        billing_payment_date="2025-04-12",
        billing_paid_total=5000,
    )
    scenario.billed_customer("paid, but when", "A", billing_payment_date=None)
    scenario.plant(
        "B", tusd_descontada_gerador=100.0, mes_de_desconto_tusd_gerador="2025-01-01"
    )
    scenario.billed_customer("below the fee", "B")
    scenario.slip(
        1,
        "below the fee",
        status="PAID",
        payment_date="2025-02-09",
        bank_slip_paid_total=10_100,
    )
    scenario.transfer("x", "below the fee", status="paid")
    scenario.transfer("y", "on day 60", status="paid")
    scenario.transfer("z", "on day 60")

    december_billing = {
        "month": "2024-12-01",
        "due_date": "2025-01-31",
        "billing_payment_date": "2025-01-31",
    }
    for plant in ("changed", "withdrawn", "steady"):
        scenario.plant(plant, mes_referencia="2024-12-01")
        scenario.billed_customer(plant, plant, **december_billing)
    del december_billing["month"]
    scenario.billing(
        "changed",
        billing_paid_total=2500,
        _ingested_at=parse_datetime("2025-04-02"),
        **december_billing,
    )
    scenario.billing(
        "steady",
        billing_paid_total=5000,
        _ingested_at=parse_datetime("2025-04-01 23:59:59"),
        **december_billing,
    )
    scenario.billing(
        "withdrawn", due_date=None, _ingested_at=parse_datetime("2025-05-01")
    )

    unpaid = {"billing_payment_date": None, "billing_paid_total": None}
    scenario.plant("open")
    scenario.billed_customer(
        "overdue", "open", due_date="2025-07-02", status="waitingPayment", **unpaid
    )
    scenario.billed_customer(
        "last day", "open", due_date="2025-07-03", status="waitingPayment", **unpaid
    )
    scenario.billed_customer(
        "not yet", "open", due_date="2025-07-04", status="waitingPayment", **unpaid
    )
    scenario.billed_customer(
        "cancelled", "unknown", status="cancelled", cancelled_at="2025-01-15", **unpaid
    )
    scenario.customer("nowhere", None, gmv_gerador_brl=None)
    job_names = """cash_ledger generator_statements close_drift value_outside_report double_paid_billings
               check_ledger_rollup top_overdue_installations open_receivables"""
    scenario.billed_customer(
        "booked late",
        "unknown",
        _ingested_at=parse_datetime("2025-08-02"),
        billing_paid_total=2,
    )
    scenario.billed_customer(
        "within a cent",
        "unnamed",
        _ingested_at=parse_datetime("2025-08-02"),
        billing_paid_total=1,
    )
    return run(spark, scenario, tmp_path_factory, job_names)


def test_ledger_classifies_day_60_and_day_61_payments_separately(close):
    ledger_by_class = {
        row["settlement_class"]: row
        for row in close["cash_ledger"]
        if row["plant"] in ("A", "withdrawn")
    }
    assert {
        name: get_fields(row, "cash_month billings credits_paid settled fine")
        for name, row in ledger_by_class.items()
    } == {
        "dentro_d60": (APRIL, 1, 100, 80, 4),
        "recuperacao_apos_d60": (APRIL, 1, None, 40, 0),
        "vencimento_ausente": (FEBRUARY, 1, 100, 80, 0),
    }


def test_statements_offset_negative_payouts_and_include_running_total(close):
    columns = "accrual_month plants negative_plants revenue settled_late generator_total platform_total".split()
    assert row_multiset(
        close["generator_statements"], *columns, "generator_to_date"
    ) == {
        (DECEMBER, 2, 0, 20 + 40, 0, 45, 15, 45): 1,
        (JANUARY, 2, 1, 160, 40, 60 + 3 + 60 - 100, 41, 68): 1,
    }


def test_drift_detects_changes_ingested_from_midnight_after_close(close):
    drift = row_multiset(
        close["close_drift"], "plant", "drift", "frozen_payout", "current_payout"
    )
    assert drift == {
        ("changed", "changed", 60, 15): 1,
        ("withdrawn", "withdrawn", 60, None): 1,
    }


def test_each_customer_month_has_exactly_one_outcome(close):
    assert row_multiset(
        close["value_outside_report"],
        "accrual_month",
        "outcome",
        "installations",
        "gross",
    ) == {
        (DECEMBER, "reported", 2, 160): 1,
        (DECEMBER, "no_close_date", 1, 80): 1,
        (JANUARY, "reported", 4, 320): 1,
        (JANUARY, "still_open", 3, 240): 1,
        (JANUARY, "no_plant_record", 3, 240): 1,
        (JANUARY, "no_plant_key", 1, 0): 1,
    }


def test_cancelled_instrument_is_not_counted_as_duplicate_payment(close):
    payment_date = day("2025-02-09")
    assert row_multiset(close["double_paid_billings"]) == {
        ("below the fee", 1, 1, payment_date, payment_date, 101, 100, 1): 1
    }


def test_ledger_rollup_flags_only_differences_above_one_cent(close):
    differences = row_multiset(
        close["check_ledger_rollup"], "plant", "ledger_settled", "difference"
    )
    assert differences == {("unknown", None, Decimal("0.016")): 1}


def test_overdue_ranking_requires_passed_deadline_and_breaks_ties_by_installation(
    close,
):
    ranking = row_multiset(
        close["top_overdue_installations"], "debt_rank", "installation", "overdue_gross"
    )
    assert ranking == {(1, "cancelled", 80): 1, (2, "overdue", 80): 1}


def test_receivables_rollforward_and_aging_buckets(close):
    by_month_end = {row["month_end"]: row for row in close["open_receivables"]}
    assert len(by_month_end) == 14
    assert get_fields(
        by_month_end[day("2025-02-28")], "opening issued paid cancelled closing"
    ) == (0, 13 * 80, 6 * 80, 80, 6 * 80)
    aging_buckets = "undated not_due overdue_1_30 overdue_31_60 overdue_over_60"
    assert get_fields(by_month_end[day("2025-03-31")], aging_buckets) == (
        80,
        240,
        0,
        160,
        0,
    )
    assert get_fields(by_month_end[day("2025-08-31")], aging_buckets) == (
        80,
        0,
        0,
        240,
        0,
    )


@pytest.fixture(scope="module")
def cutoff(spark, tmp_path_factory):
    """Run the cutoff reports and return their rows by job name.

    January covers a half-paid customer with a reissued bank slip, and a December customer billed and paid in February.
    """
    scenario = ScenarioBuilder()
    scenario.plant(
        "P", tusd_descontada_gerador=1.0, mes_de_desconto_tusd_gerador="2025-01-01"
    )
    scenario.plant("idle", creditos_injetados_k_wh=0)
    scenario.band(0.0, 0.3, 0.1)
    scenario.band(0.3, 10.0, 0.2)
    scenario.billed_customer("current", "P", billing_paid_total=5000)
    scenario.slip(1, "current")
    paid = {"status": "paid", "bank_slip_paid_interest": 0}
    scenario.slip(
        2, "current", bank_slip_paid_total=5150, bank_slip_paid_fine=150, **paid
    )
    scenario.billed_customer("prior", "P", month="2024-12-01")
    scenario.slip(
        3, "prior", bank_slip_paid_total=10_200, bank_slip_paid_fine=200, **paid
    )
    scenario.customer("after the cut-off", "P", month="2024-12-01")
    scenario.charge(
        "c", "after the cut-off", "b", "2024-12-01", payment_date="2025-03-01"
    )
    scenario.billing("b", create_at=None)
    scenario.billed_customer(
        "sets the cut-off", "other", month="2025-03-01", create_at=None
    )
    job_names = """cutoff_revenue cutoff_performance fanout_impact compare_cutoff_reports compare_cutoff_with_close
               report_parity_diff legacy_payout_bridge"""
    return run(spark, scenario, tmp_path_factory, job_names)


def test_prior_period_revenue_counts_only_in_month_before_cutoff(cutoff):
    (row,) = cutoff["cutoff_revenue"]
    assert get_fields(
        row, "billed_current settled_current net_paid_current penalties_current"
    ) == (80, 40, 50, 1.5)
    assert get_fields(
        row, "billed_prior settled_prior net_paid_prior penalties_prior credits_prior"
    ) == (80, 80, 100, 2, 100)
    assert get_fields(row, "revenue penalties credits_paid") == (120, 3.5, 200)


def test_performance_ratios_are_null_for_missing_input_or_zero_denominator(cutoff):
    ratio_columns = "injected_vs_contracted injected_vs_generated received_vs_injected billed_vs_received fill_ratio".split()
    assert row_multiset(
        cutoff["cutoff_performance"], "plant", *ratio_columns, "performance"
    ) == {
        ("P", 0.5, None, None, None, 0.1, 0.2): 1,
        ("idle", 0, None, None, None, None, None): 1,
    }


def test_join_fanout_duplicates_billed_value_per_instrument(cutoff):
    impact = row_multiset(
        cutoff["fanout_impact"],
        "accrual_month",
        "max_legacy_rows",
        "gross_once",
        "overstatement",
    )
    assert impact == {(JANUARY, 3, 80, 160): 1, (DECEMBER, 2, 80, 80): 1}


def test_compares_legacy_and_corrected_reports(cutoff):
    (row,) = cutoff["compare_cutoff_reports"]
    assert get_fields(row, "billed_change settled_change penalties_change") == (
        -160,
        -200,
        0.5,
    )
    assert get_fields(
        row, "legacy_payout corrected_payout legacy_performance corrected_performance"
    ) == (319, 107, 0.5, 0.2)


def test_payout_bridge_applies_one_correction_per_step(cutoff):
    (row,) = cutoff["legacy_payout_bridge"]
    totals = get_fields(
        row, "original_total legacy_total single_total prorated_total corrected_total"
    )
    assert totals == tuple(map(Decimal, ("361.7", "321.4", "145.7", "109.7", "110.15")))
    effects = get_fields(
        row, "division_effect fanout_effect proration_effect cents_effect gap"
    )
    assert effects == tuple(map(Decimal, ("-40.3", "-175.7", "-36", "0.45", "-251.55")))


def test_close_excludes_prior_period_revenue_counted_by_cutoff_report(cutoff):
    assert row_multiset(cutoff["compare_cutoff_with_close"]) == {
        (JANUARY, 1, 0, 0, 0, 40, 120, 35, 107): 1
    }


def test_only_candidate_report_includes_prior_period_billed_value(cutoff):
    diff_rows = row_multiset(
        cutoff["report_parity_diff"], "side", "billed_prior", "generator_payout"
    )
    assert diff_rows == {("corrected_only", 0, 107): 1, ("candidate_only", 80, 107): 1}


@pytest.fixture(scope="module")
def audits(spark, tmp_path_factory):
    scenario = ScenarioBuilder()
    for lower_bound, upper_bound, rate in (
        (0.0, 1.0, 0.2),
        (1.0, 2.0, 0.2),
        (3.0, 5.0, 0.1),
        (4.0, 4.0, 0.3),
    ):
        scenario.band(lower_bound, upper_bound, rate, data_final="2025-02-01")
    scenario.band(0.0, 9.0, 0.1, id_tr="T2", data_inicio="2025-02-01")
    scenario.band(0.0, 9.0, 0.1, id_tr="T3", data_inicio="2026-01-01")
    for installation, opening_balance in (
        ("matching", 5.000001),
        ("broken", 5.000002),
        ("undecided", None),
    ):
        scenario.customer(installation, "P", saldo_eop_k_wh=5.0)
        scenario.customer(
            installation, "P", month="2025-02-01", saldo_bop_k_wh=opening_balance
        )
    scenario.customer(
        "broken", None, month="2025-04-01", saldo_bop_k_wh=0.0, gerador=None
    )
    scenario.charge("c1", "matching", "b1", payment_date="someday")
    scenario.charge("c2", "matching", "b1", status="Paid", cancelled_at="2025-01-02")
    scenario.charge("c3", "matching", "b1", "2024-12-01", status="waitingPayment")
    scenario.billing("b1")
    scenario.billing("lone")
    scenario.edge("b2", "charge#c1")
    scenario.edge("b1", "Pix#1")
    scenario.edge("b1", "pix#1")
    scenario.slip(9, None, bank_slip_paid_total=0)
    job_names = "band_integrity schedule_coverage balance_continuity edge_integrity monthly_portfolio payment_completeness"
    return run(spark, scenario, tmp_path_factory, job_names)


def test_adjacent_bands_are_not_flagged_as_gap_or_overlap(audits):
    violation_columns = (
        "empty_bands reversed_dates gap_count overlap_count falling_rates".split()
    )
    expected = {
        ("T1", 1, 0, 1, 1, 1): 1,
        ("T2", 0, 0, 0, 0, 0): 1,
        ("T3", 0, 1, 0, 0, 0): 1,
    }
    assert (
        row_multiset(audits["band_integrity"], "schedule_id", *violation_columns)
        == expected
    )


def test_schedule_start_and_end_dates_are_inclusive(audits):
    counts = row_multiset(
        audits["schedule_coverage"], "accrual_month", "schedules", "row_count"
    )
    assert counts == {(JANUARY, 1, 3): 1, (FEBRUARY, 2, 3): 1, (APRIL, 0, 1): 1}


def test_balance_continuity_applies_tolerance_and_skips_non_consecutive_months(audits):
    assert row_multiset(audits["balance_continuity"]) == {
        (FEBRUARY, 3, 1, 1, 1, Decimal("0.000002")): 1
    }


def test_edge_integrity_classifies_each_violation(audits):
    assert set(row_multiset(audits["edge_integrity"])) == {
        ("missing_source", "billing#b2", "charge#c1"),
        ("contradicts_key", "billing#b2", "charge#c1"),
        ("bad_target_prefix", "billing#b1", "Pix#1"),
        ("missing_target", "billing#b1", "pix#1"),
        ("billing_without_edge", "billing#lone", None),
        ("boleto_without_edge", None, "boleto#9"),
    }


def test_portfolio_includes_months_with_only_customers_or_only_charges(audits):
    assert set(row_multiset(audits["monthly_portfolio"])) == {
        (DECEMBER, 0, 0, 0, 1, 1, 0, 1),
        (JANUARY, 3, 1, 1, 2, 1, 1, 0),
        (FEBRUARY, 3, 1, 1, 0, 0, 0, 0),
        (APRIL, 1, 0, 0, 0, 0, 0, 0),
    }


def test_unparseable_date_counts_as_missing_but_zero_amount_does_not(audits):
    assert set(row_multiset(audits["payment_completeness"])) == {
        ("charge", "paid", 1, 1, None, None, 0),
        ("charge", "Paid", 1, 0, None, None, 1),
        ("charge", "waitingPayment", 1, 0, None, None, 0),
        ("boleto", "cancelled", 1, 1, 1, 0, None),
    }
