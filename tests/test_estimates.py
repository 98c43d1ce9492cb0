"""Tests that compare approximate aggregates with exact results and evaluate models on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

from tests.support import (
    ScenarioBuilder,
    row_multiset,
    index_by,
    day,
    read_input_rows,
    to_records,
    run_reference_sql,
)
from wattledger.queries import energy, finance, profiles
from wattledger.sources.entities import ENTITIES


def test_distinct_estimates_are_within_five_percent(spark, large_sample):
    rows_by_table = {
        entity.raw_name: read_input_rows(large_sample, entity.raw_name)
        for entity in ENTITIES
    }
    estimates = to_records(profiles.approx_column_cardinality(spark, large_sample))
    assert len(estimates) == sum(len(entity.kinds) for entity in ENTITIES)
    for row in estimates:
        column_values = [
            raw_row[row["column_name"]] for raw_row in rows_by_table[row["table_name"]]
        ]
        non_null_values = [repr(value) for value in column_values if value is not None]
        assert row["non_null"] == len(non_null_values)
        assert abs(row["distinct_estimate"] - len(set(non_null_values))) <= max(
            2, 0.05 * len(set(non_null_values))
        )


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, large_sample):
    heavy_hitters = to_records(profiles.approx_heavy_keys(spark, large_sample))
    for table, column in profiles.SKEW_PRONE_COLUMNS.items():
        counts = Counter(
            row[column]
            for row in read_input_rows(large_sample, table)
            if row[column] is not None
        )
        rows, total = [
            row for row in heavy_hitters if row["table_name"] == table
        ], counts.total()
        assert {key for key, count in counts.items() if count > 0.01 * total} <= {
            row["key_value"] for row in rows
        }
        for row in rows:
            assert row["total_rows"] == total
            assert (
                abs(row["row_estimate"] - counts[row["key_value"]])
                <= 0.005 * total
                <= counts[row["key_value"]]
            )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_sample
):
    groups = defaultdict(list)
    for row in to_records(run_reference_sql("payment_aging", large_sample)):
        for measure in ("days_to_pay", "billing_amount"):
            if row["due_on"] and row[measure] is not None:
                groups[row["due_on"].replace(day=1), measure].append(
                    float(row[measure])
                )
    estimates = to_records(finance.approx_payment_quantiles(spark, large_sample))
    assert len(estimates) == 4 * len(groups)
    for row in estimates:
        values = sorted(groups[row["due_month"], row["measure"]])
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = 0.005 * len(values) + 1
        assert row["value_count"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["percentile"] / 100
            <= max_rank + tolerance
        )


def area_under_curve(predictions):
    negative_scores = sorted(score for score, label in predictions if not label)
    ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score, label in predictions
        if label
    ]
    return mean(ranks) / 2 / len(negative_scores)


def test_risk_model_holdout_auc_matches_or_exceeds_overdue_rate_baseline(
    spark, large_sample
):
    place_by_billing = {
        key: row["place_id"]
        for key, row in index_by(
            "billing_id", run_reference_sql("load_billings", large_sample)
        ).items()
    }
    train_labels_by_place = defaultdict(list)
    holdout_labels = {}
    for row in to_records(run_reference_sql("payment_aging", large_sample)):
        if row["due_on"] and row["due_on"] < day("2025-09-01"):
            overdue = not row["paid_on"] or row["paid_on"] > row["due_on"]
            if row["due_on"] < day("2025-04-01"):
                train_labels_by_place[place_by_billing[row["billing_id"]]].append(
                    overdue
                )
            else:
                holdout_labels[row["billing_id"]] = overdue
    overall_rate = mean(
        label for labels in train_labels_by_place.values() for label in labels
    )
    baseline = [
        (
            mean(train_labels_by_place.get(place_by_billing[key], [overall_rate])),
            overdue,
        )
        for key, overdue in holdout_labels.items()
    ]

    predictions = to_records(finance.late_payment_risk(spark, large_sample))
    assert {row["billing_id"]: row["overdue"] for row in predictions} == holdout_labels
    assert all(0 <= row["risk"] <= 1 for row in predictions)
    assert area_under_curve(
        [(row["risk"], row["overdue"]) for row in predictions]
    ) >= area_under_curve(baseline)
    assert row_multiset(finance.late_payment_risk(spark, large_sample)) == row_multiset(
        predictions
    )


def test_forecast_outperforms_contracted_baseline_on_holdout_months(
    spark, large_sample
):
    rows = to_records(energy.plant_injection_forecast(spark, large_sample))
    assert all(math.isfinite(row["forecast"]) and row["forecast"] >= 0 for row in rows)
    eval_rows = [
        row
        for row in rows
        if row["actual"] is not None and row["contracted"] is not None
    ]

    def sum_absolute_error(column):
        return sum(abs(float(row[column]) - float(row["actual"])) for row in eval_rows)

    assert len(eval_rows) >= 500
    assert sum_absolute_error("forecast") <= 0.8 * sum_absolute_error("contracted")


def test_models_handle_cold_start_without_label_leakage(spark, tmp_path):
    scenario = ScenarioBuilder()
    scenario.billing("paid", due_date="2025-05-01")
    scenario.billing("unpaid", due_date="2025-05-01", billing_payment_date=None)
    scenario.plant("new", mes_referencia="2025-05-01")
    scenario.plant(
        "blank", mes_referencia="2025-05-01", geracao_prevista_no_contrato_k_wh=None
    )
    input_dir = scenario.write(tmp_path)
    assert row_multiset(
        finance.late_payment_risk(spark, input_dir), "overdue", "risk"
    ) == {(False, 0.5): 1, (True, 0.5): 1}
    forecasts_df = energy.plant_injection_forecast(spark, input_dir)
    assert row_multiset(forecasts_df, "plant", "forecast") == {
        ("new", 2000): 1,
        ("blank", 0): 1,
    }
