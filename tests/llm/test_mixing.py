"""Tests for the source mixture's sampling exponent and for sampling documents according to its weights."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import row_multiset, create_documents_df
from wattledger.llm.mixing import mix_sources, plan_mixture

SOURCE_SIZES = {"hot": 9000, "middling": 900, "small": 100}


def collect_mixture_plan(spark, sizes, target_entropy, max_epochs, budget=1.0):
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, tokens long"
    )
    return {
        row.source: row
        for row in plan_mixture(
            sources_df, target_entropy, max_epochs, budget
        ).collect()
    }


def reference_weights(sizes, target_entropy=0.95, max_epochs=2):
    """Grid-search the exponent for the most uniform weights within the entropy and epoch limits."""
    total = sum(sizes.values())
    for step in range(10_001):
        scaled_sizes = {
            source: size ** (step / 10_000) for source, size in sizes.items()
        }
        weights = {
            source: scaled / sum(scaled_sizes.values())
            for source, scaled in scaled_sizes.items()
        }
        entropy = -sum(
            weight * math.log(weight, len(sizes)) for weight in weights.values()
        )
        if entropy <= target_entropy and all(
            weights[source] * total <= max_epochs * sizes[source] for source in sizes
        ):
            break
    return weights


def get_sampled_shares(mixed_df):
    """Return each source's fraction of the sampled tokens, asserting that it matches the `share` column."""
    totals = mixed_df.groupBy("source", "share").sum("n_drawn").collect()
    assert all(
        share == pytest.approx(tokens / sum(row[2] for row in totals))
        for _, share, tokens in totals
    )
    return {source: share for source, share, _ in totals}


def corpus():
    rng = random.Random(12)
    sources = ["hot"] * 400 + ["middling"] * 60 + [None] * 15
    rows = [
        (doc_id, "w " * rng.randint(1, 30), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, "en", "hot"), (-2, " ", None, "wordless")]


def test_exponent_meets_target_entropy(spark):
    plan = collect_mixture_plan(spark, SOURCE_SIZES, 0.8, max_epochs=100).values()
    assert -sum(row.weight * math.log(row.weight) for row in plan) / math.log(
        3
    ) == pytest.approx(0.8, abs=1e-6)
    scaled_sizes = [row.tokens**row.exponent for row in plan]
    assert [row.weight for row in plan] == pytest.approx(
        [scaled / sum(scaled_sizes) for scaled in scaled_sizes]
    )


def test_max_epochs_caps_upsampling(spark):
    plan = collect_mixture_plan(spark, SOURCE_SIZES, 1.0, max_epochs=3, budget=0.5)
    assert plan["small"].quota == 300
    assert sum(row.quota for row in plan.values()) == pytest.approx(5000, abs=1)


def test_mixture_above_target_entropy_is_unchanged(spark):
    assert {
        source: row.quota
        for source, row in collect_mixture_plan(
            spark, SOURCE_SIZES, 0.1, max_epochs=2
        ).items()
    } == SOURCE_SIZES


def test_rejects_budget_above_max_epochs(spark):
    with pytest.raises(ValueError, match="budget"):
        collect_mixture_plan(spark, SOURCE_SIZES, 0.9, max_epochs=2, budget=3)


def test_sampling_fills_quotas_in_epoch_order_regardless_of_partitioning(spark):
    rows = corpus()
    options = {"target_entropy": 0.9, "max_epochs": 3.5, "block_tokens": 100}
    mixed_df = mix_sources(create_documents_df(spark, rows), **options)
    sizes = Counter()
    for _, text, _, source in rows[:-2]:
        sizes[source] += len(text.split())
    samples = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert {row.source for row in samples} == set(sizes) and min(
        row.doc_id for row in samples
    ) >= 0

    for source, plan in collect_mixture_plan(spark, sizes, 0.9, 3.5).items():
        source_rows, sampled_tokens = [
            row for row in samples if row.source == source
        ], 0
        for row in source_rows:
            assert (row.position * plan.quota, row.epoch) == (
                pytest.approx(sampled_tokens),
                sampled_tokens // sizes[source],
            )
            sampled_tokens += row.n_drawn
        assert sampled_tokens == plan.quota and all(
            row.n_drawn == row.n_tokens for row in source_rows[:-1]
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    epoch_orders = {
        tuple(
            row.doc_id for row in samples if row.source is None and row.epoch == epoch
        )
        for epoch in range(3)
    }
    assert len(epoch_orders) > 1 and len(set(map(frozenset, epoch_orders))) == 1

    rerun_df = mix_sources(create_documents_df(spark, rows[::-1], 1), **options)
    assert row_multiset(rerun_df, "doc_id", "position") == Counter(
        (row.doc_id, row.position) for row in samples
    )


def test_handles_duplicate_rows_null_ids_and_custom_token_column(spark):
    rows = [(1, "same")] * 10 + [(None, "nope")] * 10 + [(2, None)]
    sampled_df = mix_sources(
        create_documents_df(spark, rows), tokens="n_chars", budget=0.5, block_tokens=8
    )
    assert row_multiset(sampled_df, "n_tokens", "weight", "epoch") == {(4, 1.0, 0): 10}


def test_very_long_documents_do_not_skew_shares(spark):
    sizes = {
        "mixed": [100] * 200 + [60_000],
        "even": [100] * 200,
        "one text": [150_000],
    }
    rows = [
        (doc_id, "w " * size, "en", source)
        for source, doc_sizes in sizes.items()
        for doc_id, size in enumerate(doc_sizes)
    ]
    shares = get_sampled_shares(mix_sources(create_documents_df(spark, rows)))
    assert shares == pytest.approx(
        reference_weights(
            {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
        ),
        abs=1e-3,
    )


def test_per_document_sampling_order_is_not_broadcast(spark, capsys):
    # Synthetic test data.
    rows = [
        (doc_id, f"text number {doc_id}", f"source {doc_id % 3}")
        for doc_id in range(60)
    ]
    sampled_df = mix_sources(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    assert sampled_df.collect()
    sampled_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
