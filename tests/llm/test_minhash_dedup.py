"""Test MinHash deduplication against a brute-force comparison, and odd sketches against their theoretical accuracy."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tests.llm.corpora import row_multiset, create_documents_df, random_text, rank
from tests.llm.test_jaccard import (
    reference_components,
    corpus,
    apply_random_edits,
    shingles,
)
from wattledger.llm import minhash_dedup
from wattledger.llm.minhash_dedup import MinHashDedup
from wattledger.llm.odd_sketches import MinHasher, hamming_distance


def sketch_random_pairs(n_shared, n_unique, n_pairs=400):
    """Return LSH bands and odd sketches for random set pairs with ``n_shared`` common items and ``n_unique`` per set."""
    items = np.random.default_rng(1).integers(
        1 << 64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    offsets = np.arange(n_pairs + 1) * (n_shared + n_unique)
    return [
        MinHasher().sketch(side.ravel(), offsets)
        for side in (items[:, : n_shared + n_unique], items[:, n_unique:])
    ]


@pytest.fixture
def confirmed(monkeypatch):
    """Record the number of pairs compared on their full shingle sets in each pass."""
    pair_counts = []
    original_confirm = MinHashDedup._confirm

    def spy_confirm(self, pairs):
        pair_counts.append(pairs.count())
        return original_confirm(self, pairs)

    monkeypatch.setattr(MinHashDedup, "_confirm", spy_confirm)
    return pair_counts


@pytest.mark.parametrize(
    "width, block_bytes, few_nodes", [(2, 8000, 1), (5, 1 << 23, 8)]
)
def test_components_match_brute_force_comparison(
    spark, monkeypatch, width, block_bytes, few_nodes
):
    monkeypatch.setattr(minhash_dedup, "_FEW_NODES", few_nodes)
    rows = corpus()
    dedup = MinHashDedup(
        create_documents_df(spark, rows), width, block_bytes=block_bytes
    )
    components = [
        (min((doc_id for doc_id, _ in members), key=rank), members)
        for members in reference_components(rows, width, 80)
    ]
    expected = Counter(
        (doc_id, len(shingles(text, width)), min_id)
        for min_id, members in components
        for doc_id, text in members
    )
    assert (
        row_multiset(dedup.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )
    assert row_multiset(dedup.representatives(), "doc_id") == Counter(
        (min_id,) for min_id, _ in components
    )


def test_borderline_pairs_are_verified_on_full_shingle_sets(spark, confirmed):
    words = [f"w{i}" for i in range(2000)]
    word_lists = words[:1000], words[:800], words[1000:1899], words[1100:1999]
    dedup = MinHashDedup(
        create_documents_df(
            spark,
            [
                (doc_id, " ".join(doc_words))
                for doc_id, doc_words in enumerate(word_lists)
            ],
        ),
        width=1,
    )
    assert row_multiset(dedup.components(), "doc_id", "component_id") == Counter(
        [(0, 0), (1, 0), (2, 2), (3, 3)]
    )
    assert confirmed[0] == 2


def test_large_buckets_need_few_exact_comparisons(spark, confirmed):
    rng = random.Random(33)
    original = random_text(rng, 200)
    template = random_text(rng, 135)
    # Near duplicates match the original but rarely each other. Non-duplicates share LSH buckets but match nothing.
    near_duplicates = [
        f"{apply_random_edits(rng, original, 4)} {random_text(rng, 18)}"
        for _ in range(1200)
    ]
    non_duplicates = [
        f"{text} {random_text(rng, 60)}"
        for text in (original, template)
        for _ in range(300)
    ]
    components_df = MinHashDedup(
        create_documents_df(
            spark, list(enumerate([*near_duplicates, original, *non_duplicates]))
        ),
        width=2,
    ).components()
    assert row_multiset(components_df, "component_id") == {(0,): 1201} | {
        (doc_id,): 1 for doc_id in range(1201, 1801)
    }
    assert sum(confirmed) <= 3 * len(near_duplicates)


@pytest.mark.parametrize(
    "common, own, error", [(160, 20, 0.025), (190, 5, 0.012), (4, 0, 0)]
)
def test_odd_sketch_error_decreases_with_similarity(spark, common, own, error):
    (_, left_sketches), (_, right_sketches) = sketch_random_pairs(common, own)
    pairs_df = spark.createDataFrame(
        list(zip(left_sketches.tolist(), right_sketches.tolist())),
        "one array<long>, other array<long>",
    )
    estimation_error = MinHasher().similarity(
        hamming_distance("one", "other")
    ) - common / (common + 2 * own)
    bias, stddev = pairs_df.agg(
        avg(estimation_error), F.stddev(estimation_error)
    ).first()
    assert abs(bias) <= error / 5 and stddev <= error


@pytest.mark.parametrize("common, own", [(8, 1), (800, 100)])
def test_band_collision_and_sketch_filter_rates_match_theory_at_threshold(common, own):
    hasher = MinHasher()
    (left_bands, left_sketches), (right_bands, right_sketches) = sketch_random_pairs(
        common, own
    )
    assert (left_bands == right_bands).mean() == pytest.approx(
        0.8**hasher.rows, abs=0.01
    )
    assert (left_bands == right_bands).any(axis=1).all() and hasher.miss_chance(
        0.8
    ) < 1 / 20_000_000
    distances = np.bitwise_count((left_sketches ^ right_sketches).view(np.uint64)).sum(
        axis=1
    )
    assert (distances > hasher.greatest_distance(0.8, 0.2)).mean() == pytest.approx(
        0.2, abs=0.07
    )
    assert (
        distances.max()
        <= hasher.greatest_distance(0.8, 1e-9)
        < hasher.greatest_distance(0.55, 0.999)
    )
