"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_documents_df,
    random_text,
    rank,
    with_edge_case_rows,
    split_words,
)
from wattledger.llm import jaccard
from wattledger.llm.jaccard import JaccardJoin
from wattledger.operators.joins import count_join_matches


def shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * (
        len(left) + len(right) - len(left & right)
    )


def reference_components(rows, width, percent):
    """Return the connected components of the similarity graph, each as a list of rows."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(labels, 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == component_id]
        for component_id in set(labels)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            ["the", "of", "and"], k=rng.randint(0, 2)
        )
    return " ".join(words)


def corpus():
    rng = random.Random(8)
    original, omitted_original, footer, long_text = (
        random_text(rng, length) for length in (150, 120, 40, 20_000)
    )
    texts = [
        apply_random_edits(rng, text, rng.randint(1, 5))
        for text in (original, omitted_original)
        for _ in range(60)
    ]
    texts += [
        original,
        original.upper(),
        long_text,
        apply_random_edits(rng, long_text, 100),
        "Two WORDS",
        "two words more",
    ]
    texts += [f"{random_text(rng, rng.randint(1, 9))} {footer}" for _ in range(30)]
    # Each sliding window matches only its nearest neighbours, so the component forms a long chain.
    chain_words = random_text(rng, 300).split()
    return with_edge_case_rows(
        [
            *texts,
            *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)),
        ]
    )


@pytest.mark.parametrize(
    "width, percent, block_bytes", [(4, 85, 8000), (5, 80, 1 << 23)]
)
def test_results_match_brute_force_comparison(spark, width, percent, block_bytes):
    rows = corpus()
    join = JaccardJoin(
        create_documents_df(spark, rows), width, percent / 100, block_bytes
    )
    components = [
        (min((doc_id for doc_id, _ in members), key=rank), members)
        for members in reference_components(rows, width, percent)
    ]
    expected = Counter(
        (doc_id, len(shingles(text, width)), min_id)
        for min_id, members in components
        for doc_id, text in members
    )
    assert (
        row_multiset(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )

    representatives = row_multiset(join.representatives(), "doc_id", "text")
    assert set(representatives) <= set(rows)
    assert Counter(doc_id for doc_id, _ in representatives.elements()) == Counter(
        min_id for min_id, _ in components
    )

    distinct_sets = {shingles(text, width) for _, text in rows} - {frozenset()}
    pairs = [
        pair
        for pair in combinations(distinct_sets, 2)
        if meets_jaccard_threshold(*pair, percent)
    ]
    similarities = [len(left & right) / len(left | right) for left, right in pairs]
    assert sorted(row.similarity for row in join.links().collect()) == pytest.approx(
        sorted(similarities)
    )
    assert len(set(row_multiset(join.classes(), "class_id")) - {(None,)}) == len(
        distinct_sets
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[:17])),
        (3, " ".join(words[20:])),
        (4, " ".join(words[24:])),
    ]
    components_df = JaccardJoin(
        create_documents_df(spark, rows), width=1, threshold=0.85
    ).components()
    assert row_multiset(components_df, "doc_id", "component_id") == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    pair_counts = []
    original_verify = JaccardJoin._verify

    def spy_verify(self, pairs, *labels):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs, *labels)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    return pair_counts


def test_large_near_duplicate_group_needs_few_comparisons(spark, compared):
    rng = random.Random(9)
    original = random_text(rng, 200)
    rows = list(
        enumerate(
            [
                original,
                *(f"{apply_random_edits(rng, original, 1)} {i}" for i in range(1500)),
            ]
        )
    )
    assert row_multiset(
        JaccardJoin(create_documents_df(spark, rows)).components(), "component_id"
    ) == {(0,): len(rows)}
    assert sum(compared) < 10 * len(rows)


def generate_templated_texts(count):
    """Generate (id, text) rows from one 200-word template with 20 slots, each filled with one of four words."""
    rng = random.Random(23)
    template = [(random_text(rng, 9), random_text(rng, 4).split()) for _ in range(20)]
    return [
        (
            doc_id,
            " ".join(f"{prefix} {rng.choice(options)}" for prefix, options in template),
        )
        for doc_id in range(count)
    ]


def test_templated_texts_are_pruned_before_shuffling_shingles(spark, compared):
    rows = generate_templated_texts(500)
    expected = Counter(
        (doc_id, min(members)[0])
        for members in reference_components(rows, 4, 85)
        for doc_id, _ in members
    )
    assert (
        row_multiset(
            JaccardJoin(create_documents_df(spark, rows), 4, 0.85).components(),
            "doc_id",
            "component_id",
        )
        == expected
    )
    assert sum(compared) < len(rows)


def test_frequent_shingles_fall_back_to_covering_keys_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(24)
    join_sizes = []
    original_pair_up = JaccardJoin._pair_up
    texts = [text for _, text in generate_templated_texts(600)]
    # Add edited, extended and truncated copies with similarities on both sides of the threshold.
    texts += [apply_random_edits(rng, text, rng.randint(2, 5)) for text in texts[:40]]
    texts += [
        f"{text} {random_text(rng, 24 + i)}" for i, text in enumerate(texts[40:55])
    ]
    texts += [" ".join(text.split()[20 + i :]) for i, text in enumerate(texts[55:70])]

    def spy_pair_up(self, postings, index):
        match_counts_df = count_join_matches(
            postings.select("shingle"),
            index.filter(self._can_be_smaller()).select("shingle"),
        )
        join_sizes.append(
            match_counts_df.selectExpr("sum(left_rows * matches)").first()[0]
        )
        return original_pair_up(self, postings, index)

    monkeypatch.setattr(jaccard, "_FEW_GROUPS", 8)
    monkeypatch.setattr(JaccardJoin, "_pair_up", spy_pair_up)
    links = (
        JaccardJoin(create_documents_df(spark, list(enumerate(texts))), 4, 0.85)
        .links()
        .collect()
    )
    pairs = [
        pair
        for pair in combinations({shingles(text, 4) for text in texts}, 2)
        if meets_jaccard_threshold(*pair, 85)
    ]
    expected = sorted(len(left & right) / len(left | right) for left, right in pairs)
    assert len(expected) > 30 and sorted(
        row.similarity for row in links
    ) == pytest.approx(expected)
    assert sum(join_sizes) < len(texts) ** 2 / 4
