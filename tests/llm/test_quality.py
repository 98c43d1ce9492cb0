"""Tests for quality metrics against a pure-Python reference, and for adaptive cutoffs across source types."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    random_text,
    with_edge_case_rows,
    split_words,
)
from wattledger.llm.quality import SIGNALS, compute_adaptive_cutoffs, judge_quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_and_base_rules_match_reference(spark):
    rng = random.Random(10)
    repeated_passage = random_text(rng, 25)
    texts = [
        random_text(rng, 49),
        random_text(rng, 50),
        "a b c a b c",
        "a a a a",
        "x\n \nx\n \nx \nX",
        "# <b> 5% $1 a|b *&* @",
    ]
    texts += [
        f"{repeated_passage} {random_text(rng, length)}\n{repeated_passage}"
        for length in (49, 50)
    ]
    rows = with_edge_case_rows(
        [*texts, random_text(rng, 100_000, "ab"), "spam " * 100_000]
    )
    quality_df = judge_quality(create_documents_df(spark, rows))
    assert row_multiset(quality_df, *BASE_COLUMNS) == Counter(
        reference_quality_metrics(*row) for row in rows
    )
    assert all(
        failed != kept
        for failed, kept in row_multiset(quality_df, "base_failed", "kept")
    )


def test_counts_unicode_letters_and_capitals(spark):
    quality_df = judge_quality(
        create_documents_df(spark, [(1, "École 12 漢字!\n\nнет, НЕТ é")])
    )
    assert row_multiset(
        quality_df, "word_chars", "n_letters", "n_capitals", "n_lines"
    ) == {(19, 15, 4, 2): 1}


def test_cutoffs_adapt_to_language_and_source(spark):
    rng = random.Random(11)

    def random_code():
        return random_text(rng, 80).replace(" ", " && ")

    baseline_docs = [
        (random_text(rng, 80), lang, source)
        for lang, source in [("en", "web")] * 200 + [(None, None)] * 40
    ]
    baseline_docs += [(random_code(), "en", "code") for _ in range(40)]
    outlier_docs = {
        -1: (random_code(), "en", "web"),
        -2: (random_code(), "en", "too small a source"),
        -3: (random_code(), None, None),
        -4: (random_text(rng, 80).upper(), "en", "web"),
        -5: (random_code(), "too small a language", "web"),
    }
    rows = [
        (doc_id, *row)
        for doc_id, row in [*enumerate(baseline_docs), *outlier_docs.items()]
    ]
    rejected = dict(
        judge_quality(create_documents_df(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
        .collect()
    )
    assert set(rejected) == {-1, -2, -3, -4, -5}
    assert "symbols" in rejected[-1] and rejected[-4] == ["capitals"]


def test_rejects_outliers_in_small_groups_and_keeps_groups_of_identical_rows(spark):
    rng = random.Random(25)
    rows = [
        (doc_id, random_text(rng, 80), f"of {size}")
        for size in (1, 5, 29, 30)
        for doc_id in range(size)
    ]
    rows = [
        (doc_id, text if doc_id else text.replace(" ", "#### "), lang)
        for doc_id, text, lang in rows
    ]
    rows += [(7, random_text(rng, 80).upper(), "all alike")] * 200
    rejected_df = judge_quality(create_documents_df(spark, rows)).filter("NOT kept")
    assert row_multiset(rejected_df, "doc_id") == {(0,): 4}


def test_cutoffs_depend_only_on_quartiles_regardless_of_partitioning(spark):
    columns = (
        "'en' lang",
        "'web' source",
        "false base_failed",
        "999 + id % 2000 n_symbols",
        "999999 word_chars",
    )
    dfs = [
        spark.range(0, 200_000, 1, num_partitions).selectExpr(*columns)
        for num_partitions in (1, 13)
    ]
    single_partition, multi_partition = (
        compute_adaptive_cutoffs(df, {"symbols": SIGNALS["symbols"]}, 1, 30)
        .first()
        .cutoffs
        for df in dfs
    )
    sqrt_q1, sqrt_q3 = 0.0015**0.5, 0.0025**0.5
    assert single_partition == multi_partition
    assert tuple(single_partition["symbols"]) == pytest.approx(
        ((2 * sqrt_q1 - sqrt_q3) ** 2, (2 * sqrt_q3 - sqrt_q1) ** 2), rel=0.03
    )
