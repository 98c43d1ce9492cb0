"""Test collocation mining against an in-memory n-gram count."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    ascii_lower,
    row_multiset,
    create_documents_df,
)
from wattledger.llm import collocations, count_streams
from wattledger.llm.collocations import mine_collocations, top_collocations

COLUMNS = (
    "lang",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "corpus_words",
    "score",
)


def extract_ngrams(words, max_words):
    return [
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_collocations(rows, min_count=30, max_words=4):
    """Compute the expected collocations for (language, text) rows, sorted by language and rank."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[lang] += len(words)
            counts.update((lang, ngram) for ngram in extract_ngrams(words, max_words))
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, ngram)
        for (lang, words), count in candidates.items()
        for ngram in extract_ngrams(words, len(words) - 1)
        if 100 * count >= 80 * counts[lang, ngram]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        scores = [2_000_000 * count // sum(split) for split in splits]
        results.append(
            (
                lang,
                " ".join(words),
                count,
                *splits[scores.index(min(scores))],
                totals[lang],
                min(scores),
            )
        )
    return sorted(results, key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))


def rank_per_language(sorted_rows, top_n):
    ranks = Counter()
    for lang, *rest in sorted_rows:
        ranks[lang] += 1
        if ranks[lang] <= top_n:
            yield lang, ranks[lang], *rest


def corpus():
    rng = random.Random(31)
    # Includes words that are prefixes of others, sort before a space, or share a prefix longer than a range boundary.
    words = [
        "the",
        "The",
        "the\x01",
        "then",
        "\x00",
        "É",
        "é",
        "😀",
        "￮",
        "x" * 60,
        "x" * 61,
        "a\xa0b",
    ]
    separators = [" "] * 20 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\r\n",
        "\x0b",
        "\x0c",
    ]

    def make_text(n_words):
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, range(12, 0, -1), k=n_words)
        )

    rows = [
        (
            rng.choice(["en", "en", "e n", "", None, "und"]),
            make_text(rng.randint(1, 80)),
        )
        for _ in range(150)
    ]
    return [
        *rows,
        rows[0],
        ("en", make_text(20_000)),
        ("hot", "the " * 5000),
        *[("odd", text) for text in EDGE_CASE_TEXTS * 3],
    ]


def table(spark, rows):
    return create_documents_df(
        spark, [(None, text, lang, "web") for lang, text in rows]
    )


@pytest.mark.parametrize(
    "max_words, range_entries", [(4, 1500), (2, count_streams.RANGE_ENTRIES)]
)
def test_counts_and_ranks_match_reference_regardless_of_range_boundaries(
    spark, max_words, range_entries
):
    rows = corpus()
    expected = reference_collocations(rows, 3, max_words)
    mined_df = mine_collocations(
        table(spark, rows), 3, max_words, range_entries=range_entries
    )
    assert row_multiset(mined_df, *COLUMNS) == Counter(expected)
    assert row_multiset(
        top_collocations(mined_df, 25), "lang", "rank", *COLUMNS[1:]
    ) == Counter(rank_per_language(expected, 25))


def test_thresholds_are_inclusive_and_extra_columns_are_ignored(spark):
    text_counts = {
        "new york city": 32,
        "new york": 8,
        "york city": 9,
        "just enough": 30,
        "too rare": 29,
        "not. joined": 50,
    }
    docs = table(
        spark,
        [("en", text) for text, count in text_counts.items() for _ in range(count)],
    )
    docs = docs.withColumns(
        {
            name: lit(1)
            for name in (*CONFLICTING_COLUMN_NAMES, "key", "count", "range", "phrase")
        }
    )
    assert row_multiset(
        mine_collocations(docs), *COLUMNS[1:5], "left_words", "score"
    ) == {
        ("new york city", 32, 40, 41, 1, 790_123): 1,
        ("york city", 41, 49, 41, 1, 911_111): 1,
        ("just enough", 30, 30, 30, 1, 1_000_000): 1,
    }


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    counts = {
        (): 9 * 10**18,
        ("a",): 5 * 10**18,
        ("b",): 5 * 10**18 + 1,
        ("a", "b"): 4 * 10**18,
    }
    rows = [("en", list(words), count) for words, count in counts.items()]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert row_multiset(mine_collocations(table(spark, [])), "phrase", "score") == {
        ("a b", 799_999): 1
    }


def test_skewed_bigram_is_split_across_ranges(spark, monkeypatch):
    rng = random.Random(32)
    range_sizes = []
    original_each_range = count_streams.Fences.each_range

    def spy_each_range(self, runs, *args):
        range_sizes.extend(
            size
            for _, size in runs.groupBy("range")
            .agg(F.sum(length("counts") / 4))
            .collect()
        )
        return original_each_range(self, runs, *args)

    monkeypatch.setattr(count_streams.Fences, "each_range", spy_each_range)
    rows = [
        ("en", " ".join(f"of the {rng.getrandbits(40)}" for _ in range(100)))
        for _ in range(60)
    ]
    counts_df = count_streams.count_phrases(
        table(spark, rows), 4, 30, range_entries=1500
    )
    assert {" ".join(row.words): row["count"] for row in counts_df.collect()} == {
        "": 18_000,
        **dict.fromkeys(["of", "the", "of the"], 6000),
    }
    assert max(range_sizes) < 2500


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " . ")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_rows(spark, rows):
    assert top_collocations(mine_collocations(table(spark, rows))).collect() == []
