"""Tests comparing substring deduplication with a brute-force reference that indexes every word n-gram."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    random_text,
    rank,
    with_edge_case_rows,
    split_words,
)
from wattledger.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            pos
            for start, ngram in enumerate_ngrams(words)
            if first_doc_ids[ngram] != doc_id
            for pos in range(start, start + window)
        }
        yield doc_id, len(words), tuple(sorted(removed)), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def collect_dedup_results(cleaned_df):
    for row in cleaned_df.collect():
        removed = tuple(
            pos
            for start, length in row.removed_spans
            for pos in range(start, start + length)
        )
        assert len(removed) == row.n_removed
        yield row.doc_id, row.n_words, removed, " ".join(split_words(row.text))


@pytest.mark.parametrize("block_bytes", [3000, 1 << 23])
def test_removes_only_duplicate_passages_of_at_least_50_words(spark, block_bytes):
    rng = random.Random(4)
    passages = [random_text(rng, length) for length in (13, 26, 49, 50, 51, 140)] + [
        "la " * 70
    ]
    parts = [*passages, passages[3].upper(), passages[5].replace(" ", "\t \n")]
    texts = [
        " ".join(
            [
                *rng.sample(parts, 2),
                random_text(rng, rng.randint(0, 3)),
                rng.choice(parts),
            ]
        )
        for _ in range(30)
    ]
    rows = with_edge_case_rows(
        [*texts, *passages, f"{random_text(rng, 30_000)} {passages[4]}"]
    )
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), block_bytes=block_bytes
    )
    assert Counter(collect_dedup_results(cleaned_df)) == Counter(
        reference_substring_dedup(rows, 50)
    )


@pytest.mark.parametrize("window, first_length", [(11, 1), (3, 13)])
def test_prefix_doubling_is_exact_on_highly_repetitive_text(
    spark, window, first_length
):
    rng = random.Random(6)
    rows = with_edge_case_rows(
        [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(50)]
    )
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, first_length, block_bytes=900
    )
    assert Counter(collect_dedup_results(cleaned_df)) == Counter(
        reference_substring_dedup(rows, window)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc y\n\nz a b c \n"), (3, None)]
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows), window=3)
    assert row_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(1, "a b c"), (2, " x\ty\n\nz "), (3, None)]
    )


def test_corpus_without_duplicate_candidates_is_unchanged(spark):
    rng = random.Random(7)
    rows = [(doc_id, random_text(rng, 80)) for doc_id in range(10)]
    assert row_multiset(
        remove_repeated_passages(create_documents_df(spark, rows), first_length=3),
        "doc_id",
        "text",
    ) == Counter(rows)
