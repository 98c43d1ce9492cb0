"""Tests comparing the predefined queries with reference implementations on the sample tables."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken

from tests.llm import (
    test_collocations,
    test_jaccard,
    test_line_dedup,
    test_mixing,
    test_quality,
    test_substring_dedup,
)
from tests.llm.corpora import row_multiset, create_documents_df, split_words
from wattledger.llm import queries
from wattledger.llm.corpus import resolve_tokenizer_path
from wattledger.llm.token_counts import SPLIT_PATTERN, read_vocabulary


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else (content or "").encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def rows(sample):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
        (queries.warc_round_trip, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_dedup", "warc_round_trip"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        assert row_multiset(query(spark, sample)) == Counter(
            conn.sql(statement).fetchall()
        )


def test_source_mixture_shares_match_grid_search(spark, sample):
    sizes = Counter()
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        sizes[row["source"]] += len(split_words(row["text"]))
    expected = pytest.approx(test_mixing.reference_weights(sizes), abs=1e-3)
    assert (
        test_mixing.get_sampled_shares(queries.source_mixture(spark, sample))
        == expected
    )


def test_token_counts_ingests_each_input_directory_once(spark, sample, tmp_path):
    expected = Counter()
    for vocabulary in (
        read_vocabulary(resolve_tokenizer_path(name)) for name in queries.VOCABULARIES
    ):
        encode = tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        ).encode
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
            expected[row["source"], row["lang"], vocabulary.version] += len(
                encode(row["text"] or "")
            )
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_counts(spark, str(tmp_path), tmp_path / "totals").isEmpty()
    for _ in range(2):
        totals_df = queries.token_counts(spark, sample, tmp_path / "totals")
        assert {row[:3]: row.n_tokens for row in totals_df.collect()} == expected


def test_line_dedup_matches_reference(spark, sample, rows):
    expected = [
        (doc_id, *counts, sha256(text))
        for doc_id, text, *counts in test_line_dedup.reference_line_dedup(rows)
    ]
    assert row_multiset(queries.line_dedup(spark, sample)) == Counter(expected)


def test_substring_dedup_matches_reference(spark, sample, rows):
    cleaned_rows = test_substring_dedup.reference_substring_dedup(rows, 50)
    expected = [
        (doc_id, n_words, len(removed), sha256(text))
        for doc_id, n_words, removed, text in cleaned_rows
    ]
    assert row_multiset(queries.substring_dedup(spark, sample)) == Counter(expected)


def test_jaccard_join_matches_reference_components(spark, sample, rows):
    components = test_jaccard.reference_components(rows, 4, 85)
    expected = [
        (doc_id, len(test_jaccard.shingles(text, 4)), min(component)[0])
        for component in components
        for doc_id, text in component
    ]
    assert row_multiset(queries.jaccard_join(spark, sample)) == Counter(expected)


def test_minhash_dedup_matches_reference_components(spark, sample, rows):
    canonical_ids = {
        row: min(component)[0]
        for component in test_jaccard.reference_components(rows, 2, 80)
        for row in component
    }
    expected = [
        (
            doc_id,
            len(test_jaccard.shingles(text, 2)),
            canonical_id,
            doc_id == canonical_id,
        )
        for (doc_id, text), canonical_id in canonical_ids.items()
    ]
    assert row_multiset(queries.minhash_dedup(spark, sample)) == Counter(expected)


def test_top_collocations_match_reference(spark, sample):
    texts = [
        (row["lang"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    expected = Counter(
        test_collocations.rank_per_language(
            test_collocations.reference_collocations(texts), 2000
        )
    )
    assert (
        expected
        and row_multiset(queries.phrase_collocations(spark, sample)) == expected
    )


def test_quality_rules_agree_with_labels(spark, sample, rows):
    quality_df = queries.quality_rules(spark, sample)
    assert row_multiset(quality_df, *test_quality.BASE_COLUMNS) == Counter(
        test_quality.reference_quality_metrics(*row) for row in rows
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    confusion_matrix = row_multiset(labelled_df, "quality", "kept")
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    predictions = queries.language_id(spark, sample).join(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id"
    )
    predictions = predictions.select(
        "doc_id", "held_out", "lang", "lang_pred"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [row.lang == row.lang_pred for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_sentencepiece_round_trip(spark, sample, rows):
    processor = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path(queries.PIECE_MODEL)), add_bos=True, add_eos=True
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = processor.encode(text or "")
        expected[
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(processor.decode(ids)),
        ] += 1
    assert row_multiset(queries.sentencepiece_round_trip(spark, sample)) == expected
