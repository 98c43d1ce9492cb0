"""Tests for token counts against tiktoken, and for totals under inserts, deletes, updates and retried commits."""

import random
from collections import Counter

import pytest
import tiktoken

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)
from wattledger.errors import DataQualityError
from wattledger.llm.corpus import resolve_tokenizer_path
from wattledger.llm.token_counts import (
    SPLIT_PATTERN,
    TokenTotals,
    count_tokens,
    delete_deltas,
    insert_deltas,
    read_vocabulary,
    update_deltas,
)
from wattledger.sinks.files import HadoopFiles

WEB = ("web", "en", "v1", 10, 40)
BOOK = ("books", "de", "v1", 7, 30)
UNKNOWN = (None, None, "v1", None, 0)


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
    return lambda *rows: spark.createDataFrame(rows, schema).coalesce(1)


def test_counts_match_tiktoken_on_full_texts(spark):
    rng = random.Random(18)
    edge_case_texts = [
        "".join(rng.choices(" \n\t  　\x1c\x85'sé1.à", k=60)) for _ in range(200)
    ]
    rows = with_edge_case_rows(
        [*edge_case_texts, "I'll say they've won.", random_text(rng, 50_000)]
    )
    vocabularies = [
        read_vocabulary(resolve_tokenizer_path(f"byte_bpe_{name}.tiktoken"))
        for name in ("50k", "multi_50k")
    ]
    expected = Counter()
    for vocabulary in vocabularies:
        encode = tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        ).encode
        for doc_id, text in rows:
            expected[
                doc_id,
                vocabulary.version,
                len(encode(text or "")),
                len((text or "").encode()),
            ] += 1
    counts_df = count_tokens(create_documents_df(spark, rows), vocabularies)
    assert (
        row_multiset(counts_df, "doc_id", "tokenizer_version", "n_tokens", "n_bytes")
        == expected
    )


def test_deltas_update_totals_and_commits_are_idempotent(spark, tmp_path, counts):
    totals = TokenTotals(spark, tmp_path)
    assert not row_multiset(totals.read())
    assert totals.commit(1, insert_deltas(counts(WEB, WEB, WEB, BOOK, UNKNOWN)))
    assert totals.commit(
        "a/b",
        delete_deltas(counts(BOOK)),
        update_deltas(counts(WEB), counts(("web", "en", "v2", 8, 40))),
    )
    assert totals.commit("nothing", insert_deltas(counts()))
    assert not TokenTotals(spark, tmp_path).commit(1, insert_deltas(counts(WEB)))
    expected = [
        ("web", "en", "v1", 2, 20, 80),
        ("web", "en", "v2", 1, 8, 40),
        (None, None, "v1", 1, 0, 0),
    ]
    assert row_multiset(totals.read()) == Counter(expected)


def test_interrupted_commit_can_be_retried(spark, tmp_path, counts, monkeypatch):
    totals = TokenTotals(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFiles, "create", lambda *_: 1 / 0)
        totals.commit(1, insert_deltas(counts(WEB)))
    assert not row_multiset(totals.read())
    assert totals.commit("takes its number", insert_deltas(counts(BOOK)))
    assert totals.commit(1, insert_deltas(counts(WEB)))
    assert row_multiset(totals.read(), "n_tokens") == {(10,): 1, (7,): 1}
    assert row_multiset(totals.read(commits=1), "n_tokens") == {(7,): 1}


@pytest.mark.parametrize(
    "rival_batch, is_new, n_tokens", [("other", True, 20), ("own", False, 10)]
)
def test_concurrent_commits_apply_each_batch_exactly_once(
    spark, tmp_path, counts, monkeypatch, rival_batch, is_new, n_tokens
):
    def claim_after_concurrent_commit(files, path, text):
        monkeypatch.undo()
        assert TokenTotals(spark, tmp_path).commit(
            rival_batch, insert_deltas(counts(WEB))
        )
        return files.claim(path, text)

    monkeypatch.setattr(HadoopFiles, "claim", claim_after_concurrent_commit)
    totals = TokenTotals(spark, tmp_path)
    assert totals.commit("own", insert_deltas(counts(WEB))) == is_new
    assert not totals.commit("own", insert_deltas(counts(WEB)))
    assert row_multiset(totals.read(), "n_tokens") == {(n_tokens,): 1}


def test_deleting_nonexistent_rows_raises_and_leaves_totals_unchanged(
    spark, tmp_path, counts
):
    totals = TokenTotals(spark, tmp_path)
    with pytest.raises(DataQualityError, match="never added"):
        totals.commit(1, insert_deltas(counts(WEB)), delete_deltas(counts(BOOK)))
    assert not row_multiset(totals.read())
