"""Test exact deduplication against an in-memory grouping by normalized text."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, md5

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    random_text,
    rank,
    with_edge_case_rows,
)
from wattledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

LONG_TEXT = random_text(random.Random(1), 200_000)
ROWS = with_edge_case_rows(
    [
        "a b",
        "a  b",
        "a\t\n b",
        "a\nb",
        " a b",
        "A b",
        "b a",
        LONG_TEXT,
        LONG_TEXT,
        f"{LONG_TEXT}!",
        *["hot copy"] * 40,
    ]
)


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def group_ids_by_text():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normalize_whitespace(text)].append(doc_id)
    return groups


@pytest.mark.parametrize(
    "content_hash", [md5, lambda text: length(text) % 2], ids=["md5", "colliding"]
)
def test_marks_each_row_with_min_id_of_its_duplicate_group(spark, content_hash):
    expected = Counter(
        (doc_id, text, min(ids, key=rank), len(ids), doc_id == min(ids, key=rank))
        for text, ids in group_ids_by_text().items()
        for doc_id in ids
    )
    marked_df = mark_exact_duplicates(create_documents_df(spark, ROWS), content_hash)
    assert (
        row_multiset(
            marked_df, "doc_id", "normalized_text", "keep_id", "group_size", "kept"
        )
        == expected
    )


def test_drop_keeps_one_row_per_text_even_with_tied_ids(spark):
    deduped_rows = drop_exact_duplicates(create_documents_df(spark, ROWS)).collect()
    expected = Counter(
        (min(ids, key=rank), text) for text, ids in group_ids_by_text().items()
    )
    assert (
        Counter((row.doc_id, normalize_whitespace(row.text)) for row in deduped_rows)
        == expected
    )


def test_keep_id_is_null_when_all_group_ids_are_null(spark):
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, [(None, "x"), (None, "x")])
    )
    assert row_multiset(marked_df, "keep_id", "group_size", "kept") == {
        (None, 2, True): 2
    }
