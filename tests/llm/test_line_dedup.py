"""Test line deduplication against an in-memory map from each line to the smallest id containing it."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_documents_df,
    random_text,
    rank,
    with_edge_case_rows,
)
from wattledger.llm.blocks import partition_into_blocks
from wattledger.llm.line_dedup import (
    confirm_duplicate_lines,
    remove_repeated_lines,
    find_candidate_lines,
)


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    min_id_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for line in (text or "").split("\n"):
            min_id_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_id_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, None if text is None else "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines)


def corpus():
    rng = random.Random(2)
    shared_lines = [random_text(rng, 4) for _ in range(20)]
    shared_lines += [
        "",
        "123456789",
        "1234567890",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "  1234567890",
    ]
    transforms = [
        str,
        str.upper,
        " {}\r".format,
        "\t\x0b{}".format,
        lambda line: random_text(rng, 5),
    ]
    texts = [
        "\n".join(
            rng.choice(transforms)(rng.choice(shared_lines))
            for _ in range(rng.randint(1, 9))
        )
        for _ in range(80)
    ]
    return with_edge_case_rows(
        [
            *texts,
            "\n".join([*(random_text(rng, 3) for _ in range(30_000)), *shared_lines]),
        ]
    )


@pytest.mark.parametrize(
    "bits_per_line, block_bytes", [(16, 1500), (0.001, 1500), (16, 1 << 23)]
)
def test_keeps_lines_only_in_first_document_regardless_of_filter_saturation(
    spark, bits_per_line, block_bytes
):
    rows = corpus()
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, rows),
        bits_per_line=bits_per_line,
        block_bytes=block_bytes,
    )
    assert row_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(reference_line_dedup(rows))


def test_first_document_keeps_internal_duplicates_and_later_document_can_be_emptied(
    spark,
):
    rows = [
        (2, "A line to repeat\n a line to repeat "),
        (1, "a line to repeat\na line to repeat\n"),
    ]
    deduped_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert row_multiset(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == {
        (1, rows[1][1], 3, 0): 1,
        (2, "", 2, 2): 1,
    }


def test_candidates_have_few_false_positives_and_list_hot_line_once_per_block(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            "\n".join(["in every document", *(random_text(rng, 5) for _ in range(20))]),
        )
        for doc_id in range(300)
    ]
    blocks = partition_into_blocks(create_documents_df(spark, rows), 20_000)
    candidates = row_multiset(find_candidate_lines(blocks, 10, 16), "key")
    assert candidates.pop(("in every document",)) == blocks.count
    assert len(candidates) < 0.03 * 300 * 20


def test_hot_line_is_partially_aggregated_before_shuffle(spark):
    rows = [(block, 0, "the same footer", 100 - block) for block in range(50)]
    rows += [
        (0, 1, "a false alarm", 7),
        (1, 1, "under one id only", 3),
        (2, 1, "under one id only", 3),
    ]
    duplicates_df = confirm_duplicate_lines(
        spark.createDataFrame(rows, "block long, slot long, key string, rank long")
    )
    assert row_multiset(duplicates_df) == {(block, 0, 51): 1 for block in range(49)}
    plan = duplicates_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan
