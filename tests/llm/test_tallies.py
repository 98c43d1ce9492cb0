"""Tests comparing corpus-wide counts, routed to reducers directly or through relays, with a local count."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    random_text,
    with_edge_case_rows,
    split_words,
)
from wattledger.llm.arrays import hash_words, offsets_to_group_ids, to_text_array
from wattledger.llm.blocks import partition_into_blocks
from wattledger.llm.corpus import MAX_RANK
from wattledger.llm.tallies import (
    MESSAGE_SCHEMA,
    DistributedAggregator,
    add_counts,
    extract_memo,
)

NUM_REDUCERS = 90


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(23)
    return with_edge_case_rows(
        [f"everywhere {random_text(rng, 300, 'abcd')}" for _ in range(90)]
    )


@pytest.fixture(scope="module")
def blocks(spark, rows):
    return partition_into_blocks(create_documents_df(spark, rows), block_bytes=1500)


def build_word_messages(blocks, aggregator):
    def emit_word_counts(block):
        hashes, _ = hash_words(to_text_array(block["text"]))
        return aggregator.post(
            block, aggregator.entries(hashes, 1), memo=str(block["block"][0]).encode()
        )

    return blocks.visit(emit_word_counts, MESSAGE_SCHEMA)


@pytest.mark.parametrize("fanout", [NUM_REDUCERS, NUM_REDUCERS - 1])
def test_each_block_receives_global_counts_for_its_words(blocks, rows, fanout):
    aggregator = DistributedAggregator(
        NUM_REDUCERS, fanout, np.uint32, np.uint32, add_counts
    )

    def lookup_global_counts(block, replies):
        assert extract_memo(replies) == str(block["block"][0]).encode()
        hashes, offsets = hash_words(to_text_array(block["text"]))
        return {
            "rank": block["rank"].take(offsets_to_group_ids(offsets)),
            "count": aggregator.totals(aggregator.entries(hashes, 1), replies),
        }

    counts_df = blocks.visit(
        lookup_global_counts,
        "rank long, count long",
        aggregator.replies(build_word_messages(blocks, aggregator)),
    )
    occurrences = [
        (MAX_RANK if doc_id is None else doc_id, word)
        for doc_id, text in rows
        for word in split_words(text)
    ]
    expected_counts = Counter(word for _, word in occurrences)
    assert row_multiset(counts_df) == Counter(
        (rank, expected_counts[word]) for rank, word in occurrences
    )


def test_relayed_messages_are_bounded_balanced_and_shuffled_once(blocks):
    aggregator = DistributedAggregator(
        NUM_REDUCERS, 1, np.uint32, np.uint32, add_counts
    )
    messages_df = build_word_messages(blocks, aggregator)

    def max_messages_per(column):
        return (
            messages_df.filter("home >= 0")
            .groupBy(column)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert max_messages_per("block") == 9
    assert max_messages_per("home") < blocks.count / 4
    replies_df = aggregator.replies(messages_df)
    replies_df.collect()
    assert (
        "ReusedExchange" in replies_df._jdf.queryExecution().executedPlan().toString()
    )
