"""Line-level deduplication across documents, prefiltered with two Bloom filters.

The seen-once filter holds the bits set at least once, and the seen-twice filter those set at least twice. A line whose
bits are all in the seen-twice filter is a candidate. Only candidates are shuffled as text, to confirm the duplicate
exactly and find the first document containing it. A false positive costs one extra row and does not affect the result.

The filters grow with the corpus and are never materialized on one node. All bits of a line fall in one 32-bit word.
Each block builds only the words it touches, filter shards are merged in parallel, and the merged words are sent back.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, split

from wattledger.functions import alias_columns
from wattledger.llm.arrays import (
    sizes_to_offsets,
    hash_strings,
    offsets_to_group_ids,
    to_text_array,
    mix_hash64,
)
from wattledger.llm.blocks import DocumentBlocks, partition_into_blocks
from wattledger.llm.corpus import MAX_RANK, unpack_columns, store, text_or_empty
from wattledger.llm.tallies import MESSAGE_SCHEMA, Entries, DistributedAggregator
from wattledger.operators.joins import skew_aware_join

_BITS_SET_PER_LINE = 4
# Chosen so that merging one filter shard takes no more memory than processing one block.
_BLOCK_BYTES_PER_SLICE_WORD = 32


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    bits_per_line: float = 16,
    block_bytes: int | None = None,
) -> DataFrame:
    """Drop each line whose key also occurs in a document with a smaller id.

    Texts are split on line feeds; a null or empty text counts as one empty line. A line's key is the line with
    surrounding whitespace trimmed and A-Z lowercased. Lines with a key shorter than ``min_chars`` are always kept, as
    are duplicates within the first document or across rows that share its id.

    ``text`` is replaced by the remaining lines, or an empty string if none remain; null stays null. Adds ``n_lines``
    (before removal) and ``n_dropped``. ``bits_per_line`` sizes each filter; the default gives a false positive rate of
    about 1% on unique lines. Like ``block_bytes``, it affects only performance.
    """
    blocks = partition_into_blocks(docs, block_bytes)
    duplicates = confirm_duplicate_lines(
        store(find_candidate_lines(blocks, min_chars, bits_per_line), "suspects")
    )

    def deduplicate_block(block: pa.Table, block_duplicates: pa.Table) -> dict:
        lines = _BlockLines(block, min_chars)
        lines.first_ranks[block_duplicates["slot"].to_numpy()] = block_duplicates[
            "first_rank"
        ].to_numpy()
        keep_mask = ~lines.is_long[lines.slots] | (
            lines.ranks == lines.first_ranks[lines.slots]
        )
        kept_offsets = sizes_to_offsets(keep_mask)[lines.bounds]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(kept_offsets, lines.texts.filter(keep_mask)), "\n"
        )
        return {
            "text": pc.if_else(block["text"].is_valid(), texts, None),
            "n_lines": np.diff(lines.bounds),
            "n_dropped": np.diff(lines.bounds - kept_offsets),
        }

    cleaned = blocks.visit(
        deduplicate_block,
        "text string, n_lines long, n_dropped long",
        duplicates,
        carried=True,
    )
    return unpack_columns(cleaned, docs, n_lines="n_lines", n_dropped="n_dropped")


def find_candidate_lines(
    blocks: DocumentBlocks, min_chars: int, bits_per_line: float
) -> DataFrame:
    """Return each ``key`` per ``block`` that matches the seen-twice filter, with its ``slot`` and minimum ``rank``."""
    n_lines = blocks.rows.agg(F.sum(size(split(text_or_empty(), "\n")))).first()[0] or 1
    n_words = math.ceil(n_lines * bits_per_line / 32)
    n_shards = math.ceil(n_words * _BLOCK_BYTES_PER_SLICE_WORD / blocks.size)
    words_per_shard = math.ceil(n_words / n_shards)
    aggregator = DistributedAggregator(
        n_shards, blocks.fanout, np.uint32, np.uint64, _merge_bloom_filters
    )

    def build_filters(block: pa.Table) -> dict:
        return aggregator.post(
            block,
            _BlockLines(block, min_chars).filter_words(aggregator, words_per_shard),
        )

    def probe_filters(block: pa.Table, merged: pa.Table) -> dict:
        lines = _BlockLines(block, min_chars)
        local_words = lines.filter_words(aggregator, words_per_shard)
        bits = local_words.values & 0xFFFFFFFF
        seen_twice = aggregator.totals(local_words, merged) >> 32
        slots = np.flatnonzero(lines.is_long)[bits & seen_twice == bits]
        block_ids = pa.repeat(block["block"][0], len(slots))
        return {
            "block": block_ids,
            "slot": slots,
            "key": lines.keys.take(slots),
            "rank": lines.first_ranks[slots],
        }

    merged_words = aggregator.replies(blocks.visit(build_filters, MESSAGE_SCHEMA))
    return blocks.visit(
        probe_filters, "block long, slot long, key string, rank long", merged_words
    )


def confirm_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return the ``block``, ``slot`` and ``first_rank`` of candidates whose exact key occurs earlier in another block.

    A line that occurs in every document has a row in every block. Those rows are aggregated map-side before the
    shuffle, and Spark splits the join on skewed keys, so no single task has to process them all.
    """
    rank_ranges = candidates.groupBy("key").agg(
        *alias_columns(first_rank=F.min("rank"), last_rank=F.max("rank"))
    )
    duplicate_keys = rank_ranges.filter(col("first_rank") < col("last_rank")).drop(
        "last_rank"
    )
    duplicates = skew_aware_join(candidates, duplicate_keys, ["key"], "inner").filter(
        col("first_rank") < col("rank")
    )
    return duplicates.select("block", "slot", "first_rank")


class _BlockLines:
    """The dictionary-encoded lines of a block. A line's slot is its index into the block's distinct keys."""

    def __init__(self, block: pa.Table, min_chars: int):
        lines = pc.split_pattern(to_text_array(block["text"]), "\n")
        self.texts = lines.flatten()
        self.bounds = lines.offsets.to_numpy().astype(np.int64)
        self.ranks = block["rank"].to_numpy()[offsets_to_group_ids(self.bounds)]
        encoded = pc.ascii_lower(
            pc.ascii_trim_whitespace(self.texts)
        ).dictionary_encode()
        self.keys = encoded.dictionary
        self.slots = encoded.indices.to_numpy()
        self.is_long = pc.utf8_length(self.keys).to_numpy() >= min_chars
        self.first_ranks = np.full(len(self.keys), MAX_RANK)
        np.minimum.at(self.first_ranks, self.slots, self.ranks)

    def filter_words(
        self, aggregator: DistributedAggregator, words_per_shard: int
    ) -> Entries:
        """Return the Bloom filter words of each long key: seen-once in the low 32 bits, seen-twice in the high 32."""
        in_multiple_docs = np.zeros(len(self.keys), bool)
        in_multiple_docs[self.slots[self.ranks > self.first_ranks[self.slots]]] = True
        hashes = hash_strings(self.keys.filter(self.is_long))
        bit_hashes = mix_hash64(hashes)
        seen_once = np.zeros_like(hashes)
        for i in range(_BITS_SET_PER_LINE):
            seen_once |= np.uint64(1) << (bit_hashes >> 5 * i & 31)
        seen_twice = seen_once * in_multiple_docs[self.is_long]
        return aggregator.entries(
            hashes,
            seen_twice << 32 | seen_once,
            tags=(hashes & 0xFFFFFFFF) % words_per_shard,
        )


def _merge_bloom_filters(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge partial filters. A bit is seen twice if any partial saw it twice or at least two saw it once."""
    merged = np.bitwise_or.reduceat(words, starts)
    for bit in range(32):
        merged |= (np.add.reduceat(words >> bit & 1, starts) > 1).astype(
            np.uint64
        ) << 32 + bit
    return merged
