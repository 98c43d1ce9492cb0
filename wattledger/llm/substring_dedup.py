"""Substring deduplication: remove passages that occur in an earlier document, found by doubling the window length.

A window of words can only be a duplicate if both its halves are. The first level counts all short windows in the
corpus. Only the duplicated ones are extended to twice the length and counted again, until no candidates remain or the
target length is reached. Longer duplicates need no further level, because windows of the target length cover them.

The counting levels use short hashes, whose collisions only delay pruning a candidate. The final level determines what
is removed, and identifies a window by a 64-bit fingerprint within a bucket chosen by an independent hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    sizes_to_offsets,
    from_bytes,
    hash_windows,
    hash_words,
    offsets_to_group_ids,
    to_text_array,
    to_bytes,
    valid_window_mask,
)
from wattledger.llm.blocks import DocumentBlocks, partition_into_blocks
from wattledger.llm.corpus import unpack_columns, store
from wattledger.llm.tallies import (
    MESSAGE_SCHEMA,
    Entries,
    DistributedAggregator,
    add_counts,
    extract_memo,
)

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<first_word: long, n_words: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 13,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also occurs in a document with a smaller id.

    Words are compared without normalization, and all windows are evaluated against the original input. Matching words
    and their trailing whitespace are removed from ``text``; other formatting and nulls are preserved. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed_spans``, whose ``first_word`` is zero-based. Duplicates within one
    document, or between rows with the same id or null ids, are kept. ``first_length`` and ``block_bytes`` affect only
    performance.
    """
    if min(window, first_length) < 1:
        raise ValueError("Windows must hold at least one word")
    blocks = partition_into_blocks(docs, block_bytes)
    level = _Level(min(first_length, window), window, blocks)
    replies = store(
        level.tally.replies(blocks.visit(level.post_all, MESSAGE_SCHEMA)), "windows"
    )
    while not level.decides and not replies.isEmpty():
        previous_level = level
        level = _Level(min(2 * level.length, window), window, blocks)
        messages = blocks.visit(
            partial(level.post_extensions, previous_level), MESSAGE_SCHEMA, replies
        )
        replies = store(level.tally.replies(messages), "windows")
    deduplicated = blocks.visit(
        partial(_deduplicate_block, level), _RESULT_SCHEMA, replies, carried=True
    )
    return unpack_columns(
        deduplicated,
        docs,
        n_words="n_words",
        n_removed="n_removed",
        removed_spans="spans",
    )


class _BlockWords:
    """The words of a block, indexed consecutively across its documents."""

    def __init__(self, block: pa.Table):
        self.block = block
        self.texts = to_text_array(block["text"])
        self.hashes, self.bounds = hash_words(self.texts)

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank of the document containing each word position. Positions must be sorted ascending."""
        return self.block["rank"].to_numpy()[
            offsets_to_group_ids(np.searchsorted(positions, self.bounds))
        ]


class _Level:
    """One pass over windows of a given length.

    Intermediate levels count occurrences; the final level finds the minimum document rank for each window.
    """

    def __init__(self, length: int, window: int, blocks: DocumentBlocks):
        self.length = length
        self.decides = length == window
        if self.decides:
            self.tally = DistributedAggregator(
                blocks.count, blocks.fanout, np.uint64, np.int64, np.minimum.reduceat
            )
        else:
            self.tally = DistributedAggregator(
                blocks.count, blocks.fanout, np.uint32, np.uint8, add_counts
            )

    def post_all(self, block: pa.Table) -> dict:
        """Emit every window in a block as a candidate."""
        words = _BlockWords(block)
        return self._post(words, valid_window_mask(words.bounds, self.length))

    def post_extensions(
        self, previous_level: "_Level", block: pa.Table, replies: pa.Table
    ) -> dict:
        """Emit the windows whose prefix and suffix were both duplicates at the previous level."""
        if not len(replies):
            return {}
        words = _BlockWords(block)
        half_matches = previous_level.survivors(words, replies)
        both_halves_match = half_matches & np.roll(
            half_matches, previous_level.length - self.length
        )
        return self._post(
            words, both_halves_match & valid_window_mask(words.bounds, self.length)
        )

    def survivors(self, words: _BlockWords, replies: pa.Table) -> np.ndarray:
        """Return a mask of the start positions of duplicate candidates.

        At the final level, a candidate is a duplicate only if it occurs in an earlier document.
        """
        candidates = np.flatnonzero(
            np.unpackbits(np.frombuffer(extract_memo(replies), np.uint8))
        )
        entries = self._entries(words, candidates)
        totals = self.tally.totals(entries, replies)
        is_duplicate = np.zeros(len(words.hashes), bool)
        is_duplicate[candidates] = (
            totals < entries.values if self.decides else totals > 1
        )
        return is_duplicate

    def _post(self, words: _BlockWords, is_candidate: np.ndarray) -> dict:
        if not is_candidate.any():
            return {}
        entries = self._entries(words, np.flatnonzero(is_candidate))
        return self.tally.post(
            words.block, entries, memo=np.packbits(is_candidate).tobytes()
        )

    def _entries(self, words: _BlockWords, starts: np.ndarray) -> Entries:
        hashes = hash_windows(words.hashes, self.length)[starts]
        if not self.decides:
            return self.tally.entries(hashes, 1)
        return self.tally.entries(
            hashes,
            words.ranks(starts),
            hash_windows(words.hashes, self.length, seed=1)[starts],
        )


def _deduplicate_block(level: _Level, block: pa.Table, replies: pa.Table) -> dict:
    words = _BlockWords(block)
    match_cumsum = sizes_to_offsets(level.survivors(words, replies))
    is_removed = (
        match_cumsum[1:]
        > match_cumsum[np.maximum(np.arange(1, len(match_cumsum)) - level.length, 0)]
    )

    is_doc_start = np.zeros(len(is_removed) + 1, bool)
    is_doc_start[words.bounds] = True
    starts = np.flatnonzero(is_removed & (is_doc_start[:-1] | ~np.roll(is_removed, 1)))
    stops = (
        np.flatnonzero(is_removed & (is_doc_start[1:] | ~np.roll(is_removed, -1))) + 1
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    first_words = starts - words.bounds[offsets_to_group_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [pa.array(first_words), pa.array(stops - starts)], ["first_word", "n_words"]
    )
    return {
        "text": pc.if_else(
            block["text"].is_valid(),
            _remove_spans(words.texts, starts, stops, span_offsets),
            None,
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
    }


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, stops: np.ndarray, span_offsets: np.ndarray
) -> pa.Array:
    """Remove each span of words from its text, up to the next word or the end of the text."""
    data, offsets = to_bytes(texts)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    follows_boundary = np.insert(is_space, 0, True)
    follows_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    byte_starts = word_starts[starts]
    byte_ends = np.minimum(
        word_starts[stops], offsets[offsets_to_group_ids(span_offsets) + 1]
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return from_bytes(
        data[keep_mask],
        offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
        pa.string(),
    )
