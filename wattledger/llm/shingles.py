"""Word shingle sets for all documents, sorted in a global order that is range-partitioned into fragments.

Each shingle has an integer sort key: the upper bits are the log2 of its document frequency, so rare shingles sort
first, and the remaining bits come from its hash. A fragment is a range of sort keys with the same leading bits, and
a segment is the part of a set that falls in one fragment.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wattledger.llm.arrays import (
    sizes_to_offsets,
    from_rows,
    hash_windows,
    hash_words,
    offsets_to_group_ids,
    to_text_array,
    find_run_starts,
    valid_window_mask,
)
from wattledger.llm.blocks import DocumentBlocks
from wattledger.llm.corpus import store
from wattledger.llm.odd_sketches import build_odd_sketches
from wattledger.llm.tallies import MESSAGE_SCHEMA, DistributedAggregator, add_counts

_HASH_BITS = 58
# Four fragments per document frequency bucket.
FRAGMENT_SHIFT = _HASH_BITS - 2
SHINGLE_SET_SCHEMA = "block long, serial long, rank long, size long, fingerprint binary"


def build_shingle_sets(
    blocks: DocumentBlocks, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row per document with its shingle set's ``size``, 128-bit ``fingerprint`` and ``segments``.

    Shingles unique to one document cannot contribute to an overlap and are omitted from the segments. A set whose
    fraction of shared shingles is below ``threshold`` cannot match, so it gets no segments and all-zero ``parities``.
    """
    aggregator = DistributedAggregator(
        blocks.count, blocks.fanout, np.uint32, np.uint32, add_counts
    )

    def emit_shingle_counts(block: pa.Table) -> dict:
        return aggregator.post(
            block, aggregator.entries(distinct_shingles(block, width)[0], 1)
        )

    def build_block_sets(block: pa.Table, replies: pa.Table) -> dict:
        shingles, offsets = distinct_shingles(block, width)
        doc_freq = aggregator.totals(aggregator.entries(shingles, 1), replies)
        sizes = np.diff(offsets)
        n_shared = np.diff(sizes_to_offsets(doc_freq > 1)[offsets])
        doc_indices = offsets_to_group_ids(offsets)
        can_match = n_shared * threshold.denominator >= sizes * threshold.numerator
        keep_mask = (doc_freq > 1) & can_match[doc_indices]
        log_doc_freq = np.frexp(doc_freq[keep_mask])[1].astype(np.uint64) - 1
        sort_keys = (
            log_doc_freq << _HASH_BITS | shingles[keep_mask] >> 64 - _HASH_BITS
        ).view(np.int64)
        return {
            **{name: block[name] for name in ("block", "serial", "rank")},
            "size": sizes,
            "fingerprint": compute_fingerprints(shingles, offsets),
            "segments": _segments(doc_indices[keep_mask], sort_keys, len(block)),
            "parities": from_rows(
                build_odd_sketches(
                    shingles[can_match[doc_indices]],
                    doc_indices[can_match[doc_indices]],
                    len(block),
                )
            ),
        }

    replies = aggregator.replies(blocks.visit(emit_shingle_counts, MESSAGE_SCHEMA))
    schema = f"{SHINGLE_SET_SCHEMA}, segments array<array<long>>, parities array<long>"
    return store(blocks.visit(build_block_sets, schema, replies, carried=True), "sets")


def distinct_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each document's distinct shingles, and the per-document offsets."""
    words, offsets = hash_words(pc.ascii_lower(to_text_array(block["text"])))
    n_words = np.diff(offsets)
    # Pad non-empty texts shorter than ``width`` so that they form one full shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    offsets = sizes_to_offsets(n_words + padding)
    valid_mask = valid_window_mask(offsets, width)
    unique_hashes, codes = np.unique(
        hash_windows(words, width)[valid_mask], return_inverse=True
    )
    doc_shingle_keys = np.sort(offsets_to_group_ids(offsets)[valid_mask] << 32 | codes)
    doc_shingle_keys = doc_shingle_keys[find_run_starts(doc_shingle_keys)]
    return unique_hashes[doc_shingle_keys & 0xFFFFFFFF], np.searchsorted(
        doc_shingle_keys >> 32, np.arange(len(offsets))
    )


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit hash of each document's shingle set."""
    return [
        xxhash.xxh3_128_digest(doc_shingles)
        for doc_shingles in np.split(shingles, offsets[1:-1])
    ]


def _segments(
    doc_indices: np.ndarray, sort_keys: np.ndarray, n_documents: int
) -> pa.Array:
    sort_keys = sort_keys[np.lexsort((sort_keys, doc_indices))]
    starts = find_run_starts(doc_indices, sort_keys >> FRAGMENT_SHIFT)
    segments = pa.ListArray.from_arrays(np.append(starts, len(sort_keys)), sort_keys)
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices[starts], np.arange(n_documents + 1)), segments
    )
