"""Covering LSH join keys: two bitmaps within a given Hamming distance are guaranteed to share a key.

Bits are assigned round-robin to enough parts that at least one part differs in at most three bits. Each bit has a 4-bit
label, and each of a part's 15 masks selects the bits whose label, ANDed with the mask's number, has odd parity. Three
labels cannot span four dimensions, so at least one mask excludes all three differing bits. See Pagh,
"Locality-sensitive hashing without false negatives" (SODA 2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, call_function, lit

from wattledger.llm.arrays import sizes_to_offsets, mix_hash64
from wattledger.llm.odd_sketches import SKETCH_BITS

# With more parts, a mask selects fewer than 16 bits and unrelated bitmaps start to collide.
MAX_PARTS = SKETCH_BITS // 32

_LABEL_BITS = 4
_MASKS_PER_PART = 2**_LABEL_BITS - 1


def min_parts_for_distance(distance: Column) -> Column:
    """Return the minimum number of parts that guarantees a shared key up to the given Hamming distance."""
    return call_function("div", distance, lit(_LABEL_BITS)) + 1


def covering_keys(bitmap_col: str, num_parts_col: str) -> Column:
    """Return the array of join keys for a bitmap split into the given number of parts."""

    @arrow_udf("array<long>")
    def compute_keys(bitmaps: pa.Array, part_counts: pa.Array) -> pa.Array:
        words = (
            bitmaps.flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_BITS // 64)
        )
        part_counts = part_counts.to_numpy()
        offsets = sizes_to_offsets(part_counts * _MASKS_PER_PART)
        keys = np.empty(offsets[-1], np.uint64)
        for num_parts in np.unique(part_counts).tolist():
            row_indices = np.flatnonzero(part_counts == num_parts)
            keys[
                offsets[row_indices, None] + np.arange(num_parts * _MASKS_PER_PART)
            ] = masked_hashes(words[row_indices], num_parts)
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64))

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time to filter out empty arrays.
    return compute_keys.asNondeterministic()(bitmap_col, num_parts_col)


def masked_hashes(bitmaps: np.ndarray, num_parts: int) -> np.ndarray:
    """Hash each mask's index together with the bits it selects, returning an array of shape (bitmap, mask)."""
    bit_indices = np.arange(SKETCH_BITS)
    labels = np.arange(1, _MASKS_PER_PART + 1)
    has_odd_parity = (
        np.bitwise_count(
            labels[bit_indices // num_parts % _MASKS_PER_PART] & labels[:, None]
        )
        % 2
        == 1
    )
    is_selected = (
        bit_indices % num_parts == np.arange(num_parts)[:, None, None]
    ) & has_odd_parity
    masks = np.packbits(
        is_selected.reshape(-1, SKETCH_BITS), axis=1, bitorder="little"
    ).view(np.uint64)
    hashes = mix_hash64(np.arange(len(masks), dtype=np.uint64) | num_parts << 32)
    for words, mask in zip(bitmaps.T, masks.T):
        hashes = mix_hash64(hashes + (words[:, None] & mask))
    return hashes
