"""Test that bitmaps within a small Hamming distance always share a covering key and unrelated bitmaps do not."""

from itertools import combinations

import numpy as np
import pytest

from wattledger.llm.covering import MAX_PARTS, masked_hashes
from wattledger.llm.odd_sketches import SKETCH_BITS


def count_shared_keys(bitmap, other_bitmaps, parts):
    keys = masked_hashes(
        np.packbits([bitmap, *other_bitmaps], axis=1, bitorder="little").view(
            np.uint64
        ),
        parts,
    )
    return (keys[1:] == keys[0]).sum(axis=1)


@pytest.mark.parametrize("parts", [1, 8, 11, MAX_PARTS])
def test_three_bit_flips_in_one_part_preserve_a_key_regardless_of_other_parts(parts):
    bitmap = np.random.default_rng(parts).random(SKETCH_BITS) < 0.5
    part_indices = np.arange(parts - 1, SKETCH_BITS, parts)
    triples = np.array(list(combinations(part_indices[:32], 3)))
    flip_masks = np.ones((len(triples), SKETCH_BITS), bool)
    flip_masks[:, part_indices] = False
    np.put_along_axis(flip_masks, triples, True, axis=1)
    assert count_shared_keys(bitmap, bitmap ^ flip_masks, parts).all()


def test_unrelated_bitmaps_share_no_key():
    bitmaps = np.random.default_rng(1).random((500, SKETCH_BITS)) < 0.5
    assert not count_shared_keys(bitmaps[0], bitmaps[1:], 8).any()
