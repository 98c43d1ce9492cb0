"""MinHash signatures, LSH band keys and odd sketches.

An odd sketch is a bitmap in which each item flips one bit; see Mitzenmacher, Pagh and Pham, "Efficient estimation for
high similarities using odd sketches" (WWW 2014). Shared items cancel out in the XOR of two sketches, so the result
encodes only the symmetric difference, and the estimate becomes more accurate as similarity increases.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, col, greatest, lit, log

from wattledger.llm.arrays import find_run_starts, mix_hash64

SKETCH_BITS = 1024
# Sized so that a chunk of hashes stays in the CPU cache while all permutations are applied.
_CHUNK_ITEMS = 1 << 17


def build_odd_sketches(
    hashes: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build each set's odd sketch as a row of 64-bit words, given the hash and set id of every item."""
    bits = (hashes % SKETCH_BITS).astype(np.int64)
    words = np.zeros((n_sets, SKETCH_BITS // 64), np.int64)
    np.bitwise_xor.at(
        words.ravel(),
        (set_ids * words.shape[1] + (bits >> 6)).ravel(),
        (1 << (bits & 63)).ravel(),
    )
    return words


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the popcount of the XOR of two sketches, a lower bound on the size of the sets' symmetric difference."""
    xor_words = [
        col(left_col)[i].bitwiseXOR(col(right_col)[i]) for i in range(SKETCH_BITS // 64)
    ]
    return sum(map(bit_count, xor_words))


@dataclass(frozen=True)
class MinHasher:
    """Computes signatures of ``bands * rows`` independent MinHash values. Sets that share a band are candidates."""

    bands: int = 72
    rows: int = 7
    seed: int = 0

    @property
    def samples(self) -> int:
        """The number of permutations."""
        return self.bands * self.rows

    def sketch(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH band keys and the odd sketch of its signature. Empty sets get zeros."""
        band_keys = np.zeros((len(offsets) - 1, self.bands), np.uint64)
        sketches = np.zeros((len(band_keys), SKETCH_BITS // 64), np.int64)
        non_empty = np.flatnonzero(np.diff(offsets))
        chunk_ids = (offsets[non_empty] + np.arange(len(non_empty)) * self.samples) // (
            2 * _CHUNK_ITEMS
        )
        for start, end in pairwise([*find_run_starts(chunk_ids), len(non_empty)]):
            set_ids = non_empty[start:end]
            signatures = self._sample(
                hashes[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]],
                offsets[set_ids] - offsets[set_ids[0]],
            )
            band_keys[set_ids] = (
                signatures.reshape(self.bands, self.rows, -1).sum(axis=1).T
            )
            sketches[set_ids] = build_odd_sketches(
                signatures, np.arange(len(set_ids)), len(set_ids)
            )
        return band_keys.view(np.int64), sketches

    def similarity(self, distance: Column) -> Column:
        """Estimate Jaccard similarity from the Hamming distance of two sketches. Uncorrelated sketches give 0."""
        estimated_flips = -SKETCH_BITS / 2 * log(1 - 2 * distance / SKETCH_BITS)
        return greatest(1 - estimated_flips / (2 * self.samples), lit(0.0))

    def greatest_distance(self, similarity: float, false_negative_rate: float) -> int:
        """Return the Hamming distance exceeded with probability at most ``false_negative_rate`` at this similarity.

        Each MinHash value matches with probability ``similarity``, and otherwise flips two random bits of the XOR.
        """
        set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            pmf = similarity * pmf + (1 - similarity) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return int(np.flatnonzero(np.cumsum(pmf[::-1])[::-1] > false_negative_rate)[-1])

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no band (the LSH false negative rate)."""
        return (1 - similarity**self.rows) ** self.bands

    def _sample(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the signature matrix (permutations by sets), hashing each minimum with its permutation number."""
        # The inputs are already hashed, so multiplying by an odd number is a sufficient permutation.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.samples, dtype=np.uint32
            )
            | 1
        )
        hashes = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes)
        min_hashes = np.empty((self.samples, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        return mix_hash64(
            np.arange(1, self.samples + 1, dtype=np.uint64)[:, None] << 32 | min_hashes
        )
