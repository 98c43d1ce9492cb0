"""Bloom-style pre-filtering that separates a few candidate rows from the rest without shuffling either."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
    xxhash64,
)

# Bitmap size in 64-bit words, which caps the broadcast size regardless of the number of keys.
SIEVE_WORDS = 1 << 19

_HASH = "sieve-hash"
_WORD = "sieve-word"
_BITS = "sieve-bits"


class Sieve:
    """A fixed-size Bloom filter over ``columns`` that uses one hash function, so each key sets one bit.

    There are no false negatives. The false positive rate equals the fraction of bits set: 3% for a million keys. A
    fuller filter is therefore less selective but still correct. Keys are hashed, so the filtered rows must have the
    same key types.
    """

    def __init__(self, columns: Sequence[str], hashes_df: DataFrame):
        self._columns = columns
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), _bit_index(col(_HASH))
        )
        self._words = broadcast(
            hashes_df.groupBy(_word_index(col(_HASH)).alias(_WORD)).agg(
                bit_or(bit_mask).alias(_BITS)
            )
        )

    @staticmethod
    def of(keys: DataFrame) -> "Sieve":
        """Build a filter for rows that match a row of ``keys`` on all of its columns, including nulls."""
        return Sieve(keys.columns, keys.select(xxhash64(*keys.columns).alias(_HASH)))

    @staticmethod
    def of_repeats(keys: DataFrame) -> "Sieve":
        """Build a filter for the duplicate rows of ``keys``. Only their hashes are shuffled."""
        hash_counts_df = keys.groupBy(xxhash64(*keys.columns).alias(_HASH)).count()
        return Sieve(keys.columns, hash_counts_df.filter(col("count") > 1))

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Rows with equal keys always get the same result."""
        return self._sift(rows, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(rows, "left_anti")

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(*self._columns)
        return rows.join(
            self._words,
            (_word_index(key_hash) == col(_WORD))
            & (getbit(_BITS, _bit_index(key_hash)) == 1),
            how,
        )


def _word_index(key_hash: Column) -> Column:
    return shiftright(key_hash, 6).bitwiseAND(SIEVE_WORDS - 1)


def _bit_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(63).cast("int")
