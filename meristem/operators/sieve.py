"""Bloom filter for pruning rows by key before a shuffle, with a key set of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate memory limit for the Bloom filter, which is broadcast.
MAX_BLOOM_FILTER_BYTES = 64 * 2**20

_BYTES_PER_WORD = 32
_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter over the rows of ``keys``, stored as 64-bit words. Null keys compare equal.

    There are no false negatives. Exceeding its capacity only raises the false positive rate, so
    candidates still need an exact check. ``keys`` must return the same rows on every evaluation.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_BLOOM_FILTER_BYTES):
        self._types = [field.dataType for field in keys.schema]
        self._word_count = max(max_bytes // _BYTES_PER_WORD, 1)
        word_index, mask = self._place(keys.columns)
        self._words = (
            keys.groupBy(word_index)
            .agg(F.bit_or(mask))
            .toDF("_sieve_word", "_sieve_bits")
        )

    def candidates(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all rows whose ``keys`` are in the set, plus all rows of false positive keys."""
        return self._join(df, keys, "left_semi")

    def others(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the complement of :meth:`candidates`: rows that are definitely not in the set."""
        return self._join(df, keys, "left_anti")

    def _join(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        word_index, mask = self._place(keys)
        all_bits_set = mask.bitwiseAND(F.bitwise_not("_sieve_bits")) == 0
        return df.join(
            F.broadcast(self._words),
            (F.col("_sieve_word") == word_index) & all_bits_set,
            how,
        )

    def _place(self, keys: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's word index (from the low hash bits) and bit mask (from the high bits)."""
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(dtype) for key, dtype in zip(keys, self._types))
        )
        offsets = (
            F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63)
            for n in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))
            for n in offsets
        )
        return F.pmod(key_hash, self._word_count), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )
