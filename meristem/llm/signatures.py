"""Shingle sets, b-bit MinHash signatures and multi-index hashing keys."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meristem.llm.arrays import GOLDEN_MULTIPLIER, hash_longs
from meristem.llm.words import Words

# Longer chunks are more selective, so use the longest that fits this many keys per signature.
_MAX_KEYS = 192
_LONGEST_CHUNK = 8
_SHINGLES_PER_STEP = 2_048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct word shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, is_full = words.windows(shingle_size)
    is_shingle = is_full | (np.diff(words.owners, prepend=-1) > 0)
    starts = np.searchsorted(words.owners[is_shingle], np.arange(1, len(texts)))
    for shingles in np.split(hashes[is_shingle].view(np.int64), starts):
        shingles.sort()
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a signature: ``chunks`` 64-bit words of ``chunk_symbols`` b-bit MinHashes each.

    The Hamming distance between two signatures is the number of symbols that differ. If it is at
    most ``radius``, then by the pigeonhole principle some chunk has at most ``chunk_errors``
    mismatches (Norouzi, Punjani and Fleet, 2012). That chunk matches exactly once those symbols are
    masked, so indexing every chunk under every such mask finds all pairs within the radius.
    """

    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "SignatureLayout":
        """Choose a layout whose false negative rate at ``similarity`` is at most ``miss_rate``."""
        for num_symbols in range(_LONGEST_CHUNK, 2, -1):
            for num_chunks in range(1, _MAX_KEYS // num_symbols + 1):
                if cls(num_chunks, num_symbols).miss_rate(similarity) <= miss_rate:
                    return cls(num_chunks, num_symbols)
        fallback_layouts = (cls(num_chunks, 2) for num_chunks in count(1))
        return next(
            layout
            for layout in fallback_layouts
            if layout.miss_rate(similarity) <= miss_rate
        )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def bits(self) -> int:
        """The number of bits kept from each MinHash (the b in b-bit)."""
        return min(63 // self.chunk_symbols, 16)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            math.comb(self.length, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (self.length - n)
            for n in range(self.radius + 1, self.length + 1)
        )

    def masks(self) -> list[int]:
        """Return one bitmask per combination of allowed mismatch positions in a chunk."""
        symbol_masks = [(2**self.bits - 1) << shift for shift in self._shifts.tolist()]
        return list(
            map(sum, combinations(symbol_masks, self.chunk_symbols - self.chunk_errors))
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature chunks for a set of shingle hashes.

        Each odd multiplier defines a permutation of the odd 32-bit integers.
        """
        odd_hashes = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.length, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_STEP] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        symbols = (min_hashes * GOLDEN_MULTIPLIER >> (64 - self.bits)).view(np.int64)
        return (symbols.reshape(self.chunks, -1) << self._shifts).sum(axis=1)

    def symbols(self, chunks: np.ndarray) -> np.ndarray:
        """Unpack a flat array of chunks into one row of symbols per signature."""
        symbols = chunks[:, None] >> self._shifts & (2**self.bits - 1)
        return symbols.astype(np.uint16).reshape(-1, self.length)

    @cached_property
    def _shifts(self) -> np.ndarray:
        return self.bits * np.arange(self.chunk_symbols)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return hash_longs(np.arange(self.length)).astype(np.uint32) | 1
