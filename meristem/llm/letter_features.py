"""Encode texts as sparse vectors of hashed letter n-grams."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meristem.llm.arrays import get_byte_buffer, lengths_to_offsets, sum_segments

_FEATURE_BITS = 15
DIMENSIONS = 2**_FEATURE_BITS
MAX_NGRAM_LENGTH = 4

_SEPARATOR, _MARK, _LETTER = range(3)
# N-grams are hashed in chunks of this many characters, regardless of text length.
_CHUNK_SIZE = 2**18
# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


class LetterFeatures(NamedTuple):
    """A CSR matrix with one L2-normalized row per text. Texts without letters have empty rows."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "LetterFeatures":
        """Encode a sub-batch of non-null texts as square roots of relative n-gram frequencies.

        N-grams are lowercased and never span words. Word boundaries count as characters.
        """
        data, offsets = get_byte_buffer(pc.utf8_lower(texts))
        padded = np.insert(data, offsets, ord(" "))
        code_points = np.frombuffer(str(padded, "utf-8").encode("utf-32-le"), "<u4")
        sizes = pc.utf8_length(texts).to_numpy() + 1
        char_classes = _build_character_class_table()[code_points]
        has_letter = (
            sum_segments(char_classes[:-1] == _LETTER, lengths_to_offsets(sizes)) > 0
        )
        in_word = np.append(np.repeat(has_letter, sizes), False) & (
            char_classes != _SEPARATOR
        )
        code_points = np.where(in_word, code_points, ord(" "))
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, sizes
        )

        chunk_counts = (
            _count_ngram_features(
                code_points[start:], row_bits[start : start + _CHUNK_SIZE]
            )
            for start in range(0, len(row_bits), _CHUNK_SIZE)
        )
        keys, counts = map(np.concatenate, zip(*chunk_counts))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        distinct_keys = keys[order[group_starts]]
        counts = np.add.reduceat(counts[order], group_starts)
        rows = distinct_keys >> _FEATURE_BITS
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        values = np.sqrt(counts / sum_segments(counts, offsets)[rows]).astype(
            np.float32
        )
        return cls((distinct_keys % DIMENSIONS).astype(np.int32), values, offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return sum_segments(weights[self.indices] * self.values, self.offsets)

    def where(self, row_mask: np.ndarray) -> "LetterFeatures":
        """Filter rows by a boolean mask."""
        sizes = np.diff(self.offsets)
        entry_mask = np.repeat(row_mask, sizes)
        return LetterFeatures(
            self.indices[entry_mask],
            self.values[entry_mask],
            lengths_to_offsets(sizes[row_mask]),
        )

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and values of each row."""
        boundaries = self.offsets[1:-1]
        return list(
            zip(np.split(self.indices, boundaries), np.split(self.values, boundaries))
        )


def _count_ngram_features(
    code_points: np.ndarray, row_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams by row and feature, for the start positions covered by ``row_bits``."""
    code_points = code_points[: len(row_bits) + MAX_NGRAM_LENGTH]
    in_word = code_points != ord(" ")
    hashes = code_points * _HASH_MULTIPLIER
    is_ngram = in_word
    keys = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        starts = np.flatnonzero(is_ngram[: len(row_bits)])
        keys.append(row_bits[starts] | hashes[starts] >> (32 - _FEATURE_BITS))
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[length:]
        ) * _HASH_MULTIPLIER
        if length == 1:
            is_ngram = in_word[:-1] | in_word[1:]
        else:
            is_ngram = is_ngram[:-1] & in_word[length - 1 : -1]
    return np.unique(np.concatenate(keys), return_counts=True)


@cache
def _build_character_class_table() -> np.ndarray:
    """Classify every code point. Accents and vowel signs are word characters but not letters."""
    char_classes = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (char_classes.get(category[0], _SEPARATOR) for category in categories), np.uint8
    )
