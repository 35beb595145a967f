"""Word splitting, hashing and counting. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from meristem.llm.arrays import GOLDEN_MULTIPLIER, factorize, hash_bytes

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


class Words(NamedTuple):
    """The flattened words of a batch of texts: a 64-bit hash and a document index per word."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        flat_words = word_lists.flatten()
        unique_words, codes = factorize(flat_words)
        is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
        doc_indices = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            hash_bytes(unique_words)[codes[is_nonempty]], doc_indices[is_nonempty]
        )

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word and a mask of full-length n-grams.

        N-grams are truncated at the end of their text.
        """
        hashes = self.hashes.copy()
        is_full = np.ones(len(self.hashes), bool)
        for offset in range(1, ngram_size):
            is_same_doc = self.owners[offset:] == self.owners[:-offset]
            prefix_hashes = hashes[:-offset]
            extended_hashes = (
                prefix_hashes ^ (prefix_hashes >> 32)
            ) * GOLDEN_MULTIPLIER + self.hashes[offset:]
            np.copyto(prefix_hashes, extended_hashes, where=is_same_doc)
            is_full[:-offset], is_full[-offset:] = is_same_doc, False
        return hashes, is_full


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD_CHARACTER}+")), F.lit(0)).cast(
        "long"
    )


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate ``text`` after ``num_words`` words. The text must have at least that many."""
    pattern = F.concat(
        F.lit(rf"\A(?:{SPACE}*+{WORD_CHARACTER}++){{"), num_words, F.lit("}+")
    )
    return F.regexp_substr(text, pattern)
