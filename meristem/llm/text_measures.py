"""Document-level word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from meristem.llm.arrays import get_byte_buffer, factorize, sum_segments
from meristem.llm.rows import document_text
from meristem.llm.tasks import make_arrow_udf
from meristem.llm.words import Words

# Characters that are common in markup and tables, and rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BYTES = np.arange(256)
_IS_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
# Every byte starts a character except UTF-8 continuation bytes, which begin with 0b10.
_STARTS_WORD_CHARACTER = ~np.isin(_BYTES, list(b" \t\n\v\f\r")) & (_BYTES >> 6 != 0b10)


def text_measures(spark: SparkSession) -> Column:
    """Return a struct of counts for the ``text`` column. All are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``: characters listed in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    return make_arrow_udf(spark, _compute_text_measures, schema)(document_text())


def _compute_text_measures(texts: pa.Array) -> dict:
    (data, offsets), words = get_byte_buffer(texts), Words.of(texts)
    return {
        "n_words": np.bincount(words.owners, minlength=len(texts)),
        "word_chars": sum_segments(_STARTS_WORD_CHARACTER[data], offsets),
        "n_symbols": sum_segments(_IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(
            _repeated_line_doc_indices(texts), minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            _repeated_word_doc_indices(words), minlength=len(texts)
        ),
    }


def _repeated_line_doc_indices(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    unique_lines, codes = factorize(lines.flatten())
    has_word = pc.binary_length(pc.ascii_trim_whitespace(unique_lines)).to_numpy() > 0
    doc_line_keys = np.sort(
        (pc.list_parent_indices(lines).to_numpy() << 32 | codes)[has_word[codes]]
    )
    return doc_line_keys[1:][doc_line_keys[1:] == doc_line_keys[:-1]] >> 32


def _repeated_word_doc_indices(words: Words) -> np.ndarray:
    hashes, is_full = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_full)
    _, codes = factorize(hashes[starts].view(np.int64) + words.owners[starts])
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.owners[is_covered]
