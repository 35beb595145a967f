"""Encode text with the ``tokenizers`` library, caching token ids for repeated words."""

import json
import os
import sys
import uuid
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meristem.llm.arrays import to_binary_array, get_byte_buffer, factorize, hash_bytes
from meristem.llm.long_map import ABSENT, LongMap

# A worker clears its word cache once it exceeds either of these limits.
_MAX_WORDS = 1_900_000
_MAX_WORD_BYTES = 48 * 2**20
# Cache misses are tokenized in batches of this size, joined by a special separator token. The
# separator contains a word boundary, so it cannot occur inside a word.
_WORDS_PER_CALL, _SEPARATOR = 256, "\0\0 "

# Tokenizer steps that never cross a word boundary, as serialized in the tokenizer file.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Steps that additionally split at every word boundary.
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"give the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return str(Path(directory, name))


class Encoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, appending ``end_id``.

    The tokenizer definition is held in memory, so only the machine that creates the encoder needs
    the file. Broadcast the encoder so that each worker reuses its word cache across tasks. If the
    tokenizer is not known to encode words independently, whole texts are tokenized instead.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._is_wordwise = _encodes_words_independently(json.loads(self._definition))
        self._separator = _SEPARATOR if self._is_wordwise else uuid.uuid4().hex
        self._end_id = end_id
        self._forget()
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        data, text_offsets = get_byte_buffer(texts)
        is_boundary = (
            _find_word_ends(data)
            if self._is_wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, codes = factorize(to_binary_array(data, boundaries))
        id_bytes, word_offsets = get_byte_buffer(self._ids_of(words).take(codes))
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.id_type.itemsize
        )
        ids = np.insert(id_bytes.view(self.id_type), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.add_special_tokens([self._separator])
        return tokenizer

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, checking cache hits for hash collisions."""
        if len(self._words) > _MAX_WORDS or self._words.nbytes > _MAX_WORD_BYTES:
            self._forget()
        keys = (hash_bytes(words) >> 1).view(np.int64)
        indices = self._places.get(keys)
        cached_words = self._words.take(pa.array(indices, mask=indices == ABSENT))
        is_miss = (
            pc.not_equal(cached_words, words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        misses = words.filter(is_miss)
        indices[is_miss] = len(self._words) + np.arange(len(misses))
        self._places.add(keys[is_miss], indices[is_miss])
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        joined = self._separator.join([*texts, ""])
        [encoding] = self._tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids)
        is_separator = ids == ids[-1]
        ends = np.flatnonzero(is_separator) - np.arange(len(texts))
        return to_binary_array(
            ids[~is_separator].astype(self.id_type), np.append(0, ends)
        )

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())
        self._places = LongMap()


def _encodes_words_independently(definition: dict) -> bool:
    """Check whether encoding word by word (with leading whitespace) matches whole-text encoding."""

    def get_steps(step: dict | None) -> list[dict]:
        if step is None:
            return []
        return step.get("normalizers") or step.get("pretokenizers") or [step]

    def matches_any(step: dict, configs: tuple[dict, ...]) -> bool:
        return any(config.items() <= step.items() for config in configs)

    steps = get_steps(definition["normalizer"]) + get_steps(definition["pre_tokenizer"])
    return (
        any(matches_any(step, _WORD_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _WORDWISE_NORMALIZERS + _WORD_PRE_TOKENIZERS)
            for step in steps
        )
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
            for token in definition["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets at which a word ends.

    A word ends before a space or newline that is not preceded by whitespace, and before a comma or
    period that is preceded by a lowercase ASCII letter.
    """
    space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    punct_idx = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_end = np.zeros(len(data) + 1, bool)
    is_end[space_idx] = ~_build_whitespace_suffix_table()[
        data[space_idx - 2], data[space_idx - 1]
    ]
    is_end[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
        data[punct_idx - 1] <= ord("z")
    )
    return is_end


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *prefix, last_byte = char.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
