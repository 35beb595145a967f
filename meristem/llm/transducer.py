"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

Three small transducers are composed. The first matches special tokens, the second splits the
remaining text into pre-tokens using the tokenizer's split pattern, and the third applies BPE merges
within each pre-token. Each stage's state is the input it buffers because later characters could
still change the result. A composed transition consumes one character and outputs the number of
tokens it finalizes.

The state space is finite but too large to enumerate, so transitions are compiled lazily on first
use and cached in a table that supports vectorized lookups.
"""

import json
import sys
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from meristem.llm.long_map import ABSENT, LongMap

START = 0
# End-of-text sentinel. All other symbols are code points.
END = sys.maxunicode + 1

# Contraction suffixes that the split pattern treats as separate pre-tokens.
_CONTRACTIONS = frozenset({"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"})
_CONTRACTION_PREFIXES = (
    frozenset(suffix[:2] for suffix in _CONTRACTIONS) - _CONTRACTIONS
)
# The pattern's four character classes, each represented by one of its members.
_LETTER = "a"
_NUMBER = "1"
_OTHER = "!"
_SPACE = " "
# Sentinel passed between stages in place of a character at the end of a text or pre-token.
_BOUNDARY = ""

# Once the table exceeds this many transitions, it is cleared before the next batch.
_MAX_TRANSITIONS = 1_000_000
_SYMBOL_BITS, _COUNT_BITS = END.bit_length(), 16

# A partially matched special token, the current pre-token's character class, the characters not
# yet assigned to a pre-token, and the bytes not yet assigned to a token.
State = tuple[str, str, str, str]
_EMPTY_STATE: State = ("", "", "", "")


class Transducer:
    """State ids and a lazily compiled transition table for a tokenizer file.

    Broadcast the instance so that each worker reuses its compiled transitions across tasks.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        if not _is_plain_byte_level_bpe(json.loads(self._definition)):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        self._empty()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        values = self._transitions.get(keys)
        cache_misses = np.flatnonzero(values == ABSENT)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_values = np.array([self._compile(key) for key in new_keys.tolist()])
            self._transitions.add(new_keys, new_values)
            values[cache_misses] = new_values[inverse]
        return values >> _COUNT_BITS, values & (2**_COUNT_BITS - 1)

    def make_room(self) -> None:
        """Clear the table if it is over the limit, invalidating all state ids except ``START``."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._empty()

    @cached_property
    def _rules(self) -> "_Rules":
        return _Rules(Tokenizer.from_str(self._definition))

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 2**_SYMBOL_BITS)
        char = _BOUNDARY if symbol == END else chr(symbol)
        state, token_count = self._rules.transition(self._states[state_id], char)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id << _COUNT_BITS | token_count

    def _empty(self) -> None:
        self._states, self._numbers = [_EMPTY_STATE], {_EMPTY_STATE: START}
        self._transitions = LongMap()


class _Rules:
    """Computes single transitions from a tokenizer's special tokens, split pattern and merges."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._special_starts = _proper_prefixes(self._specials)
        self._token_starts = _proper_prefixes(
            tokenizer.get_vocab(with_added_tokens=False)
        )
        self._describe = lru_cache(2**16)(self._describe)
        self._boundaries = lru_cache(2**16)(self._boundaries)

    def transition(self, state: State, char: str) -> tuple[State, int]:
        special_prefix, char_class, buffer, pending = state
        special_prefix, regular_chars, token_count = self._pick_special(
            special_prefix, char
        )
        for char in regular_chars:
            char_class, buffer, flushed = self._split(char_class, buffer, char)
            for item in flushed:
                pending, num_finalized = self._merge(pending, item)
                token_count += num_finalized
        return (special_prefix, char_class, buffer, pending), token_count

    def _pick_special(self, buffer: str, char: str) -> tuple[str, list[str], int]:
        if char == _BOUNDARY:
            return "", [*buffer, _BOUNDARY], 0
        text = buffer + char
        if text in self._specials:
            return "", [_BOUNDARY], 1
        start = 0
        while text[start:] not in self._special_starts:
            start += 1
        return text[start:], list(text[:start]), 0

    def _split(
        self, char_class: str, buffer: str, char: str
    ) -> tuple[str, str, list[str]]:
        next_class = self._describe(char)[0] if char != _BOUNDARY else ""
        if not buffer:
            if next_class == char_class:
                return char_class, "", [char]
            if next_class == _SPACE or char == "'":
                return "", char, [_BOUNDARY]
            return next_class, "", [_BOUNDARY, char]
        if buffer[0] == "'":
            if buffer + char in _CONTRACTIONS:
                return "", "", [*buffer, char, _BOUNDARY]
            if char != _BOUNDARY and buffer + char in _CONTRACTION_PREFIXES:
                return "", buffer + char, []
            char_class, flushed = (
                (_LETTER, ["'", _BOUNDARY, buffer[1]])
                if buffer[1:]
                else (_OTHER, ["'"])
            )
            char_class, buffer, next_flushed = self._split(char_class, "", char)
            return char_class, buffer, flushed + next_flushed
        # Buffer the last character of a whitespace run, since it is split off if a word follows.
        if next_class == _SPACE:
            return "", char, [buffer]
        if char == _BOUNDARY:
            return "", "", [buffer, _BOUNDARY]
        if buffer == " ":
            return next_class, "", [_BOUNDARY, buffer, char]
        char_class, next_buffer, next_flushed = self._split("", "", char)
        return char_class, next_buffer, [_BOUNDARY, buffer, *next_flushed]

    def _merge(self, pending: str, char: str) -> tuple[str, int]:
        """Finalize tokens that later input cannot change; return the remaining bytes and the count.

        For any continuation, the incomplete token starts at an offset where the rest of ``pending``
        is a prefix of a vocabulary token, and the preceding tokens are the tokenization of the text
        up to that offset. A boundary shared by all of these tokenizations is final.
        """
        if char == _BOUNDARY:
            return "", self._boundaries(pending).bit_count() - 1
        pending += self._describe(char)[1]
        if pending in self._token_starts:
            return pending, 0
        shared_boundaries = self._boundaries(pending)
        for start in range(1, len(pending)):
            if pending[start:] in self._token_starts:
                shared_boundaries &= self._boundaries(pending[:start])
        return (
            pending[shared_boundaries.bit_length() - 1 :],
            shared_boundaries.bit_count() - 1,
        )

    def _boundaries(self, encoded_text: str) -> int:
        """Return a bitmask with bits set at offset 0 and at the end offset of each BPE token."""
        boundaries, offset = 1, 0
        for token in self._model.tokenize(encoded_text):
            offset += len(token.value)
            boundaries |= 1 << offset
        return boundaries

    def _describe(self, char: str) -> tuple[str, str]:
        """Return a character's class and its byte-level encoding in the vocabulary's alphabet.

        Uses the tokenizer itself, since its Unicode version may differ from Python's.
        """
        split = self._splitter.pre_tokenize_str
        matching_classes = (
            char_class
            for char_class in (_LETTER, _NUMBER, _OTHER)
            if len(split(char_class + char)) == 1
        )
        return next(matching_classes, _SPACE), split(char)[0][0]


def _proper_prefixes(texts: Iterable[str]) -> set[str]:
    return {""} | {text[:length] for text in texts for length in range(1, len(text))}


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            a is not b and a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
        )
    )
