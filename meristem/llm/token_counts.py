"""Exact token counts from a finite-state transducer, without materializing the tokens.

Texts are split into fixed-length chunks that run through the transducer in parallel. A chunk's
entry state depends on the previous chunk, so each chunk is summarized as a map from entry state to
exit state and token count. These maps compose associatively, so a prefix scan combines them in
O(log n) steps, and one long text is processed as fast as many short ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from meristem.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    factorize,
    lengths_to_offsets,
)
from meristem.llm.rows import document_text
from meristem.llm.tasks import make_arrow_udf
from meristem.llm.transducer import END, START, Transducer

# This many preceding characters are usually enough to determine a chunk's entry state.
_LOOK_BACK = 16
_UNUSED = -1


def count_tokens(
    documents: DataFrame, tokenizer_file: str, chunk_length: int = 128
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of the full ``text``.

    No BOS or EOS token is added, and a special token within a text counts as one. Null or empty
    text counts as 0. All rows, including duplicates, and all other columns are preserved; an
    existing ``n_tokens`` column is overwritten. No shuffle is needed, and ``chunk_length`` does not
    affect the counts.
    """
    spark = documents.sparkSession
    transducer = spark.sparkContext.broadcast(Transducer(tokenizer_file))

    def count_batch_tokens(texts: pa.Array) -> dict:
        return {"n_tokens": count_in_chunks(transducer.value, texts, chunk_length)}

    counts = make_arrow_udf(spark, count_batch_tokens, "n_tokens long")(document_text())
    return documents.withColumn("n_tokens", counts["n_tokens"])


def count_in_chunks(
    transducer: Transducer, texts: pa.Array, chunk_length: int
) -> np.ndarray:
    """Return the token count of each text. ``texts`` must not contain nulls."""
    transducer.make_room()
    chunks, last_chunk_indices = _split_into_chunks(texts, chunk_length)
    cumulative_counts = _prefix_scan(*_build_state_maps(transducer, chunks))
    return np.diff(cumulative_counts[last_chunk_indices], prepend=0)


def _split_into_chunks(
    texts: pa.Array, chunk_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of symbols per chunk (lookback first) and each text's last chunk index.

    The last chunk of a text is padded with ``END``, which resets the transducer to its start state.
    """
    code_points = np.frombuffer(
        str(get_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    text_lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    chunk_counts = text_lengths // chunk_length + 1
    run_lengths = np.column_stack(
        [text_lengths, chunk_counts * chunk_length - text_lengths]
    ).ravel()
    symbols = np.full(_LOOK_BACK + run_lengths.sum(), END, np.uint32)
    symbols[_LOOK_BACK:][
        np.repeat(np.tile([True, False], len(text_lengths)), run_lengths)
    ] = code_points
    return (
        sliding_window_view(symbols, _LOOK_BACK + chunk_length)[::chunk_length],
        np.cumsum(chunk_counts) - 1,
    )


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry index and the token count for each chunk and entry state.

    Entry 0 is the state predicted from the lookback. Entries are added until each chunk covers
    every possible exit state of the previous chunk. Identical chunks share a map, so a long
    repetition, where the state depends on the starting position, needs only a few iterations.
    """
    num_chunks, width = chunks.shape
    unique_chunks, codes = factorize(
        to_binary_array(chunks.ravel(), lengths_to_offsets(np.full(num_chunks, width)))
    )
    columns = (
        get_byte_buffer(unique_chunks)[0].view(np.uint32).reshape(-1, width).T.copy()
    )
    state_maps = np.full((3, len(unique_chunks), 1), _UNUSED)
    entry_counts = np.zeros(len(unique_chunks), np.int64)

    pending = np.arange(len(unique_chunks))
    states, _ = _run_transducer(
        transducer, np.full(len(unique_chunks), START), columns[:_LOOK_BACK]
    )
    while len(pending):
        if entry_counts[pending].max() == state_maps.shape[2]:
            state_maps = np.pad(
                state_maps, [(0, 0), (0, 0), (0, 1)], constant_values=_UNUSED
            )
        result = _run_transducer(
            transducer, states, columns[_LOOK_BACK:].take(pending, axis=1)
        )
        state_maps[:, pending, entry_counts[pending]] = states, *result
        entry_counts[pending] += 1

        entry_states, exit_states, token_counts = state_maps[:, codes]
        matches = exit_states[:-1, :, None] == entry_states[1:, None, :]
        chunk_indices, entry_indices = np.nonzero(
            (exit_states[:-1] != _UNUSED) & ~matches.any(axis=2)
        )
        pending, first_indices = np.unique(codes[chunk_indices + 1], return_index=True)
        states = exit_states[chunk_indices[first_indices], entry_indices[first_indices]]
    return np.pad(matches.argmax(axis=2), [(0, 1), (0, 0)]), token_counts


def _run_transducer(
    transducer: Transducer, states: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros_like(states)
    for symbols in columns:
        states, step_counts = transducer.step(states, symbols)
        token_counts += step_counts
    return states, token_counts


def _prefix_scan(next_entries: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count through each chunk. Each step doubles a map's span."""
    stride = 1
    while stride < len(next_entries):
        entries = next_entries[:-stride]
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], entries, axis=1
        )
        next_entries[stride:] = np.take_along_axis(
            next_entries[stride:], entries, axis=1
        )
        stride *= 2
    return token_counts[:, 0]
