"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. Spark builds a histogram of piece lengths, and a
linear program over it determines how many sequences to fill with each pattern of lengths. Each
piece is then assigned a slot in those patterns by its rank among the pieces of its length.
"""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.llm.arrays import (
    to_binary_array,
    get_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from meristem.llm.cutting_stock import plan_patterns
from meristem.llm.encoding import Encoder
from meristem.llm.rows import (
    document_id,
    document_text,
    unpack_row,
    pack_row,
    with_shuffled_prefix_sum,
)
from meristem.llm.tasks import map_batches, split_batches
from meristem.sources.folders import materialize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
)
_CONTENTS_SCHEMA = "doc_ids array<long>, starts array<long>, lengths array<long>"


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split every ``sequence_length`` tokens.

    Each piece has its ``doc_id``, its ``start`` offset in the document, its ``length``, the
    document's ``doc_tokens``, and its ``ids`` as little-endian 16-bit integers (32-bit if needed).
    ``ids_crc32`` is the checksum of the ids encoded as 32-bit integers.

    A null or empty text produces only the end id. Every row counts as a separate document, even if
    it is a duplicate or has no id. Other columns are ignored.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_file, end_id)
    )

    def tokenize_batches(batches):
        for batch in split_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // sequence_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            ) * sequence_length
            bounds, ids_u32 = np.append(
                offsets[doc_indices] + starts, len(ids)
            ), ids.astype("<u4")
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(ids_u32[start:end]) for start, end in pairwise(bounds)
                ],
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(ids, bounds),
            }

    return map_batches(
        documents.select(document_id(), document_text()),
        tokenize_batches,
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = 2048,
    length_classes: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add gapless, zero-based ``sequence_id`` and ``offset`` to :func:`tokenize_and_split` output.

    For planning, lengths are rounded up to one of ``length_classes`` equal steps, which costs half
    a step of padding per piece on average. Pieces within a class are ranked by a seeded hash, so
    the result is deterministic regardless of input partitioning. Identical pieces each get a slot.

    Extra columns, such as ``ids``, are passed through, and existing ``sequence_id`` and ``offset``
    columns are replaced. Empty input produces empty output.
    """
    step = -(-sequence_length // length_classes)
    capacity = sequence_length // step
    binned = materialize(
        pieces.select(
            pack_row(pieces),
            F.struct("doc_id", "start", "length", "ids_crc32").alias("piece"),
            F.least(F.ceil(F.col("length") / step), F.lit(capacity)).alias("steps"),
        ),
        "pieces",
    )
    demand = np.zeros(capacity + 1, np.int64)
    histogram = binned.groupBy("steps").agg(F.count("*"), F.max("piece.length"))
    for length_class, count, max_length in histogram.collect():
        if max_length > sequence_length:
            raise ValueError(
                f"a piece of {max_length} ids does not fit {sequence_length}"
            )
        demand[length_class] = count

    # Safe to broadcast: there are at most a few slots per pair of length classes.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_slots(plan_patterns(demand)))
    )
    ranked = with_shuffled_prefix_sum(binned, F.lit(1), "steps", ["piece"], seed)
    relative_rank = F.col("total_before") - F.col("first_rank")
    assigned = (
        ranked.join(slots, "steps")
        .where((relative_rank >= 0) & (relative_rank < F.col("ranks")))
        .withColumn(
            "sequence_id", F.col("first_sequence") + relative_rank % F.col("sequences")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("steps"), "total_before"
    )
    offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
    return unpack_row(assigned, {"sequence_id": F.col("sequence_id"), "offset": offset})


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Build one row per sequence from :func:`pack_pieces` output, reusing its shuffle by sequence.

    ``input_ids`` holds ``n_tokens`` ids, padded to ``sequence_length``. The arrays ``doc_ids``,
    ``starts`` and ``lengths`` describe the pieces in order, so attention can be masked per piece.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.start").alias("starts"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("input_ids"),
        )
    )

    def pad_sequences(batches):
        for batch in split_batches(batches, "input_ids"):
            data = get_byte_buffer(batch["input_ids"])[0]
            lengths = batch["n_tokens"].to_numpy()
            padded = np.full((len(batch), sequence_length), padding_id, np.int32)
            bytes_per_id = len(data) // lengths.sum()
            padded[np.arange(sequence_length) < lengths[:, None]] = data.view(
                f"<u{bytes_per_id}"
            )
            input_ids = to_list_array(
                padded.ravel(), np.arange(len(batch) + 1) * sequence_length
            )
            yield dict(zip(batch.column_names, batch.columns)) | {
                "input_ids": input_ids
            }

    schema = (
        f"sequence_id long, n_tokens long, {_CONTENTS_SCHEMA}, input_ids array<int>"
    )
    return map_batches(sequences, pad_sequences, schema)


def _slots(plan: list[tuple[np.ndarray, int]]) -> pa.Table:
    """Return the range of piece ranks assigned to each pattern's sequences, per length class."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, sequence_count in plan:
        for length_class in np.flatnonzero(pattern):
            rank_count = pattern[length_class] * sequence_count
            slots.append(
                (
                    length_class,
                    next_rank[length_class],
                    rank_count,
                    first_sequence,
                    sequence_count,
                )
            )
            next_rank[length_class] += rank_count
        first_sequence += sequence_count
    names = ["steps", "first_rank", "ranks", "first_sequence", "sequences"]
    return pa.table(list(np.array(slots, np.int64).reshape(-1, len(names)).T), names)
