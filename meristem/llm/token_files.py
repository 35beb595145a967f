"""Token id storage: Arrow IPC stream files of fixed-length sequences with zero-copy reads.

The documents' token ids are concatenated and split into sequences, one per row:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``end_mask``: a fixed-size list of booleans, true for the last token of each document;
- ``doc_ids``: the documents that end in this sequence.

A Parquet ``manifest`` table is written last. It lists the files in order, with the byte offset of
every record batch, so any sequence can be read with a single seek. Each task attempt writes its own
file, and files that are not in the manifest are ignored.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meristem.actions import get_shuffle_partitions
from meristem.llm.arrays import to_binary_array, to_list_array
from meristem.llm.encoding import Encoder
from meristem.llm.rows import document_id, document_text
from meristem.llm.tasks import map_batches, split_batches
from meristem.sources import folders

SEQUENCES_PER_BATCH = 256
PADDING_ID = 0

_OPEN_FILES = 64
_FILE_SCHEMA = "file_number int, file string, n_tokens long, n_sequences long, batch_offsets array<long>"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write the token ids to a new folder.

    Documents are sorted by ascending ``doc_id`` with nulls last, and ties are broken by a hash of
    the text. Duplicate rows are kept. Null or empty text produces only ``end_id``. Other columns
    are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if folders.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_file, end_id))
    folder_uri = folders.qualify_path(spark, folder)

    def write_file(batches):
        spans = (
            _Stretch.of(sub_batch, encoder.value)
            for sub_batch in split_batches(batches)
        )
        return _write_stream(folder_uri, _build_record_batches(spans, sequence_length))

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_df = documents.select(
        document_id(), document_text()
    ).repartitionByRange(*sort_keys)
    files_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys), write_file, _FILE_SCHEMA
    )
    cumulative_window = Window.orderBy("file_number")
    start_offsets = {
        "first_token": F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens"),
        "first_sequence": F.sum("n_sequences").over(cumulative_window)
        - F.col("n_sequences"),
    }
    folders.write_new(files_df.withColumns(start_offsets), f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files as one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's global token offset. ``ids`` holds the token ids, including the end
    token, as little-endian unsigned 32-bit integers.
    """
    folder_uri = folders.qualify_path(spark, folder)

    def read_files(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(folder_uri, entry["file"]) as source:
                yield from _extract_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest").select(
        "file_number", "file", "first_token"
    )
    partitioned_df = manifest_df.repartitionById(
        get_shuffle_partitions(spark), "file_number"
    )
    return map_batches(
        partitioned_df, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequence(NamedTuple):
    """A single sequence. All fields are zero-copy views; the masks use one bit per token."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    end_mask: pa.BooleanArray


class TokenSequences:
    """Random access to a folder's sequences for data loaders. Does not require a Spark session.

    Local files are memory-mapped. Remote files are fetched one record batch at a time.
    """

    def __init__(self, folder: str):
        self._folder = folder
        file_system, path = _resolve_filesystem(folder)
        manifest = pq.read_table(f"{path}/manifest", filesystem=file_system)
        self._files = manifest.sort_by("file_number")
        self._ends = np.cumsum(self._files["n_sequences"].to_numpy())
        self._source = lru_cache(_OPEN_FILES)(self._source)

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def __getitem__(self, index: int) -> TokenSequence:
        index = range(len(self))[index]
        file_index = int(np.searchsorted(self._ends, index, side="right"))
        index_in_file = index - self._files["first_sequence"][file_index].as_py()
        batch_index, row_index = divmod(index_in_file, SEQUENCES_PER_BATCH)
        source, schema = self._source(file_index)
        source.seek(self._files["batch_offsets"][file_index][batch_index].as_py())
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        ids, *masks = (batch[name][row_index].values for name in TokenSequence._fields)
        return TokenSequence(ids.to_numpy(zero_copy_only=True), *masks)

    def __reduce__(self):
        """Pickle only the folder path, so each data loader worker reopens the files."""
        return type(self), (self._folder,)

    def _source(self, file_index: int) -> tuple[pa.NativeFile, pa.Schema]:
        source = _open(self._folder, self._files["file"][file_index].as_py())
        return source, pa.ipc.read_schema(source)


class _Stretch(NamedTuple):
    """A span of token ids, with the id and last token index of each document that ends in it."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def of(cls, documents: pa.RecordBatch, encoder: Encoder) -> "_Stretch":
        ids, offsets = encoder.encode(documents["text"])
        return cls(ids, offsets[1:] - 1, documents["doc_id"])

    def followed_by(self, other: "_Stretch") -> "_Stretch":
        ends = np.append(self.ends, other.ends + len(self.ids))
        doc_ids = pa.concat_arrays([self.doc_ids, other.doc_ids])
        return _Stretch(np.append(self.ids, other.ids), ends, doc_ids)

    def cut(self, size: int) -> tuple["_Stretch", "_Stretch"]:
        doc_offset = np.searchsorted(self.ends, size)
        return (
            _Stretch(
                self.ids[:size], self.ends[:doc_offset], self.doc_ids[:doc_offset]
            ),
            _Stretch(
                self.ids[size:],
                self.ends[doc_offset:] - size,
                self.doc_ids[doc_offset:],
            ),
        )

    def as_sequences(self, sequence_length: int) -> pa.RecordBatch:
        padded_ids = np.pad(
            self.ids, (0, -len(self.ids) % sequence_length), constant_values=PADDING_ID
        )
        attention_mask, end_mask = np.zeros((2, len(padded_ids)), bool)
        attention_mask[: len(self.ids)] = end_mask[self.ends] = True
        columns = {
            name: pa.FixedSizeListArray.from_arrays(pa.array(values), sequence_length)
            for name, values in zip(
                TokenSequence._fields, (padded_ids, attention_mask, end_mask)
            )
        }
        doc_offsets = np.searchsorted(
            self.ends, np.arange(0, len(padded_ids) + 1, sequence_length)
        )
        return pa.record_batch(
            columns | {"doc_ids": to_list_array(self.doc_ids, doc_offsets)}
        )


def _build_record_batches(
    spans: Iterable[_Stretch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack token spans into fixed-size record batches. Only the last batch may be partial."""
    tokens_per_batch = SEQUENCES_PER_BATCH * sequence_length
    buffer = None
    for span in spans:
        buffer = buffer.followed_by(span) if buffer else span
        while len(buffer.ids) > tokens_per_batch:
            batch_span, buffer = buffer.cut(tokens_per_batch)
            yield batch_span.as_sequences(sequence_length)
    if buffer:
        yield buffer.as_sequences(sequence_length)


def _write_stream(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Write a partition to one file and yield its manifest entry. Empty partitions are skipped."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex[:12]}.arrows"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    batch_offsets = [first_batch.schema.serialize().size]
    n_tokens = 0
    n_sequences = 0
    with (
        file_system.open_output_stream(f"{path}/{file_name}") as sink,
        pa.ipc.new_stream(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            batch_offsets.append(sink.tell())
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
    yield {
        "file_number": [partition_id],
        "file": [file_name],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
        "batch_offsets": [batch_offsets[:-1]],
    }


def _extract_documents(batches: Iterable[pa.RecordBatch], start: int) -> Iterator[dict]:
    pending_ids = np.empty(0, "<u4")
    for batch in batches:
        ids = np.append(pending_ids, batch["input_ids"].values.to_numpy())
        ends = np.flatnonzero(batch["end_mask"].values.to_numpy(zero_copy_only=False))
        offsets = np.append(0, len(pending_ids) + ends + 1)
        yield {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]


def _open(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    if isinstance(file_system, pyarrow.fs.LocalFileSystem):
        return pa.memory_map(f"{path}/{file_name}")
    return file_system.open_input_file(f"{path}/{file_name}")


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if ":/" not in folder:
        return pyarrow.fs.LocalFileSystem(), folder
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
