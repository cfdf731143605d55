"""Store token ids as Arrow files that a training job can memory-map.

Documents are concatenated in id order and packed into fixed-length sequences. Each *shard* is an
Arrow IPC file: a stream of record batches with a footer for random access. Each row holds one
sequence:

``input_ids``
    fixed-size list of the smallest unsigned type that fits the vocabulary
``attention_mask``
    fixed-size list of booleans, false only for the padding at the end of a shard
``doc_ids``, ``doc_starts``
    ids and start offsets of the documents that begin in this sequence

The ``manifest`` Parquet table lists the shards. Each task attempt writes to unique file names and
Spark commits the manifest rows of only one attempt, so the manifest never references a partially
written file, even if an executor is lost.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import flat_bytes, list_array
from millrace.llm.corpus import select_texts
from millrace.llm.tasks import Batches, map_batches, map_texts
from millrace.llm.vocabulary import (
    ID_COLUMNS,
    ID_TYPE,
    Vocabulary,
    WordCache,
    pretokenize_batch,
    id_columns,
)
from millrace.session import default_parallelism
from millrace.storage import SharedPath, materialize

_MANIFEST_SCHEMA = (
    "shard long, file string, n_docs long, n_sequences long, n_tokens long"
)


@dataclass(frozen=True)
class ShardLayout:
    """Shard size and padding. ``tokens_per_shard`` is a soft limit, checked after each input batch."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_shard: int = 1 << 27
    pad_id: int = 0


@dataclass(frozen=True)
class _Encoded:
    """Concatenated token ids for a chunk of documents, with each document's start offset."""

    doc_ids: pa.Array
    starts: np.ndarray
    ids: np.ndarray

    def followed_by(self, other: "_Encoded") -> "_Encoded":
        return _Encoded(
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.starts, other.starts + len(self.ids)]),
            np.concatenate([self.ids, other.ids]),
        )

    def split(self, offset: int) -> tuple["_Encoded", "_Encoded"]:
        doc_index = int(np.searchsorted(self.starts, offset))
        return (
            _Encoded(
                self.doc_ids[:doc_index], self.starts[:doc_index], self.ids[:offset]
            ),
            _Encoded(
                self.doc_ids[doc_index:],
                self.starts[doc_index:] - offset,
                self.ids[offset:],
            ),
        )


_EMPTY_ENCODED = _Encoded(
    pa.array([], pa.int64()), np.zeros(0, np.int64), np.zeros(0, np.uint8)
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    eos_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize all documents, write the shards to a new ``output_dir`` and return the manifest.

    Documents are range-partitioned by id in a single shuffle, and ``eos_id`` is appended to each.
    A null or empty text is stored as just ``eos_id``, and long texts span multiple sequences. No
    rows are dropped: null ids sort first, and duplicate ids are ordered by text. Empty input
    produces no shards.
    """
    target = SharedPath(docs.sparkSession, output_dir)
    if (target / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    target.make_folder()
    location = target.absolute
    max_token_id = max(vocabulary.tokenizer.get_vocab_size() - 1, eos_id, layout.pad_id)
    id_type = np.min_scalar_type(max_token_id)

    def write_partition(batches: Batches) -> Batches:
        shard_ids = count(TaskContext.get().partitionId() << 20)
        chunks = _encode(batches, vocabulary, eos_id, id_type)
        for first_chunk in chunks:
            manifest_row = _write_shard(
                chain([first_chunk], chunks), location, next(shard_ids), layout, id_type
            )
            yield pa.RecordBatch.from_pylist([manifest_row])

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return materialize(
        map_texts(sorted_docs, write_partition, _MANIFEST_SCHEMA),
        str(target / "manifest"),
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``ids`` and ``id_bytes``."""
    location = SharedPath(spark, input_dir).absolute

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from Shard(f"{location}/{shard['file']}").documents(
                    shard["start"]
                )

    # The unpartitioned window is cheap because the manifest has only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    shards = manifest.select("file", start.alias("start")).repartition(
        default_parallelism(spark)
    )
    return map_batches(shards, read_partition, f"doc_id long, start long, {ID_COLUMNS}")


class Shard:
    """Random-access reader for a shard's sequences. Local files are memory-mapped (zero-copy)."""

    def __init__(self, location: str):
        filesystem, path = _resolve(location)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self._batch_size = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._batch_size + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        batch_index, row_index = divmod(index, self._batch_size)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, start: int = 0) -> Batches:
        """Yield batches of documents in storage order, with token offsets beginning at ``start``."""
        buffer = _EMPTY_ENCODED
        last_index = self._reader.num_record_batches - 1
        for batch_index in range(last_index + 1):
            buffer = buffer.followed_by(
                _from_sequences(self._reader.get_batch(batch_index))
            )
            split_offset = (
                len(buffer.ids) if batch_index == last_index else buffer.starts[-1]
            )
            complete_docs, buffer = buffer.split(split_offset)
            columns = id_columns(
                complete_docs.ids,
                np.append(complete_docs.starts, len(complete_docs.ids)),
            )
            yield pa.record_batch(
                {
                    "doc_id": complete_docs.doc_ids,
                    "start": complete_docs.starts + start,
                    **columns,
                }
            )
            start += len(complete_docs.ids)


def _encode(
    batches: Batches, vocabulary: Vocabulary, eos_id: int, id_type: np.dtype
) -> Iterator[_Encoded]:
    cache = WordCache(
        lambda words: vocabulary.encode(words).to_numpy(zero_copy_only=False)
    )
    for batch in batches:
        words = pretokenize_batch(batch["text"])
        encoded_words = pa.array(cache(words.vocabulary), pa.binary())
        packed, offsets = flat_bytes(encoded_words.take(words.codes))
        doc_offsets = offsets[words.bounds] // ID_TYPE.itemsize
        ids = np.insert(packed.view(ID_TYPE).astype(id_type), doc_offsets[1:], eos_id)
        yield _Encoded(batch["doc_id"], doc_offsets[:-1] + np.arange(len(batch)), ids)


def _write_shard(
    chunks: Iterator[_Encoded],
    output_dir: str,
    shard_id: int,
    layout: ShardLayout,
    id_type: np.dtype,
) -> dict:
    """Write ``chunks`` to one shard until it is full or the input ends, and return its manifest row."""
    filename = f"shard-{shard_id:012x}-{uuid.uuid4().hex[:12]}.arrow"
    filesystem, path = _resolve(f"{output_dir}/{filename}")
    schema = _to_sequences(_EMPTY_ENCODED, layout, id_type).schema
    schema = schema.with_metadata(
        {"sequences_per_batch": str(layout.sequences_per_batch)}
    )
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    buffer, n_docs, n_tokens = _EMPTY_ENCODED, 0, 0
    with filesystem.open_output_stream(path) as file, pa.ipc.new_file(
        file, schema
    ) as writer:
        for chunk in chunks:
            buffer = buffer.followed_by(chunk)
            n_docs, n_tokens = n_docs + len(chunk.starts), n_tokens + len(chunk.ids)
            while len(buffer.ids) >= tokens_per_batch:
                full_batch, buffer = buffer.split(tokens_per_batch)
                writer.write_batch(_to_sequences(full_batch, layout, id_type))
            if n_tokens >= layout.tokens_per_shard:
                break
        if len(buffer.ids):
            writer.write_batch(_to_sequences(buffer, layout, id_type))
    n_sequences = -(-n_tokens // layout.sequence_length)
    return dict(
        shard=shard_id,
        file=filename,
        n_docs=n_docs,
        n_sequences=n_sequences,
        n_tokens=n_tokens,
    )


def _to_sequences(
    encoded: _Encoded, layout: ShardLayout, id_type: np.dtype
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    n_tokens = len(encoded.ids)
    n_sequences = -(-n_tokens // seq_len)
    ids = np.full(n_sequences * seq_len, layout.pad_id, id_type)
    mask = np.zeros(n_sequences * seq_len, bool)
    ids[:n_tokens], mask[:n_tokens] = encoded.ids, True
    offsets = np.searchsorted(encoded.starts, np.arange(n_sequences + 1) * seq_len)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), seq_len
            ),
            "doc_ids": list_array(encoded.doc_ids, offsets),
            "doc_starts": list_array(
                (encoded.starts % seq_len).astype(np.int32), offsets
            ),
        }
    )


def _from_sequences(batch: pa.RecordBatch) -> _Encoded:
    ids = batch["input_ids"]
    doc_starts = batch["doc_starts"]
    row_indices = doc_starts.value_parent_indices().to_numpy()
    starts = row_indices * ids.type.list_size + doc_starts.flatten().to_numpy()
    n_tokens = batch["attention_mask"].flatten().true_count
    return _Encoded(
        batch["doc_ids"].flatten(), starts, ids.flatten().to_numpy()[:n_tokens]
    )


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop URI to an Arrow filesystem and path."""
    if urlparse(location).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            location.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
