"""BPE-encode a corpus with a word lookup table, and decode it with a token lookup table.

Each distinct word is tokenized once. The most frequent words would be hot keys, so they use a
size-bounded broadcast join; only occurrences of the remaining words are shuffled.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import flat_bytes, lengths_to_offsets
from millrace.llm.corpus import deduplicate_by_id, stored, select_texts
from millrace.llm.tasks import Batches, map_batches, map_texts
from millrace.llm.vocabulary import (
    ID_COLUMNS,
    ID_TYPE,
    Vocabulary,
    id_columns,
    pretokenize_column,
)
from millrace.operators.reuse import quoted
from millrace.storage import Scratch

BROADCAST_WORDS = 400_000
_BROADCAST_WORD_BYTES = 32
_ITEMS_PER_ROW = 12
_PLACEHOLDER_ID = np.uint32(0xFFFFFFFF)


def word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and its token ids packed into ``part``."""

    def encode_words(batches: Batches) -> Batches:
        for batch in batches:
            words = batch["word"].to_numpy(zero_copy_only=False)
            yield batch.append_column("part", vocabulary.encode(words))

    words = select_texts(docs).select(
        F.explode(pretokenize_column("text")).alias("word")
    )
    counts = words.groupBy("word").count()
    return map_texts(counts, encode_words, "word string, count long, part binary")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id``, ``ids`` and packed ``id_bytes``.

    A special token in the text is encoded as a single id; no special tokens are added. Null and
    empty texts produce no tokens. Documents are deduplicated with ``deduplicate_by_id``.
    ``broadcast_words`` limits the broadcast size and does not affect the result.
    """
    docs = deduplicate_by_id(select_texts(docs))
    with Scratch(docs.sparkSession, "word-table") as scratch:
        lookup = scratch.store(word_table(docs, vocabulary))
        is_common = _frequent_word_filter(lookup, broadcast_words)
        common = F.broadcast(
            stored(lookup.filter(is_common).select("word", "part"), "common-words")
        )
        words = docs.select(
            "doc_id", F.posexplode(pretokenize_column("text")).alias("place", "word")
        )
        rare = words.join(common, "word", "left_anti").join(
            lookup.filter(~is_common), "word"
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("place", "part")))["part"]
        rare = stored(
            rare.groupBy("doc_id").agg(sorted_parts.alias("rare")), "rare-words"
        )

    with_rare = docs.join(rare, "doc_id", "left")
    parts = _broadcast_lookup(
        with_rare,
        pretokenize_column("text"),
        common,
        _PLACEHOLDER_ID.tobytes(),
        ["doc_id", "rare"],
    )
    return _reassemble_parts(parts, _fill_rare_word_ids, f"doc_id long, {ID_COLUMNS}")


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` to ``text`` without a shuffle, passing through the ``keep`` columns.

    Special tokens are included in the text. Null ids, unknown ids and null lists decode to an empty
    string, and invalid UTF-8 becomes U+FFFD. Rows are decoded independently; duplicates are kept.
    """
    pieces = encoded.sparkSession.createDataFrame(vocabulary.pieces())
    parts = _broadcast_lookup(
        encoded, F.col("ids"), stored(pieces.coalesce(1), "pieces"), b"", keep
    )
    passthrough_ddl = encoded.select(*map(quoted, keep)).schema.toNullable().toDDL()
    return _reassemble_parts(parts, _texts, f"{passthrough_ddl}, text string")


def _frequent_word_filter(word_counts: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent short words."""
    is_short = F.octet_length("word") <= _BROADCAST_WORD_BYTES
    frequency_bucket = F.floor(8 * F.log2("count"))
    histogram = (
        word_counts.filter(is_short).groupBy(frequency_bucket.alias("level")).count()
    )
    for bucket, num_words in sorted(histogram.collect(), reverse=True):
        if (limit := limit - num_words) < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _broadcast_lookup(
    df: DataFrame,
    items: Column,
    lookup_df: DataFrame,
    default: bytes,
    header_cols: Sequence[str],
) -> DataFrame:
    """Map each element of ``items`` to its bytes with a broadcast join on ``lookup_df``.

    Each row is exploded into chunks indexed by ``place``. A chunk's ``part`` holds the bytes of
    several consecutive items, using ``default`` for unmatched ones. The first chunk also carries
    ``header_cols``. Sending a row to Python costs far more than a broadcast join, so each row packs
    several items, with one join per item.
    """
    df = df.select(
        F.struct(*map(quoted, header_cols)).alias("header"), items.alias("items")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("items") - 1, F.lit(0)), F.lit(_ITEMS_PER_ROW)
    )
    chunks = df.select(
        "header", "items", F.posexplode_outer(starts).alias("place", "start")
    )
    parts = []
    for offset in range(_ITEMS_PER_ROW):
        key = f"key{offset}"
        part = f"part{offset}"
        index = F.col("start") + offset
        lookup = F.broadcast(lookup_df.toDF(key, part))
        chunks = chunks.join(lookup, F.get("items", index) == F.col(key), "left").drop(
            key
        )
        fallback = F.when(index < F.size("items"), F.lit(default)).otherwise(F.lit(b""))
        parts.append(F.coalesce(part, fallback))
    header = F.when(F.col("place") == 0, F.col("header"))
    return chunks.select(
        header.alias("header"), "place", F.concat(*parts).alias("part")
    )


def _reassemble_parts(
    parts: DataFrame, finalize: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Reassemble ``_broadcast_lookup`` parts; relies on its joins keeping partitions and order."""

    def merge_parts(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(pending)
        positions = rows["place"].to_numpy()
        if np.any((positions > 0) & (np.diff(positions, prepend=-1) != 1)):
            raise RuntimeError("A join moved the parts of a document")
        doc_starts = np.flatnonzero(positions == 0)
        data, offsets = flat_bytes(rows["part"])
        headers = pa.RecordBatch.from_struct_array(rows["header"].take(doc_starts))
        return finalize(headers, data, offsets[np.append(doc_starts, len(positions))])

    def reassemble(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            last_doc_start = len(batch) - 1 - batch["place"][-1].as_py()
            if last_doc_start > 0:
                yield merge_parts([*pending, batch[:last_doc_start]])
                pending, batch = [], batch[last_doc_start:]
            pending.append(batch)
        if pending:
            yield merge_parts(pending)

    return map_batches(parts, reassemble, schema)


def _fill_rare_word_ids(
    headers: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Replace the broadcast lookup's placeholders with the token ids of rare words, in order."""
    rare_bytes, rare_offsets = flat_bytes(headers["rare"].flatten())
    ids = data.view(ID_TYPE)
    token_counts = np.ones(len(ids), np.int64)
    token_counts[ids == _PLACEHOLDER_ID] = np.diff(rare_offsets) // ID_TYPE.itemsize
    ids = np.repeat(ids, token_counts)
    ids[ids == _PLACEHOLDER_ID] = rare_bytes.view(ID_TYPE)
    columns = id_columns(
        ids, lengths_to_offsets(token_counts)[offsets // ID_TYPE.itemsize]
    )
    return pa.record_batch({"doc_id": headers["doc_id"], **columns})


def _texts(
    headers: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    texts = [
        str(data[start:end], "utf-8", "replace")
        for start, end in pairwise(offsets.tolist())
    ]
    return headers.append_column("text", pa.array(texts, pa.string()))
