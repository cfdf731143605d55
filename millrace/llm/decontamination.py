"""Find benchmark passages in a corpus using a positional inverted index.

The index is partitioned by document: a *segment* covers a few megabytes of concatenated text and
has one row per term with that term's positions. Posting lists therefore stay bounded regardless of
corpus size or term frequency, and building the index needs no shuffle. The posting list of the
empty term stores document boundaries. A saved index can be reused across benchmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.corpus import (
    deduplicate_by_id,
    stored,
    total_text_bytes,
    select_texts,
)
from millrace.llm.tasks import Batches, map_texts, ship_package
from millrace.llm.words import NOT_ALPHANUMERIC, Words, split_words
from millrace.storage import Scratch, materialize

WINDOW = 13
SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20

_INDEX_SCHEMA = (
    "segment long, term binary, count long, gaps binary, doc_ids array<long>"
)
_MATCH_SCHEMA = "doc_id long, item_id string, start long, end long, exact boolean"
_INDEX_FORMAT = {"compression": "zstd", "parquet.enable.dictionary": "false"}
_DOC_BOUNDARY_TERM = b""
_CANDIDATE_BATCH_SIZE = 1 << 19
_POSITION_MASK = (1 << 32) - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Build a temporary index of ``docs`` and report ``contamination`` against ``benchmark``."""
    with Scratch(docs.sparkSession, "postings") as scratch:
        index = build_index(docs, str(scratch.folder / "index"))
        matches = find_matches(index, benchmark, window, slop)
        return stored(contamination(index, matches, min_percent), "contamination")


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the posting lists for every word in ``docs`` to the new directory ``path``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null
    text has no words. Documents are deduplicated with ``deduplicate_by_id``.
    """
    postings = map_texts(
        deduplicate_by_id(select_texts(docs)),
        _build_segments,
        _INDEX_SCHEMA,
        segment_bytes,
    )
    return materialize(postings, path, **_INDEX_FORMAT)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``build_index``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the word spans ``[start, end)`` in each ``doc_id`` that match an ``item_id``'s windows.

    A window is ``window`` consecutive words of an item's ``text``, or the whole item if shorter; an
    item without words has no windows. A match is either ``exact`` or has the window's words in
    order with up to ``slop`` other words between them. Overlapping matches with the same item and
    ``exact`` flag are merged. Duplicate items count once. The benchmark is broadcast in blocks of
    about ``block_bytes``, one at a time.
    """
    ship_package(index.sparkSession)
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    num_blocks = total_text_bytes(items) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_matches = [
        _search_block(index, items.filter(block_id == i).toArrow(), window, slop)
        for i in range(num_blocks)
    ]
    return reduce(DataFrame.union, block_matches)


def contamination(
    index: DataFrame, matches: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` per indexed document.

    A word is a hit if any match covers it. A document is contaminated if it has any hits and they
    make up at least ``min_percent`` percent of its words. Items with a null id contribute hits but
    are omitted from ``item_ids``.
    """
    boundaries = index.filter(F.col("term") == F.lit(_DOC_BOUNDARY_TERM)).select(
        "gaps", "doc_ids"
    )
    ship_package(index.sparkSession)
    doc_sizes = boundaries.mapInArrow(_document_sizes, "doc_id long, n_words long")
    hits = matches.groupBy("doc_id").agg(
        _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return doc_sizes.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of ``spans``."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("total"), zero.alias("reach"))
    return F.aggregate(F.sort_array(spans), initial, add_span)["total"]


def _build_segments(batches: Batches) -> Batches:
    for segment, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        words = split_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
        keys = words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        keys.sort()
        null_ids = pa.nulls(len(words.vocabulary), pa.list_(pa.int64()))
        yield _encode_posting_lists(
            segment, words.vocabulary, np.bincount(words.codes), keys, null_ids
        )
        doc_ids = arrays.list_array(batch["doc_id"], np.array([0, len(batch)]))
        doc_count = np.array([len(batch)])
        yield _encode_posting_lists(
            segment,
            pa.array([_DOC_BOUNDARY_TERM]),
            doc_count,
            words.bounds[1:],
            doc_ids,
        )


def _encode_posting_lists(
    segment: int,
    terms: pa.Array,
    counts: np.ndarray,
    positions: np.ndarray,
    doc_ids: pa.Array,
) -> pa.RecordBatch:
    """Build index rows, delta-encoding each posting list so that it compresses well."""
    offsets = arrays.lengths_to_offsets(counts)
    positions = positions.astype("<u4")
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return pa.record_batch(
        {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "count": counts,
            "gaps": arrays.binary_array(gaps, 4 * offsets),
            "doc_ids": doc_ids,
        }
    )


def _document_sizes(batches: Batches) -> Batches:
    for batch in batches:
        sizes = arrays.flat_bytes(batch["gaps"])[0].view("<u4").astype(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_ids"].flatten(), "n_words": sizes})


@dataclass(frozen=True)
class _Phrases:
    """Distinct windows of benchmark items. Window ``w`` has the terms ``codes[first[w] + offset]``.

    ``by_rarity[w]`` lists its offsets by ascending term frequency. Short windows are padded by
    repeating their last offset.
    """

    item_ids: pa.Array
    codes: np.ndarray
    item: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    by_rarity: np.ndarray

    @classmethod
    def of(
        cls, item_ids: pa.Array, words: Words, frequencies: np.ndarray, size: int
    ) -> "_Phrases":
        windows = words.windows(size, keep_short=True)
        item = arrays.parent_indices(windows.counts)
        dedup_keys = words.hashes(windows.first, windows.lengths) + item.astype(
            np.uint64
        )
        distinct = np.sort(np.unique(dedup_keys, return_index=True)[1])
        item = item[distinct]
        first = windows.first[distinct]
        lengths = windows.lengths[distinct]
        offsets = np.minimum(np.arange(size), lengths[:, None] - 1).astype(np.int16)
        order = frequencies[words.codes][first[:, None] + offsets].argsort(axis=1)
        by_rarity = np.take_along_axis(offsets, order, axis=1)
        return cls(item_ids, words.codes, item, first, lengths, by_rarity)

    def term_keys(self, window: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return self.codes[self.first[window] + offset].astype(np.int64) << 32


class _Postings:
    """The posting lists of one segment, stored as a sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("code")
        data, offsets = arrays.flat_bytes(rows["gaps"])
        offsets = offsets // 4
        prefix_sums = arrays.lengths_to_offsets(data.view("<u4"))
        bases = (rows["code"].to_numpy() << 32) - prefix_sums[offsets[:-1]]
        # Document boundaries have code -1, so they sort first and act as a lower search sentinel.
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(bases, np.diff(offsets)), 1 << 62
        )
        self.doc_ids = rows["doc_ids"][0].values
        self.doc_bounds = prefix_sums[: offsets[1] + 1]

    def from_on(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a large value if none."""
        return self.keys[np.searchsorted(self.keys, terms + positions)] - terms

    def before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative if none."""
        return self.keys[np.searchsorted(self.keys, terms + positions) - 1] - terms

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1


def _search_block(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    words = split_words(items["text"], NOT_ALPHANUMERIC, lower=True)
    terms = pa.concat_arrays([pa.array([_DOC_BOUNDARY_TERM]), words.vocabulary])
    codes = spark.createDataFrame(
        pa.table({"term": terms, "code": np.arange(len(terms)) - 1})
    )
    postings = index.join(F.broadcast(codes), "term")

    totals = (
        postings.filter("code >= 0")
        .groupBy("code")
        .agg(F.sum("count").alias("total"))
        .toArrow()
    )
    frequencies = np.zeros(len(words.vocabulary), np.float32)
    frequencies[totals["code"].to_numpy()] = totals["total"].to_numpy()
    phrases = _Phrases.of(items["item_id"].combine_chunks(), words, frequencies, window)

    broadcast_phrases = spark.sparkContext.broadcast(phrases)
    by_segment = postings.select("segment", "code", "gaps", "doc_ids").groupBy(
        "segment"
    )
    matches = by_segment.applyInArrow(
        lambda rows: _search_segment(_Postings(rows), broadcast_phrases.value, slop),
        _MATCH_SCHEMA,
    )
    try:
        return stored(matches, "matches")
    finally:
        broadcast_phrases.destroy()


def _search_segment(postings: _Postings, phrases: _Phrases, slop: int) -> pa.Table:
    starts = ends = np.zeros(0, np.int64)
    for window, anchor in _generate_candidates(postings, phrases):
        window, anchor = _intersect(postings, phrases, window, anchor, slop)
        window, first, last = _tightest_spans(postings, phrases, window, anchor, slop)
        is_exact = last - first + 1 == phrases.lengths[window]
        # Put the item and exact flag in the high bits so that spans only merge within a group.
        group_prefix = (2 * phrases.item[window] + is_exact) << 32
        starts, ends = arrays.merge_spans(
            np.append(starts, group_prefix + first),
            np.append(ends, group_prefix + last + 1),
        )
    doc_index = postings.document_at(starts & _POSITION_MASK)
    return pa.table(
        {
            "doc_id": postings.doc_ids.take(doc_index),
            "item_id": phrases.item_ids.take(starts >> 33),
            "start": (starts & _POSITION_MASK) - postings.doc_bounds[doc_index],
            "end": (ends & _POSITION_MASK) - postings.doc_bounds[doc_index],
            "exact": (starts >> 32) % 2 == 1,
        }
    )


def _generate_candidates(
    postings: _Postings, phrases: _Phrases
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each window with every position (*anchor*) of its rarest term, in bounded batches."""
    windows = np.arange(len(phrases.first))
    rarest_terms = phrases.term_keys(windows, phrases.by_rarity[:, 0])
    starts = np.searchsorted(postings.keys, rarest_terms)
    counts = np.searchsorted(postings.keys, rarest_terms + _POSITION_MASK) - starts
    for chunk in arrays.chunk_slices(counts, _CANDIDATE_BATCH_SIZE):
        anchors = (
            postings.keys[arrays.concat_ranges(starts[chunk], counts[chunk])]
            & _POSITION_MASK
        )
        yield np.repeat(windows[chunk], counts[chunk]), anchors


def _intersect(
    postings: _Postings,
    phrases: _Phrases,
    window: np.ndarray,
    anchor: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep candidates with every term within ``slop`` of its target position, rarest term first."""
    for rank in range(1, phrases.by_rarity.shape[1]):
        offset = phrases.by_rarity[window, rank]
        target = anchor + offset - phrases.by_rarity[window, 0]
        found = (
            postings.from_on(phrases.term_keys(window, offset), target - slop)
            <= target + slop
        )
        window, anchor = window[found], anchor[found]
    return window, anchor


def _tightest_spans(
    postings: _Postings,
    phrases: _Phrases,
    window: np.ndarray,
    anchor: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the first and last position of each match by searching outwards from its anchor."""
    offset = phrases.by_rarity[window, 0]
    length = phrases.lengths[window]
    if slop:
        first = anchor.copy()
        last = anchor.copy()
        max_len = phrases.by_rarity.shape[1] + slop
        for step in range(1, phrases.by_rarity.shape[1]):
            left = offset >= step
            right = offset + step < length
            terms = phrases.term_keys(window[left], offset[left] - step)
            first[left] = postings.before(terms, first[left]).clip(
                min=anchor[left] - max_len
            )
            terms = phrases.term_keys(window[right], offset[right] + step)
            last[right] = postings.from_on(terms, last[right] + 1).clip(
                max=anchor[right] + max_len
            )
    else:
        first = anchor - offset
        last = anchor - offset + length - 1
    in_same_document = postings.document_at(first) == postings.document_at(last)
    is_valid = in_same_document & (last - first < length + slop)
    return window[is_valid], first[is_valid], last[is_valid]
