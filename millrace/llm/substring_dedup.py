"""Remove passages that already appear in a document with a smaller id.

1. Each word window has an *anchor* (minimizer): the minimum hash of the shorter n-grams inside it.
   Identical windows share an anchor, as do most adjacent ones, so their hashes are shuffled to the
   same task in a few rows. That task traces each window to an earlier document, if there is one.
2. Adjacent windows with the same origin are merged into a passage and extracted from that origin.
3. Each shard of documents receives its candidate passages, compiles them into Aho-Corasick
   automata and scans all its documents with them.

Hashes only generate candidates. Words are removed only where an automaton matches the exact text.
"""

from dataclasses import dataclass
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.corpus import (
    filter_by_ids,
    group_count,
    deduplicate_by_id,
    stored,
    total_text_bytes,
    select_texts,
)
from millrace.llm.tasks import Batches, map_texts
from millrace.llm.words import WHITE_SPACE, Words, split_words
from millrace.storage import Scratch

WINDOW = 50

_ANCHOR_RUN_SCHEMA = (
    "anchor long, n_windows long, doc_id long, start long, hashes binary"
)
_TRACE_SCHEMA = "doc_id long, start long, origin long, origin_start long, n_windows long, hashes binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
    "text string"
)
_MAX_HOT_ANCHORS = 1 << 20
_PASSAGE_WINDOWS = 512
_MATCH_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task processes at once. They do not affect the result."""

    traced_bytes: int = 4 << 20
    crowded_windows: int = 1 << 14
    shard_bytes: int = 2 << 20
    automaton_bytes: int = 1 << 20


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return ``n_words``, ``n_removed``, removed word ``spans`` and final ``text`` per ``doc_id``.

    Words are split on whitespace and compared without normalization. A word is removed if it is in
    a run of ``window`` words that also appears in the input text of a document with a smaller id.
    Repeats confined to one document are kept. The remaining text preserves its whitespace, and a
    null text is treated as empty. Input rows are deduplicated with ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(select_texts(docs))
    total_bytes = total_text_bytes(docs)
    shard = _bucket(group_count(docs, total_bytes, limits.shard_bytes), "doc_id").alias(
        "shard"
    )
    with Scratch(docs.sparkSession, "repeats") as scratch:
        traces = _trace_windows(docs, total_bytes, window, limits, scratch)
        candidates = (
            _merge_into_passages(traces, window)
            .select(shard, "origin", "start", "end")
            .distinct()
        )
        passages = stored(
            _attach_passage_text(scratch.store(candidates), docs, scratch), "passages"
        )

    shards = docs.select(shard, "*").groupBy("shard").cogroup(passages.groupBy("shard"))
    return shards.applyInArrow(
        lambda texts, patterns: _deduplicate_shard(
            texts, patterns, limits.automaton_bytes
        ),
        _RESULT_SCHEMA,
    )


def _bucket(n_buckets: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def _trace_windows(
    docs: DataFrame, total_bytes: int, window: int, limits: TaskLimits, scratch: Scratch
) -> DataFrame:
    """Find runs of windows that also appear in an earlier document, their ``origin``.

    Hot anchors are salted across several groups to reduce skew. Salted windows with no earlier
    document in their own group are then traced across groups.
    """
    n_groups = group_count(docs, total_bytes, limits.traced_bytes)
    # The window count is less than half the byte count, which bounds the hot anchor broadcast.
    hot_threshold = max(limits.crowded_windows, total_bytes // 2 // _MAX_HOT_ANCHORS)
    by_anchor = _build_anchor_runs(docs, window, with_hashes=False).groupBy("anchor")
    salt_counts = by_anchor.agg(
        F.ceil(F.sum("n_windows") / hot_threshold).alias("salts")
    )
    hot_anchors = F.broadcast(scratch.store(salt_counts.filter("salts > 1")))

    runs = _build_anchor_runs(docs, window, with_hashes=True).join(
        hot_anchors, "anchor", "left"
    )
    salt = F.pmod(F.xxhash64("doc_id"), "salts")
    keys = _bucket(n_groups, "anchor", salt).alias("group"), salt.isNotNull().alias(
        "is_salted"
    )
    grouped = runs.select(*keys, "doc_id", "start", "hashes").groupBy("group")
    traced = scratch.store(grouped.applyInArrow(_trace_group, _TRACE_SCHEMA))
    across_salts = _trace_across_salts(traced.filter("origin IS NULL"))
    return traced.filter("origin IS NOT NULL").drop("hashes").unionByName(across_salts)


def _trace_across_salts(unresolved: DataFrame) -> DataFrame:
    """Resolve the origins of individual windows across salt groups.

    On input, ``origin_start`` is a window's first position in its own document. Only these first
    occurrences are compared, so a window contributes at most one row per salt, however often a
    document repeats it. The origin is then joined back to every occurrence in that document.
    """
    location = F.struct(F.col("doc_id").alias("origin"), "origin_start")
    origins = (
        unresolved.filter("start = origin_start")
        .withColumn("earliest", F.min(location).over(Window.partitionBy("hashes")))
        .select("doc_id", "hashes", "earliest.*")
        .filter("origin < doc_id")
    )
    occurrences = unresolved.select(
        "doc_id", "hashes", "start", F.lit(1).alias("n_windows")
    )
    return occurrences.join(origins, ["doc_id", "hashes"]).drop("hashes")


def _build_anchor_runs(docs: DataFrame, window: int, with_hashes: bool) -> DataFrame:
    """Return one row per run of consecutive windows in a document that share an anchor."""
    ngram_size = max(window // 3, 1)

    def split_into_runs(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["text"], WHITE_SPACE, lower=False)
            windows = words.windows(window, keep_short=False)
            ngram_hashes = words.hashes(
                np.arange(len(words.starts) - ngram_size + 1), ngram_size
            )
            anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[
                windows.first
            ]
            doc_idx = arrays.parent_indices(windows.counts)
            run_offsets = arrays.run_offsets(doc_idx, anchors)
            run_starts = run_offsets[:-1]
            hashes = pa.nulls(len(run_offsets) - 1, pa.binary())
            if with_hashes:
                hashes = arrays.binary_array(
                    words.hashes(windows.first, window), 8 * run_offsets
                )
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts].view(np.int64),
                    "n_windows": np.diff(run_offsets),
                    "doc_id": batch["doc_id"].take(doc_idx[run_starts]),
                    "start": run_starts - windows.bounds[doc_idx[run_starts]],
                    "hashes": hashes,
                }
            )

    return map_texts(docs, split_into_runs, _ANCHOR_RUN_SCHEMA)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _trace_group(stretches: pa.Table) -> pa.Table:
    """Return a group's duplicate window runs, plus unresolved salted windows with a null origin."""
    stretches = stretches.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = arrays.flat_bytes(stretches["hashes"])
    hashes = data.view(np.int64)
    counts = np.diff(offsets) // 8
    doc_ids = np.repeat(stretches["doc_id"].to_numpy(), counts)
    positions = arrays.concat_ranges(stretches["start"].to_numpy(), counts)

    order = hashes.argsort()
    first_idx = np.empty(len(hashes), np.int64)
    hash_bounds = arrays.run_offsets(hashes[order])
    first_idx[order] = np.repeat(
        np.minimum.reduceat(order, hash_bounds[:-1]), np.diff(hash_bounds)
    )

    duplicate_idx = np.flatnonzero(doc_ids[first_idx] != doc_ids)
    origin_idx = first_idx[duplicate_idx]
    row_numbers = np.arange(len(duplicate_idx))
    run_offsets = arrays.run_offsets(
        doc_ids[duplicate_idx],
        doc_ids[origin_idx],
        positions[duplicate_idx] - row_numbers,
        positions[origin_idx] - row_numbers,
        positions[origin_idx] // _PASSAGE_WINDOWS,
    )
    duplicate_idx = duplicate_idx[run_offsets[:-1]]
    origin_idx = origin_idx[run_offsets[:-1]]
    duplicates = {
        "doc_id": doc_ids[duplicate_idx],
        "start": positions[duplicate_idx],
        "origin": doc_ids[origin_idx],
        "origin_start": positions[origin_idx],
        "n_windows": np.diff(run_offsets),
    }
    is_salted = np.repeat(stretches["is_salted"].to_numpy(), counts)
    is_unresolved = is_salted & (doc_ids[first_idx] == doc_ids)
    unresolved_hashes = arrays.binary_array(
        hashes[is_unresolved], 8 * np.arange(is_unresolved.sum() + 1)
    )
    unresolved = {
        "doc_id": doc_ids[is_unresolved],
        "start": positions[is_unresolved],
        "origin_start": positions[first_idx[is_unresolved]],
        "hashes": unresolved_hashes,
    }
    return pa.concat_tables(
        [pa.table(duplicates), pa.table(unresolved)], promote_options="default"
    )


def _merge_into_passages(traces: DataFrame, window: int) -> DataFrame:
    """Merge adjacent runs into bounded-length word spans (``start`` to ``end``) of their origin."""
    group_keys = ["doc_id", "origin", "shift"]
    end = F.col("origin_start") + F.col("n_windows")
    running_total = F.sum("n_windows").over(
        Window.partitionBy(group_keys).orderBy("origin_start")
    )
    return (
        traces.withColumn("shift", F.col("start") - F.col("origin_start"))
        .withColumn("skipped", end - running_total)
        .groupBy(
            *group_keys, "skipped", F.floor(F.col("origin_start") / _PASSAGE_WINDOWS)
        )
        .agg(
            F.min("origin_start").alias("start"), (F.max(end) + window - 1).alias("end")
        )
    )


def _attach_passage_text(
    candidates: DataFrame, docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Extract each distinct passage from its origin and join it to every shard that needs it."""
    spans = candidates.groupBy(F.col("origin").alias("doc_id"))
    spans = scratch.store(
        spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    origins = filter_by_ids(docs, spans).join(spans, "doc_id")
    texts = map_texts(
        origins, _extract_passages, "origin long, start long, end long, passage binary"
    )
    return candidates.join(texts, ["origin", "start", "end"]).select(
        "shard", "origin", "passage"
    )


def _extract_passages(batches: Batches) -> Batches:
    for batch in batches:
        words = split_words(batch["text"], WHITE_SPACE, lower=False)
        joined, offsets = _join_words(words)
        doc_idx = batch["spans"].value_parent_indices().to_numpy()
        start, end = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        byte_starts = offsets[words.bounds[doc_idx] + start]
        lengths = offsets[words.bounds[doc_idx] + end] + 1 - byte_starts
        for chunk in arrays.chunk_slices(lengths, len(joined)):
            passages = [
                joined[pos : pos + size]
                for pos, size in zip(byte_starts[chunk], lengths[chunk])
            ]
            yield pa.record_batch(
                {
                    "origin": batch["doc_id"].take(doc_idx[chunk]),
                    "start": start[chunk],
                    "end": end[chunk],
                    "passage": passages,
                }
            )


def _join_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Return the space-joined words, padded with a space at each end, and the space offsets."""
    data, offsets = arrays.flat_bytes(
        pc.binary_join_element_wise(b"", words.strings(), b" ")
    )
    return data.tobytes() + b" ", offsets


def _deduplicate_shard(
    docs: pa.Table, passages: pa.Table, automaton_bytes: int
) -> pa.Table:
    words = split_words(docs["text"], WHITE_SPACE, lower=False)
    starts, ends = _find_duplicate_spans(
        words, docs["doc_id"].to_numpy(), passages, automaton_bytes
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    doc_idx = arrays.parent_indices(np.diff(span_offsets))
    first_word = words.bounds[doc_idx]
    spans = pa.StructArray.from_arrays(
        [starts - first_word, ends - first_word], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(
                arrays.lengths_to_offsets(ends - starts)[span_offsets]
            ),
            "spans": arrays.list_array(spans, span_offsets),
            "text": _remove_spans(docs["text"], words, starts, ends, span_offsets),
        }
    )


def _find_duplicate_spans(
    words: Words, doc_ids: np.ndarray, passages: pa.Table, automaton_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the disjoint word spans covered by passages that originate in earlier documents."""
    joined, offsets = _join_words(words)
    # Latin-1 maps bytes to characters one-to-one, so the automaton reports byte offsets.
    text = joined.decode("latin-1")
    doc_idx = arrays.parent_indices(words.counts)
    passages = passages.group_by("passage", use_threads=False).aggregate(
        [("origin", "min")]
    )
    patterns = [
        passage.decode("latin-1") for passage in passages["passage"].to_pylist()
    ]
    origins = passages["origin_min"].to_numpy()
    lengths = np.array([pattern.count(" ") - 1 for pattern in patterns], np.int64)

    starts = ends = np.zeros(0, np.int64)
    for chunk in arrays.chunk_slices(
        [len(pattern) for pattern in patterns], automaton_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, pattern in enumerate(patterns[chunk], chunk.start):
            automaton.add_word(pattern, index)
        automaton.make_automaton()
        matches = chain.from_iterable(automaton.iter(text))
        while len(
            match_batch := np.fromiter(islice(matches, 2 * _MATCH_BATCH_SIZE), np.int64)
        ):
            end, passage = np.searchsorted(offsets, match_batch[::2]), match_batch[1::2]
            start = end - lengths[passage]
            is_valid = (doc_idx[start] == doc_idx[end - 1]) & (
                doc_ids[doc_idx[start]] > origins[passage]
            )
            starts, ends = arrays.merge_spans(
                np.append(starts, start[is_valid]), np.append(ends, end[is_valid])
            )
    return starts, ends


def _remove_spans(
    texts: pa.ChunkedArray,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from the texts."""
    data, offsets = arrays.flat_bytes(texts)
    doc_idx = arrays.parent_indices(np.diff(span_offsets))
    byte_starts = words.offsets_in_texts(starts, doc_idx)
    has_next_word = ends < words.bounds[doc_idx + 1]
    byte_ends = offsets[doc_idx + 1]
    byte_ends[has_next_word] = words.offsets_in_texts(
        ends[has_next_word], doc_idx[has_next_word]
    )
    remaining_bytes = np.delete(
        data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    removed_before = arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    return arrays.binary_array(remaining_bytes, offsets - removed_before).view(
        pa.string()
    )
