"""Tests for word splitting and hashing, flat array helpers and deduplication by document ID."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import arrays
from millrace.llm.corpus import deduplicate_by_id
from millrace.llm.expressions import lower_ascii, normalize_whitespace
from millrace.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.builders import collect_sorted_rows
from tests.llm import models
from tests.llm.builders import EDGE_CASE_TEXTS, documents


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(), max_size=6))
def test_split_words_matches_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    cases = [(NOT_ALPHANUMERIC, True, models.alphanumeric_words)]
    for separators, lower, reference_split in [
        *cases,
        (WHITE_SPACE, False, models.spaced_words),
    ]:
        words = split_words(sliced, separators, lower)
        actual = arrays.list_array(words.vocabulary.take(words.codes), words.bounds)
        assert actual.to_pylist() == [reference_split(text) for text in texts]


def test_ngram_hashes_are_equal_iff_words_are_equal():
    texts = ["a b c a b c b a", "c a  b\nc", "ab c a", "a bc a"]
    words = split_words(pa.array(texts), WHITE_SPACE, lower=False)
    windows = words.windows(3, keep_short=False)
    ngrams = [ngram for text in texts for ngram in models.ngrams(text.split(), 3)]
    hashes = words.hashes(windows.first, 3).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_merges_only_overlapping_spans():
    starts, ends = arrays.merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 3, 9]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5, 9], [5, 9, 10])


def test_oversized_item_gets_its_own_chunk():
    chunks = arrays.chunk_slices(np.array([2, 2, 9, 0, 4, 1]), 4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_deduplicate_by_id_keeps_max_text(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_normalization_expressions_modify_only_ascii(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS[1:]))
    result_df = docs_df.select(
        "text", lower_ascii("text"), normalize_whitespace("text")
    )
    for text, lowercased, normalized in result_df.collect():
        assert lowercased.encode() == text.encode().lower()
        assert normalized.encode() == b" ".join(models.spaced_words(text))
