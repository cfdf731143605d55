"""Tests for pre-tokenization and token counting, checked against the tokenizer library."""

import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from millrace.llm.token_counts import count_tokens, merged_length
from millrace.llm.vocabulary import Vocabulary, WordCache, pretokenize_batch
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, TextGenerator, documents

FRAGMENTS = [*" \n\t\xa0 \x85\x1c'.,!sé1語", "  ", "'re", "ab", "<|endoftext|>"]
TRICKY_TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=3))
@example(["\n\n<|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(library_ids, texts):
    words = pretokenize_batch(pa.array(texts))
    decoded_words = [word.decode() for word in words.strings().to_pylist()]
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert sum(map(library_ids, decoded_words[start:end]), []) == library_ids(text)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merged_length("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert merged_length("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 1
    assert merged_length("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert merged_length("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert [merged_length(piece, {}) for piece in ("", "a", "ab")] == [0, 1, 2]


def test_counts_match_tokenizer_library_for_every_row(spark, vocabulary, library_ids):
    texts = [*EDGE_CASE_TEXTS, TextGenerator().text(60_000), "ab" * 40_000, " " * 5000]
    rows = [*enumerate(texts), (3, "again"), (3, "again"), (None, "no id")]
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(documents(spark, rows), vocabulary)
    ) == sort_rows(expected)


def test_empty_input_returns_no_counts(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_word_cache_recomputes_only_after_exceeding_capacity():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), capacity=2
    )
    batches = ([b"a", b"bb"], [b"bb", b"ccc"], [b"a"])
    assert [cache(pa.array(words)) for words in batches] == [[1, 2], [2, 3], [1]]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
