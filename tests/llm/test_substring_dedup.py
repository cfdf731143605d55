"""Tests for substring deduplication, checked against a reference that tracks every window seen."""

import pytest

from millrace.llm.substring_dedup import TaskLimits, remove_duplicate_spans
from tests.llm import models
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_faulty_rows,
)

SMALL_SIZING = TaskLimits(
    traced_bytes=2000, crowded_windows=40, shard_bytes=4000, automaton_bytes=700
)


def assert_matches_reference(spark, texts, window, sizing):
    result_df = remove_duplicate_spans(
        documents(spark, with_faulty_rows(texts)), window, sizing
    )
    actual = collect_by_doc_id(result_df, "n_words", "n_removed", "text", "spans")
    summary = {
        doc_id: (*row[:2], models.spaced_words(row[2]))
        for doc_id, row in actual.items()
    }
    assert summary == models.remove_repeated_substrings(texts, window)
    for doc_id, (_, n_removed, text, spans) in actual.items():
        assert sum(end - start for start, end in spans) == n_removed
        assert n_removed or text == (texts[doc_id] or "")


@pytest.mark.parametrize("sizing", [TaskLimits(), SMALL_SIZING])
def test_removal_of_injected_duplicates_matches_reference(spark, sizing):
    generator = TextGenerator()
    base_text = generator.text(400)
    common_passage = generator.text(70)
    long_text = generator.text(12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        generator.edited(long_text, 3),
        "la " * 3000,
        "la " * 50,
    ]
    texts += [
        "tick tock " * 40,
        "tock tick " * 25,
        f"{generator.text(60)} " * 2,
        base_text.upper(),
    ]
    for size in (49, 50, 51):
        passage = generator.text(size)
        texts += [f"a{size} {passage} b", f"c{size} {passage} d".replace(" ", "\n\t ")]
    texts += [generator.edited(base_text, n_edits) for n_edits in range(12)]
    texts += [
        f"{generator.text(size)} {common_passage} {generator.text(60 - size)}"
        for size in range(60)
    ]
    doc_ids = generator.random.sample(range(-(2**62), 2**62, 2**40), len(texts))
    assert_matches_reference(spark, dict(zip(doc_ids, texts)), 50, sizing)


@pytest.mark.parametrize("sizing, copies", [(TaskLimits(), 1500), (SMALL_SIZING, 30)])
def test_removes_excerpt_repeated_after_high_frequency_passage(spark, sizing, copies):
    passage = TextGenerator(2).words(200)
    texts = {
        doc_id: " ".join(
            [
                *passage,
                f"before{doc_id}",
                *passage[doc_id % 140 :][:60],
                f"after{doc_id}",
            ]
        )
        for doc_id in range(copies)
    }
    assert_matches_reference(spark, texts, 50, sizing)


def test_short_windows_on_random_text_match_reference(spark):
    rng = TextGenerator(1).random
    texts = {
        doc_id: " ".join(rng.choices(["a", "b", "ab"], k=doc_id % 40))
        for doc_id in range(150)
    }
    assert_matches_reference(spark, texts, 8, SMALL_SIZING)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {1: "p q r", 2: " Title\n\np q r\nEnd,\tfor  now\np  q r"}
    actual = collect_by_doc_id(
        remove_duplicate_spans(documents(spark, texts), window=3), "text", "spans"
    )
    assert actual == {
        1: ("p q r", []),
        2: (" Title\n\nEnd,\tfor  now\n", [(1, 4), (7, 10)]),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
