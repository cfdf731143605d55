"""Tests for decontamination with the positional index, checked against a brute-force search."""

from itertools import combinations

import pytest

from millrace.llm.decontamination import (
    build_index,
    contamination,
    find_contamination,
    find_matches,
    open_index,
)
from tests.builders import frame, collect_sorted_rows
from tests.llm import models
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_clashing_columns,
    with_faulty_rows,
)

CONTAMINATION_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return with_clashing_columns(frame(spark, items, "item_id long, text string"))


def test_contamination_matches_reference_across_segments_and_blocks(spark, tmp_path):
    generator = TextGenerator()
    long_item = generator.words(40)
    short_item = generator.words(14)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:25])),
        (2, " ".join(short_item)),
        (3, "Straße"),
    ]
    items += [
        (4, None),
        (5, "..."),
        (6, "na " * 60),
        (None, "no item id"),
        (2, "same id"),
    ]
    injected_texts = [
        f"{generator.text(9)} {', '.join(long_item).title().replace('É', 'é')}! {generator.text(9)}",
        " ".join(long_item[:12]),
        " ".join(long_item[12:25]),
        " ".join(long_item[:13] + ["gap"] + long_item[13:]),
        " ".join(short_item[:13] + ["filler"] * 247),
        " ".join(short_item[:13] + ["filler"] * 248),
        "na " * 30_000,
        "with no item id, and the same id",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *injected_texts,
                *(generator.text(80) for _ in range(30)),
            ]
        )
    )

    docs_df = documents(spark, with_faulty_rows(texts))
    build_index(docs_df, str(tmp_path / "index"), segment_bytes=2000)
    index_df = open_index(spark, str(tmp_path / "index"))
    matches_df = find_matches(index_df, benchmark(spark, items * 2), block_bytes=400)
    actual = collect_by_doc_id(
        contamination(index_df, matches_df), *CONTAMINATION_COLUMNS
    )

    assert index_df.select("segment").distinct().count() > 5
    assert actual == models.contamination(texts, items)
    first_injected_id = len(EDGE_CASE_TEXTS)
    assert [actual[first_injected_id + n][1] for n in (1, 2, 3)] == [0, 13, 40]
    assert [actual[first_injected_id + n][3] for n in (4, 5)] == [True, False]


def test_near_matches_respect_word_order_and_document_boundaries(spark, tmp_path):
    texts = [
        "a b c d",
        "x a b x c d",
        "a x b x c d",
        "a x x b x c d",
        "b a c d",
        "x a b",
        "c d",
    ]
    index_df = build_index(
        documents(spark, enumerate(texts), 1), str(tmp_path / "index")
    )
    assert collect_sorted_rows(
        find_matches(index_df, benchmark(spark, [(1, "a b c d")]), slop=2)
    ) == [
        (0, "1", 0, 4, True),
        (1, "1", 1, 6, False),
        (2, "1", 0, 6, False),
    ]


def test_near_match_search_finds_same_documents_as_brute_force(spark, tmp_path):
    rng, slop = TextGenerator().random, 2
    texts = {doc_id: rng.choices("abcde", k=12) for doc_id in range(150)}
    items = {item_id: tuple(rng.choices("abcde", k=4)) for item_id in range(8)}
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    index_df = build_index(docs_df, str(tmp_path / "index"))
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )

    expected = {
        (doc_id, str(item_id))
        for doc_id, words in texts.items()
        for item_id, phrase in items.items()
        if any(
            phrase in combinations(words[start : start + 4 + slop], 4)
            for start in range(len(words))
        )
    }
    assert (
        set(
            collect_sorted_rows(
                find_matches(index_df, benchmark_df, slop=slop), "doc_id", "item_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("texts", "items"), [({}, [(1, "a")]), ({1: "a b", 2: None}, [])]
)
def test_handles_empty_documents_or_benchmark(spark, texts, items):
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_doc_id(result_df, *CONTAMINATION_COLUMNS) == models.contamination(
        texts, items
    )
