"""Tests for min-max signatures and near-duplicate groups, checked against all-pairs comparison."""

import pyarrow as pa
import pytest

from millrace.llm.minmax_hash import ShingleSets, band_keys
from millrace.llm.near_dedup import (
    SimilarityConfig,
    _prefix_pairs,
    near_duplicate_groups,
)
from millrace.storage import Scratch
from tests.builders import frame, collect_sorted_rows
from tests.llm import models
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_faulty_rows,
)

GROUP_COLUMNS = ("n_shingles", "component_id", "kept")


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def signature_pairs(n_pairs, shared, union):
    """Return signatures for set pairs with intersection size ``shared`` and union size ``union``."""
    n_exclusive = (union - shared) // 2
    word_ranges = [(0, shared + n_exclusive), (n_exclusive, union)]
    texts = [
        [numbered_words(pair_id, *word_range) for pair_id in range(n_pairs)]
        for word_range in word_ranges
    ]
    return [ShingleSets.of(pa.array(side), 1).signatures(64) for side in texts]


def test_min_and_max_hashes_are_unbiased_with_lower_variance_than_independent_hashes():
    left, right = signature_pairs(3000, shared=2, union=4)
    matches = left == right
    assert matches[:, :64].mean() == pytest.approx(0.5, abs=0.01)
    assert matches[:, 64:].mean() == pytest.approx(0.5, abs=0.01)
    assert matches.mean(axis=1).var() < 0.8 * 0.25 / 128


@pytest.mark.parametrize(("shared", "union"), [(3, 4), (60, 80)])
def test_pairs_at_the_threshold_share_a_band(shared, union):
    left, right = (
        band_keys(signatures, 4) for signatures in signature_pairs(2000, shared, union)
    )
    assert (left == right).any(axis=1).all()


def corpus():
    generator = TextGenerator()
    base_text = generator.text(120)
    boilerplate = generator.text(100)
    long_text = generator.text(40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        generator.edited(long_text, 300),
    ]
    texts += ["É b", "é B", "one  two", "ONE two"]
    texts += [numbered_words("at", 0, 79), numbered_words("at", 0, 104)]
    texts += [numbered_words("below", 0, 78), numbered_words("below", 0, 104)]
    texts += [numbered_words("chain", 10 * step, 10 * step + 100) for step in range(25)]
    texts += [
        generator.edited(base_text, n_edits) for n_edits in range(7) for _ in range(20)
    ]
    texts += [f"{boilerplate} {generator.text(size)}" for size in range(8, 70)]
    texts += [generator.edited(text, 2) for text in texts[-20:]]
    return dict(zip(generator.random.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("small_bucket", [1, 32])
def test_groups_match_all_pairs_reference(spark, small_bucket):
    texts = corpus()
    docs_df = documents(spark, with_faulty_rows(texts))
    actual = collect_by_doc_id(
        near_duplicate_groups(docs_df, SimilarityConfig(small_bucket=small_bucket)),
        *GROUP_COLUMNS,
    )
    assert actual == models.near_duplicate_groups(texts)
    for prefix, n_groups in [("atw", 1), ("beloww", 2), ("chainw", 1)]:
        doc_ids = [
            doc_id for doc_id, text in texts.items() if (text or "").startswith(prefix)
        ]
        assert len({actual[doc_id][1] for doc_id in doc_ids}) == n_groups


def test_candidate_pairs_are_bounded_for_large_groups_and_shared_boilerplate(
    spark, monkeypatch
):
    generator = TextGenerator()
    size = 1000
    pair_counts = []
    original_store = Scratch.store
    base_text = generator.text(120)
    boilerplate = generator.text(90)
    texts = [generator.text(50)] * size + [
        generator.edited(base_text, 1) for _ in range(size)
    ]
    texts += [f"{boilerplate} {numbered_words(i, 0, 25)}" for i in range(size)]

    def store_and_count_pairs(scratch, df):
        stored_df = original_store(scratch, df)
        pair_counts.append(stored_df.count() if "b" in df.columns else 0)
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_and_count_pairs)
    actual = collect_by_doc_id(
        near_duplicate_groups(documents(spark, enumerate(texts))), "component_id"
    )
    assert actual == {
        doc_id: (doc_id if doc_id >= 2 * size else doc_id - doc_id % size,)
        for doc_id in actual
    }
    assert len(actual) == 3 * size and size <= max(pair_counts) < 20 * size


def test_prefix_pairs_prunes_variants_below_similarity_threshold(spark):
    def make_prefix_rows(doc_id, cluster_id, initial_remaining):
        return [
            (shingle, doc_id, cluster_id, 100, initial_remaining - shingle, [])
            for shingle in range(5)
        ]

    cluster_rows = [
        row for doc_id in range(200) for row in make_prefix_rows(doc_id, 0, 95)
    ]
    dissimilar_rows = [
        row
        for doc_id in range(200, 400)
        for row in make_prefix_rows(doc_id, doc_id, 85)
    ]
    schema = (
        "shingle long, doc_id long, clan long, size long, rest long, sketch array<long>"
    )
    pairs_df = _prefix_pairs(
        frame(
            spark,
            [*cluster_rows, *dissimilar_rows, *make_prefix_rows(400, 400, 86)],
            schema,
        ),
        75,
    )
    assert collect_sorted_rows(pairs_df, "x.doc_id", "y.doc_id") == [
        (doc_id, 400) for doc_id in range(200)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
