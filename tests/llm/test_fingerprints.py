"""Tests for one-permutation hashing fingerprints, checked against exact Jaccard similarity."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from millrace.llm.fingerprints import (
    FingerprintConfig,
    compare_revisions,
    fingerprint_documents,
)
from tests.builders import frame, collect_sorted_rows
from tests.llm import models
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)
from tests.plans import executed_plan

REVISION_SCHEMA = "doc_id long, text string, edited_text string, other_id long"


def jaccard_estimate_errors(spark, config, pairs):
    rows = [(doc_id, *pair, None) for doc_id, pair in enumerate(pairs)]
    similarity_df = compare_revisions(frame(spark, rows, REVISION_SCHEMA), config)
    estimates = collect_sorted_rows(similarity_df, "doc_id", "near_edited")
    return [estimate - models.jaccard(*pairs[doc_id]) for doc_id, estimate in estimates]


@pytest.mark.parametrize(("words", "bits"), [(8, 8), (60, 4), (1200, 8)])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, words, bits):
    generator = TextGenerator()
    prefix_length = words * 5 // 6
    prefixes = [generator.text(prefix_length) for _ in range(120)]
    pairs = [
        [f"{prefix} {generator.text(words - prefix_length)}" for _ in range(2)]
        for prefix in prefixes
    ]
    errors = jaccard_estimate_errors(spark, FingerprintConfig(bits=bits), pairs)
    assert abs(mean(errors)) < 0.012
    assert max(map(abs, errors)) < 0.2


def test_long_texts_are_not_truncated(spark):
    generator = TextGenerator()
    prefix = generator.text(30_000)
    (error,) = jaccard_estimate_errors(
        spark, FingerprintConfig(), [(prefix, f"{prefix} {generator.text(30_000)}")]
    )
    assert abs(error) < 0.15


def test_equal_words_give_equal_fixed_size_fingerprints_without_shuffle_or_udf(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "two SPACES")]
    result_df = fingerprint_documents(documents(spark, rows, 1))
    fingerprints = [row.fingerprint for row in result_df.collect()]
    words = [tuple((text or "").encode().lower().split()) for _, text in rows]
    assert {len(bytes.fromhex(fingerprint)) for fingerprint in fingerprints} == {128}
    assert (
        len(set(zip(words, fingerprints, strict=True)))
        == len(set(words))
        == len(set(fingerprints))
    )
    assert not any(
        node in executed_plan(result_df) for node in ("Exchange", "Python", "InArrow")
    )


def test_compare_revisions_handles_missing_or_duplicate_other_document(spark):
    rows = [
        (1, "a", None, 2),
        (2, "a", "a", 9),
        (2, "a", "a", None),
        (None, None, "", 1),
    ]
    similarity_df = compare_revisions(
        with_clashing_columns(frame(spark, rows, REVISION_SCHEMA))
    )
    rounded_columns = [F.round(name) for name in ("near_edited", "near_other")]
    assert collect_sorted_rows(similarity_df, "doc_id", *rounded_columns) == [
        (None, 1, 0),
        (1, 0, 1),
        (2, 1, None),
        (2, 1, None),
    ]
    assert compare_revisions(frame(spark, [], REVISION_SCHEMA)).collect() == []


def test_rejects_invalid_config():
    for kwargs in ({"bins": 100}, {"bins": 1}, {"bits": 3}):
        with pytest.raises(ValueError):
            FingerprintConfig(**kwargs)
