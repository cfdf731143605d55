"""Tests for language identification, using synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import language_id
from tests.builders import frame, collect_sorted_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)

# Languages in the same family share all but two of their syllables.
SYLLABLES = {
    "da": "ko ret sen hus øj by",
    "no": "ko ret sen hus øy gjø",
    "sv": "ko ret sen hus ö ck",
    "es": "la mi cor da ñe ción",
    "pt": "la mi cor da nhe ção",
    "xx": "жу ми ра ко",
}


def labelled_frame(spark, rows):
    return with_clashing_columns(frame(spark, rows, "lang string, text string"))


def generate_examples(seed, n_per_language, n_words):
    generators = {
        language: TextGenerator(seed, syllables)
        for language, syllables in SYLLABLES.items()
    }
    return [
        (language, generator.text(n_words))
        for language, generator in generators.items()
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    noisy_rows = [
        (None, "ko ret"),
        ("da", None),
        ("zz", "1234"),
        *[("sv", "ko ret ö")] * 300,
    ]
    return language_id.train(
        labelled_frame(spark, generate_examples(0, 60, 40) + noisy_rows),
        max_examples=240,
    )


def test_trains_one_classifier_per_language_pair_within_family(model):
    actual = [(family.languages, family.duels.shape[1]) for family in model.families]
    assert actual == [(("da", "no", "sv"), 3), (("es", "pt"), 1), (("xx",), 0)]


def test_distinguishes_related_languages_in_unseen_text(model):
    languages, texts = zip(*generate_examples(1, 100, 15))
    predicted, scores = model.predict(pa.array(texts))
    assert np.mean(predicted == np.array(languages)) > 0.98
    assert np.median(scores) > 0.8


def test_prediction_uses_full_text_and_is_independent_of_batching(model):
    mostly_spanish = TextGenerator(2, SYLLABLES["sv"]).text(3000) + TextGenerator(
        2, SYLLABLES["es"]
    ).text(90_000)
    texts = [*EDGE_CASE_TEXTS, mostly_spanish]
    batch_predictions = model.predict(pa.array(texts))
    single_predictions = [
        model.predict(pa.array([text], pa.string())) for text in texts
    ]
    assert batch_predictions[0][-1] == "es"
    assert batch_predictions[1] == pytest.approx(
        [scores[0] for _, scores in single_predictions], abs=1e-5
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "hus")]
    predictions = language_id.identify(documents(spark, rows, 1), model).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id and 0 <= row.score <= has_letter
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("en", "a")], ("en", 1.0))]
)
def test_supports_training_on_zero_or_one_language(spark, rows, expected):
    model = language_id.train(labelled_frame(spark, rows))
    assert collect_sorted_rows(
        language_id.identify(documents(spark, {1: "word"}), model)
    ) == [(1, *expected)]
    assert language_id.identify(documents(spark, []), model).collect() == []


def test_rejects_high_cardinality_label_column(spark):
    training_df = spark.range(300).selectExpr("string(id) AS lang", "'a' AS text")
    with pytest.raises(ValueError, match="languages"):
        language_id.train(training_df)
