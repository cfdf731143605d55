"""Identify languages in two stages: first the family, then the language within it.

All classifiers are linear support vector machines over hashed byte n-grams. Families use
one-vs-rest classifiers. Languages within a family use one-vs-one classifiers, each of which can
focus on the few n-grams that distinguish its pair of languages.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.corpus import select_texts
from millrace.llm.tasks import Batches, map_texts, ship_package
from millrace.storage import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# ISO 639-1 codes by family. All other labels are grouped into one additional family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER = r"\p{L}"
_FEATURE_BITS = 13
_FEATURES = 1 << _FEATURE_BITS
_GRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_LETTERS_ONLY = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256))
_PADDING = 0xFF
_EXCERPT_WORDS = (2, 5, 12)
_MAX_CELLS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class Family:
    """A group of related languages, with one weight column per language pair."""

    languages: tuple[str, ...]
    duels: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language by one-vs-one voting, and its minimum pairwise margin.

        Ties are broken by total margin.
        """
        num_languages = len(self.languages)
        rows = np.arange(len(features))
        margins = np.zeros((len(features), num_languages, num_languages))
        margins[:, *np.triu_indices(num_languages, 1)] = features @ self.duels
        margins = margins - margins.transpose(0, 2, 1)
        predicted = ((margins > 0).sum(2) + np.tanh(margins.mean(2)) / 2).argmax(1)
        predicted_margins = margins[rows, predicted]
        predicted_margins[rows, predicted] = np.inf
        return np.array(self.languages, object)[predicted], predicted_margins.min(1)


@dataclass(frozen=True)
class LanguageModel:
    """A two-stage language classifier, with one column of ``weights`` per family."""

    families: tuple[Family, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and a confidence score that is 0.5 on a decision boundary."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        contains_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        valid_rows = np.flatnonzero(
            contains_letter.to_numpy(zero_copy_only=False) & bool(self.families)
        )
        for chunk, features in _extract_features(texts.take(valid_rows)):
            family_scores = features @ self.weights
            sorted_scores = np.sort(
                np.pad(family_scores, ((0, 0), (1, 0)), constant_values=-np.inf)
            )
            family_margins = (sorted_scores[:, -1] - sorted_scores[:, -2]) / 2
            for family_id, family in enumerate(self.families):
                in_family = family_scores.argmax(1) == family_id
                rows = valid_rows[chunk][in_family]
                languages[rows], margins = family.decide(features[in_family])
                scores[rows] = (
                    1 + np.tanh(2 * np.minimum(family_margins[in_family], margins))
                ) / 2
        return languages, scores


def train(
    labelled: DataFrame,
    max_examples: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of at most ``max_examples`` rows, split evenly by language.

    The sample is deduplicated and depends only on the texts. Rows with a null label or no letters
    are ignored. Each classifier is fitted as a separate task.
    """
    valid_rows = labelled.select("lang", "text").filter(has_letter("text")).dropna()
    distinct_counts = valid_rows.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(distinct_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"At most {min(MAX_LANGUAGES, max_examples)} languages can be learned"
        )

    groups = _group_by_family(sorted(text_counts), families)
    class_pairs = [
        (group, tuple(sorted(set(text_counts) - set(group)))) for group in groups
    ]
    class_pairs += [
        ((first,), (second,))
        for group in groups
        for first, second in combinations(group, 2)
    ]
    with Scratch(labelled.sparkSession, "language-sample") as scratch:
        weights = _fit_classifiers(
            scratch.store(_sample_per_language(valid_rows, text_counts, max_examples)),
            class_pairs,
        )

    offsets = len(groups) + arrays.lengths_to_offsets(
        [comb(len(group), 2) for group in groups]
    )
    pairwise_weights = [
        weights[:, start:end] for start, end in zip(offsets, offsets[1:])
    ]
    return LanguageModel(
        tuple(map(Family, groups, pairwise_weights)), weights[:, : len(groups)]
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based on its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Rows are processed independently without a shuffle, so duplicate rows and
    rows with null IDs are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            languages, scores = broadcast_model.value.predict(batch["text"])
            columns = {"lang_pred": pa.array(languages, pa.string()), "score": scores}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return map_texts(
        select_texts(docs), predict, "doc_id long, lang_pred string, score double"
    )


def has_letter(column_name: str) -> Column:
    """Check whether the column contains a letter, which language identification requires."""
    return F.col(column_name).rlike(_LETTER)


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    groups: dict[str | None, list[str]] = {}
    for language in languages:
        groups.setdefault(family_by_language.get(language), []).append(language)
    return [tuple(group) for group in groups.values()]


def _sample_per_language(
    valid_rows: DataFrame, text_counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample the lowest-hash texts per language, pre-filtering to keep the shuffle small."""
    quota = max_examples // max(len(text_counts), 1)
    fractions = [
        (language, 2 * (quota + 20) / count) for language, count in text_counts.items()
    ]
    fractions = _create_lookup_table(
        valid_rows.sparkSession, fractions, lang="string", share="double"
    )
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = valid_rows.join(fractions, "lang").filter(
        uniform_hash <= F.col("share")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(uniform_hash, "text"))
    ranked = candidates.select("lang", "text").distinct().withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= quota)


def _fit_classifiers(
    sample: DataFrame, class_pairs: list[tuple[Sequence[str], Sequence[str]]]
) -> np.ndarray:
    """Fit one weight column per (positive languages, negative languages) pair."""
    spark = sample.sparkSession
    ship_package(spark)
    class_labels = [
        (classifier_id, language, sign)
        for classifier_id, class_pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), class_pair)
        for language in languages
    ]
    class_labels = _create_lookup_table(
        spark, class_labels, contest="int32", lang="string", sign="int32"
    )
    examples = sample.join(class_labels, "lang").repartition(
        4 * len(class_pairs) + 1, "contest"
    )
    fitted = examples.groupBy("contest").applyInArrow(
        _fit_binary_classifier, "contest int, weights binary"
    )
    weights = np.zeros((_FEATURES, len(class_pairs)), np.float32)
    for classifier_id, weight_bytes in fitted.collect():
        weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _create_lookup_table(
    spark: SparkSession, rows: list[tuple], **types: str
) -> DataFrame:
    """Build a broadcast table via Arrow, as a plain list would start extra Python workers."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return F.broadcast(spark.createDataFrame(table))


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    """Fit one classifier on full texts, augmented with excerpts so it handles short input."""
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    rng, texts = np.random.default_rng(0), []
    for text in examples["text"].to_pylist():
        words = text.split()
        starts = rng.integers(len(words), size=len(_EXCERPT_WORDS))
        texts += [
            text,
            *(" ".join(words[pos : pos + n]) for pos, n in zip(starts, _EXCERPT_WORDS)),
        ]
    vectors = [
        (np.flatnonzero(row).astype(np.int16), row[row != 0])
        for _, features in _extract_features(pa.array(texts, pa.large_string()))
        for row in features
    ]
    signs = np.repeat(examples["sign"].to_numpy(), 1 + len(_EXCERPT_WORDS))
    weights = _fit_linear_svm(vectors, signs.tolist(), rng)
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
    )


def _fit_linear_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: list[int],
    rng: np.random.Generator,
    epochs: int = 4,
) -> np.ndarray:
    """Minimise the hinge loss over sparse unit vectors, with balanced class weights.

    Uses dual coordinate descent (Hsieh et al., ICML 2008).
    """
    class_weights = {sign: len(signs) / (2 * signs.count(sign)) for sign in set(signs)}
    weights = np.zeros(_FEATURES, np.float32)
    duals = [0.0] * len(signs)
    for _ in range(epochs):
        for i in rng.permutation(len(signs)).tolist():
            (indices, values), sign = vectors[i], signs[i]
            margin_violation = 1 - sign * float(weights.take(indices) @ values)
            dual = min(max(duals[i] + margin_violation, 0), class_weights[sign])
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * sign * values
                duals[i] = dual
    return weights


def _extract_features(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's slice and the square roots of its texts' relative n-gram frequencies."""
    for chunk in arrays.chunk_slices(
        pc.binary_length(texts).to_numpy() + _FEATURES, _MAX_CELLS_PER_CHUNK
    ):
        counts = _ngram_counts(texts[chunk]).astype(np.float32)
        yield chunk, np.sqrt(counts / counts.sum(1, keepdims=True))


def _ngram_counts(texts: pa.Array) -> np.ndarray:
    """Count hashed byte n-grams after lowercasing and collapsing ASCII non-letters to one space."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    padded = pc.binary_join_element_wise(b"", lowercased, bytes([_PADDING] * 3), b" ")
    data, offsets = arrays.flat_bytes(padded)
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    extra_spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] == 0x20))
    data = np.delete(data, extra_spaces)
    offsets = offsets - np.searchsorted(extra_spaces, offsets)

    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    counts = np.zeros((len(texts) + 1) << _FEATURE_BITS, np.int64)
    for start in range(0, len(four_grams), _MAX_CELLS_PER_CHUNK):
        chunk = four_grams[start : start + _MAX_CELLS_PER_CHUNK].copy()
        rows = arrays.parent_indices(np.diff(offsets.clip(start, start + len(chunk))))
        # N-grams starting in the padding overlap the next text, so count them in a discarded row.
        rows[data[start : start + len(chunk)] == _PADDING] = len(texts)
        rows <<= _FEATURE_BITS
        for size, multiplier in _GRAM_MULTIPLIERS.items():
            ngrams = chunk & np.uint32(256**size - 1)
            buckets = ngrams * np.uint32(multiplier) >> np.uint32(32 - _FEATURE_BITS)
            counts += np.bincount(rows + buckets, minlength=len(counts))
    return counts.reshape(-1, _FEATURES)[:-1]
