"""Tests for license scanning. The edited notices are synthetic."""

from millrace.llm.licenses import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    Template,
    scan_licenses,
)
from tests.llm import models
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_faulty_rows,
)


def test_finds_every_occurrence_of_license_names(spark):
    generator = TextGenerator()
    fragments = [
        "MIT",
        "mit",
        "License",
        "apache",
        "General",
        "public",
        "license,",
        "mİt",
        "-",
        "xmit",
    ]
    random_texts = [
        " ".join(generator.random.choices(fragments, k=size)) for size in range(120)
    ]
    long_text = f"{generator.text(50_000)} GNU general\npublic_license"
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *random_texts, "mit license " * 500, long_text])
    )
    result_df = scan_licenses(documents(spark, with_faulty_rows(texts)), NAME_TEMPLATES)

    def find_expected_matches(words):
        return sorted(
            (start, start + len(phrase), template_index, template.label, 1.0)
            for template_index, template in enumerate(NAME_TEMPLATES)
            for phrase in [tuple(models.alphanumeric_words(template.text))]
            for start, ngram in enumerate(models.ngrams(words, len(phrase)))
            if ngram == phrase
        )

    words_by_doc_id = {
        doc_id: models.alphanumeric_words(text) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(words), find_expected_matches(words))
        for doc_id, words in words_by_doc_id.items()
    }
    assert collect_by_doc_id(result_df, "n_words", "notices") == expected


def test_merges_only_nearby_alignment_diagonals_into_one_span(spark):
    words = [f"w{i}" for i in range(20)]
    cases = {
        "verbatim": (["x", *words, "y"], [(1, 21, 1.0)]),
        "inserted": (
            [*words[:10], "x", "y", "z", "x", "y", *words[10:]],
            [(0, 25, 0.8)],
        ),
        "deleted": ([*words[:9], *words[11:]], [(0, 18, 0.9)]),
        "replaced": ([*words[:9], "x", *words[10:]], [(0, 20, 0.95)]),
        "twice": ([*words, *words], [(0, 20, 1.0), (20, 40, 1.0)]),
        "torn apart": ([*words[:10], *["x"] * 30, *words[10:]], []),
        "swapped": ([*words[10:], *words[:10]], []),
        "a fragment": (words[:13], []),
    }
    docs_df = documents(
        spark, enumerate(" ".join(case_words) for case_words, _ in cases.values())
    )
    actual = collect_by_doc_id(
        scan_licenses(docs_df, [Template("w", " ".join(words), 0.7)]), "notices"
    )
    for doc_id, (name, (_, expected)) in enumerate(cases.items()):
        assert [
            (notice.start, notice.end, notice.score) for notice in actual[doc_id][0]
        ] == expected, name


def test_labels_all_known_notices_and_ignores_unrelated_text(spark):
    generator = TextGenerator()
    texts = [
        f"{generator.text(20)}\n# {notice.text}. {generator.text(20)}"
        for notice in NOTICE_TEMPLATES
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (-1, "a driving license under the general law")]
    )
    actual = collect_by_doc_id(scan_licenses(docs_df), "notices.label")
    assert all(
        notice.label in actual[doc_id][0]
        for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    )
    assert actual[-1] == ([],)


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, {1: "MIT License"}), []).collect() == [
        (1, 2, [])
    ]
