"""Tests for the corpus pipeline, using a synthetic corpus with one case per filtering rule."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import frame, collect_sorted_rows, write_parquet
from tests.llm.builders import TextGenerator, collect_by_doc_id, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(tmp_path):
    """Write the documents and benchmark tables; return the input rows and expected output texts."""
    da_generator = TextGenerator(0, "ko ret sen hus by")
    es_generator = TextGenerator(0, "la mi cor da ñe")
    clean_texts = {
        doc_id: (da_generator if doc_id % 2 else es_generator).text(150)
        for doc_id in range(100, 120)
    }
    benchmark_text = da_generator.text(30)
    unique_text = da_generator.text(90)
    prefixes = {
        doc_id: " ".join(clean_texts[doc_id].split()[:60]) for doc_id in (103, 105, 107)
    }
    rejected_texts = {
        1: None,
        2: "",
        3: "12 34 !!",
        200: clean_texts[101],
        201: da_generator.edited(clean_texts[101], 2),
        203: f"{prefixes[105]} {prefixes[107]}",
        205: f"{da_generator.text(100)} {benchmark_text}",
        None: da_generator.text(50),
    }
    expected_texts = {
        **clean_texts,
        207: f"{da_generator.text(700)} {benchmark_text}",
        209: da_generator.text(20_000),
        211: f"{unique_text}\n",
    }
    texts = [
        *{
            **expected_texts,
            **rejected_texts,
            211: f"{unique_text}\n{prefixes[103]}",
        }.items(),
        (100, clean_texts[100]),
    ]
    rows = [
        (
            doc_id,
            text,
            "es" if doc_id in clean_texts and doc_id % 2 == 0 else "da",
            None,
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    write_parquet(tmp_path / "documents.parquet", rows, SCHEMA)
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, benchmark_text)],
        "item_id long, text string",
    )
    return rows, expected_texts


def test_pipeline_applies_all_filters_and_keeps_clean_documents(
    spark, corpus, tmp_path, library_ids
):
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_by_doc_id(result_df, "n_tokens", "ids", "text") == {
        doc_id: (len(library_ids(text)), library_ids(text), text)
        for doc_id, text in corpus[1].items()
    }


def test_filter_stages_preserve_schema_and_update_n_chars(spark, corpus, tmp_path):
    docs_df = input_df = with_clashing_columns(frame(spark, corpus[0], SCHEMA))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
    expected = {
        doc_id: (text, len(text), "in the way") for doc_id, text in corpus[1].items()
    }
    assert collect_by_doc_id(docs_df, "text", "n_chars", "score") == expected


def test_language_filter_without_labels_drops_only_texts_with_no_letters(
    spark, corpus, tmp_path
):
    unlabelled_df = frame(spark, corpus[0], SCHEMA).withColumn(
        "lang", F.lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, unlabelled_df, str(tmp_path)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == sorted(
        {row[:1] for row in corpus[0] if (row[0] or 0) > 3}
    )


def test_empty_input_returns_no_tokens(spark, corpus, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_from_last_checkpoint(spark, corpus, tmp_path, monkeypatch):
    calls = []

    def filter_short_texts(spark, docs, sf_dir):
        calls.append("short")
        return docs.filter("n_chars < 10")

    def select_ids_failing_once(spark, docs, sf_dir):
        calls.append("ids")
        if calls.count("ids") == 1:
            return docs.select(F.raise_error("ended").cast("long").alias("doc_id"))
        return docs.select("doc_id")

    stages = [("short", filter_short_texts), ("ids", select_ids_failing_once)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    paths = str(tmp_path), str(tmp_path / "stages")
    with pytest.raises(Exception, match="ended"):
        corpus_pipeline.run_with_checkpoints(spark, *paths)
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run_with_checkpoints(spark, *paths), "doc_id"
        ) == [(1,), (2,), (3,)]
    assert calls == ["short", "ids", "ids"]
