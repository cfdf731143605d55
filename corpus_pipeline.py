"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``docs``, including extra ones. Rows with a null ``doc_id``
are dropped, and duplicate ids keep the row with the maximum text. Empty input yields empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, language_id
from millrace.llm.corpus import deduplicate_by_id, stored, replace_texts, exclude_ids
from millrace.llm.decontamination import find_contamination
from millrace.llm.near_dedup import near_duplicate_groups
from millrace.llm.queries import read
from millrace.llm.substring_dedup import remove_duplicate_spans
from millrace.llm.vocabulary import Vocabulary
from millrace.session import build_session
from millrace.storage import Scratch, SharedPath, materialize

MIN_LANGUAGE_SCORE = 0.55


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The language classifier is trained on the labels in ``docs``. If there are no labels, every
    document that contains a letter is kept.
    """
    docs = deduplicate_by_id(docs)
    model = language_id.train(docs)
    if not model.families:
        return docs.filter(language_id.has_letter("text"))
    rejected = language_id.identify(docs, model).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return exclude_ids(docs, stored(rejected, "rejected-languages"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, near_duplicate_groups(docs).filter("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in earlier documents, and drop documents left with no words."""
    docs = deduplicate_by_id(docs)
    changed = stored(
        remove_duplicate_spans(docs).filter("n_removed > 0").drop("spans"), "shortened"
    )
    shortened = replace_texts(docs, changed.filter("n_removed < n_words"))
    return exclude_ids(docs, changed).union(shortened)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the ``benchmark`` table."""
    docs = deduplicate_by_id(docs)
    contamination = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return exclude_ids(docs, contamination.filter("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens``, ``ids`` and the decoded ``text``."""
    vocabulary = Vocabulary.load()
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    # Materialize before decoding; otherwise every task would hold two Python workers.
    encoded = stored(
        bpe.encode(docs, vocabulary).select("doc_id", n_tokens, "ids"), "token-ids"
    )
    return bpe.decode(encoded, vocabulary, keep=encoded.columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read(spark, sf_dir)
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        name, last_stage = STAGES[-1]
        return stored(last_stage(spark, docs, sf_dir), name)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result to ``<output>/<stage name>``.

    A checkpoint is moved into place only once it is complete, and checkpointed stages are skipped.
    An interrupted run therefore resumes after its last completed stage. Use a different ``output``
    for different input tables.
    """
    docs = read(spark, sf_dir)
    output_dir = SharedPath(spark, output)
    for name, stage in STAGES:
        checkpoint_path = output_dir / name
        if not checkpoint_path.exists():
            staging_path = output_dir / f"{name}.unfinished-{uuid.uuid4().hex[:12]}"
            materialize(stage(spark, docs, sf_dir), str(staging_path))
            staging_path.move_to(checkpoint_path)
        docs = spark.read.parquet(str(checkpoint_path))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a shared folder for each stage's result"
    )
    args = parser.parse_args()
    run_with_checkpoints(build_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
