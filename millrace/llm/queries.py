"""Run each corpus operator on a directory of tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, language_id
from millrace.llm.decontamination import find_contamination
from millrace.llm.expressions import normalize_whitespace
from millrace.llm.extraction.main_text import extract_main_text, train_labeller
from millrace.llm.licenses import NAME_TEMPLATES, scan_licenses
from millrace.llm.near_dedup import near_duplicate_groups
from millrace.llm.substring_dedup import remove_duplicate_spans
from millrace.llm.token_counts import count_tokens
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.llm.vocabulary import Vocabulary
from millrace.sources.tables import table_path
from millrace.storage import work_folder

CONTEXT_LENGTH = 1024
END_OF_DOCUMENT = 2


def read(spark: SparkSession, tables: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the ``tables`` directory."""
    return spark.read.parquet(table_path(tables, table))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark and a digest of matched items."""
    contamination = find_contamination(
        read(spark, tables), read(spark, tables, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read(spark, tables), Vocabulary.load())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_groups(read(spark, tables))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's match positions for the three base licenses, and all its labels."""
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(NAME_TEMPLATES)
    )
    return scan_licenses(read(spark, tables)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        _join_distinct_labels(base_notices["label"]).alias("base_labels"),
        _join_distinct_labels(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return remove_duplicate_spans(read(spark, tables)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read(spark, tables, "pages")
    extracted = extract_main_text(pages, train_labeller(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return digests of each document's token ids and of the decoded text."""
    vocabulary = Vocabulary.load()
    encoded = bpe.encode(read(spark, tables), vocabulary).withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2("id_bytes", 256)}
    )
    decoded = bpe.decode(encoded, vocabulary, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = work_folder(spark, "token-files")
    write_token_files(
        read(spark, tables), output_dir, Vocabulary.load(), END_OF_DOCUMENT
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        F.crc32("id_bytes").alias("ids_crc32"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
