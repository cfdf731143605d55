"""Select documents by id while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small
from millrace.operators.reuse import quoted
from millrace.session import default_parallelism
from millrace.storage import materialize, work_folder


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Only the ids and the rows with duplicate ids are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = stored(duplicate_ids, "repeated-ids")
    row = F.struct(*map(quoted, docs.columns))
    max_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. Materialize ``ids`` first, as it is counted."""
    return _join_by_id(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``. Materialize ``ids`` first, as it is counted."""
    return _join_by_id(docs, ids, "left_anti")


def _join_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    joined = docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", how)
    return joined.select(*map(quoted, docs.columns))


def replace_texts(docs: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace ``text`` by ``doc_id`` and update ``n_chars`` if present. Drop unmatched rows."""
    joined = docs.drop("text").join(replacements.select("doc_id", "text"), "doc_id")
    if "n_chars" in docs.columns:
        joined = joined.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return joined.select(*map(quoted, docs.columns))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in a new shared directory, which is kept as the result reads from it."""
    return materialize(df, work_folder(df.sparkSession, label), compression="zstd")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def group_count(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return the group count needed to cap groups at ``group_size`` and balance all tasks."""
    return max(4 * default_parallelism(df.sparkSession), -(-total_size // group_size))
