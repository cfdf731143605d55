"""Flatten user documents with the columns ``doc_key``, ``modified_at`` and ``doc_json``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.addresses import ADDRESS_DETAILS, USER_DETAILS
from millrace.operators.parsing import with_json_elements, with_json_fields
from millrace.operators.routing import ADDRESS, USER


def document_users(documents: DataFrame) -> DataFrame:
    """Return one row per document with the user's details and the size of the address array."""
    return _parse_documents(documents).select(
        "user_id",
        "doc_key",
        "modified_at",
        *USER_DETAILS,
        F.size("addresses").alias("address_count"),
    )


def extract_document_entities(documents: DataFrame) -> DataFrame:
    """Explode each document into a user row (``record_no`` 0) and one row per address object."""
    # Prepend an empty object as a placeholder for the user, so addresses are numbered from 1.
    elements = F.posexplode(F.concat(F.array(F.lit("{}")), "addresses")).alias(
        "record_no", "_part"
    )
    exploded_df = _parse_documents(documents).select(
        "doc_key", "modified_at", "user_id", *USER_DETAILS, elements
    )
    is_user = F.col("record_no") == 0
    return (
        with_json_fields(exploded_df, "_part", ADDRESS_DETAILS, valid_flag="_is_object")
        .filter("_is_object")
        .select(
            "doc_key",
            "record_no",
            F.when(is_user, USER).otherwise(ADDRESS).alias("entity_type"),
            "user_id",
            *(F.when(is_user, F.col(name)).alias(name) for name in USER_DETAILS),
            *ADDRESS_DETAILS,
            "modified_at",
        )
    )


def document_records(documents: DataFrame) -> DataFrame:
    """Extract document entities and add a message envelope so topic processors can order them.

    Each document is treated as its own topic. A null ``modified_at`` defaults to the Unix epoch.
    """
    envelope = {
        "topic": F.col("doc_key"),
        "msg_partition": F.lit(0),
        "msg_offset": F.col("record_no").cast("long"),
        "msg_ts": F.coalesce("modified_at", clock.instant("1970-01-01")),
        "source_type": F.lit("document"),
    }
    return (
        extract_document_entities(documents).withColumns(envelope).drop("modified_at")
    )


def _parse_documents(documents: DataFrame) -> DataFrame:
    users = with_json_fields(documents, "doc_json", ["user_id", *USER_DETAILS])
    return with_json_elements(users, "doc_json", "addresses")
