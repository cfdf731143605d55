"""Built-in source plugins. Each takes a SparkSession and its configured options."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.records import ENTITY_FIELDS, to_records
from millrace.sources.database import read_database_table
from millrace.sources.documents import document_records, document_users
from millrace.sources.kafka import read_kafka
from millrace.sources.tables import DOCUMENT_SCHEMA, MESSAGE_SCHEMA, stream_files
from millrace.sources.topics import subscribe


def kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    group_id: str = "millrace",
    starting_offsets: str = "latest",
    options: Mapping[str, object] | None = None,
    extraction: str = "lenient",
    fields: Sequence[str] = ENTITY_FIELDS,
    keep_text: bool = True,
    skip_null_payloads: bool = False,
) -> DataFrame:
    """Stream Kafka topics. ``extraction`` is ``lenient``, ``json`` or ``none`` (raw messages)."""
    messages_df = read_kafka(
        spark, bootstrap_servers, topics, group_id, starting_offsets, options
    )
    return _records(messages_df, extraction, fields, keep_text, skip_null_payloads)


def archive(
    spark: SparkSession,
    path: str,
    topics: Sequence[str] | None = None,
    batch_megabytes: int | None = None,
    extraction: str = "lenient",
    fields: Sequence[str] = ENTITY_FIELDS,
    keep_text: bool = True,
    skip_null_payloads: bool = False,
) -> DataFrame:
    """Replay archived topics (all by default) as if they were streamed from Kafka.

    Each micro-batch reads whole files up to ``batch_megabytes``, by default sized to the cluster.
    """
    raw_df = stream_files(
        spark, path, MESSAGE_SCHEMA, batch_megabytes and batch_megabytes << 20
    )
    messages_df = subscribe(raw_df, topics)
    return _records(messages_df, extraction, fields, keep_text, skip_null_payloads)


def documents(
    spark: SparkSession,
    path: str,
    shape: str = "entities",
    modified_from: str | None = None,
    modified_before: str | None = None,
) -> DataFrame:
    """Read exported documents as user and address ``entities``, or as ``users`` (one row each).

    Documents with a null ``modified_at`` are included unless ``modified_before`` is set.
    """
    parsers = {"entities": document_records, "users": document_users}
    if shape not in parsers:
        raise ValueError(f"Unknown shape {shape!r}; use one of {sorted(parsers)}")
    df = spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    modified_at = F.col("modified_at")
    if modified_from:
        df = df.filter(
            modified_at.isNull() | (modified_at >= clock.instant(str(modified_from)))
        )
    if modified_before:
        df = df.filter(modified_at < clock.instant(str(modified_before)))
    return parsers[shape](df)


def table(spark: SparkSession, name: str, streaming: bool = False) -> DataFrame:
    """Read a table from the Spark catalog."""
    return (spark.readStream if streaming else spark.read).table(name)


def connector(
    spark: SparkSession,
    format: str,
    options: Mapping[str, object] | None = None,
    schema: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Read from any Spark data source on the classpath."""
    reader = (spark.readStream if streaming else spark.read).format(format)
    return (reader.schema(schema) if schema else reader).options(**options or {}).load()


def mongodb(
    spark: SparkSession,
    uri: str,
    database: str,
    collection: str,
    schema: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Read a MongoDB collection. Streaming reads emit the full document after each change."""
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "change.stream.publish.full.document.only": "true",
    }
    return connector(spark, "mongodb", options, schema, streaming)


def _records(
    df: DataFrame,
    extraction: str,
    fields: Sequence[str],
    keep_text: bool,
    skip_nulls: bool,
) -> DataFrame:
    if skip_nulls:
        df = df.filter(F.col("msg_value").isNotNull())
    return df if extraction == "none" else to_records(df, fields, extraction, keep_text)


SOURCES = {
    "kafka": kafka,
    "archive": archive,
    "documents": documents,
    "table": table,
    "jdbc": read_database_table,
    "mongodb": mongodb,
    "connector": connector,
}
