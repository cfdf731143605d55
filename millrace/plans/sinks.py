"""Built-in sink plugins. Each takes a SparkSession and its configured options."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.records import MESSAGE_ORDER, published_columns, record_to_json
from millrace.sinks import Sink
from millrace.sinks.catalog import table_sink
from millrace.sinks.console import console_sink
from millrace.sinks.folders import folder_sink
from millrace.sinks.kafka import kafka_sink
from millrace.sinks.keyed_table import KeyedTable


def kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, object] | None = None,
    with_envelope: bool = False,
    keep_nulls: bool = False,
) -> Sink:
    """Create a sink that publishes each record to a Kafka topic as an unkeyed JSON message."""
    sink = kafka_sink(bootstrap_servers, topic, options=options)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        value = record_to_json(batch_df, with_envelope, keep_nulls)
        sink(batch_df.select(value.alias("msg_value")), batch_id)

    return write_batch


def file(
    spark: SparkSession,
    path: str,
    format: str = "json",
    by_day: bool = False,
    with_envelope: bool = False,
    keep_nulls: bool = False,
    compression: str | None = None,
) -> Sink:
    """Create a JSON Lines or Parquet file sink, partitioned by ``msg_day`` if ``by_day`` is set."""
    partition_cols = {"msg_day": F.to_date("msg_ts").alias("msg_day")} if by_day else {}
    sink = folder_sink(path, format, list(partition_cols), keep_nulls, compression)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        sink(
            batch_df.select(
                *published_columns(batch_df, with_envelope), *partition_cols.values()
            ),
            batch_id,
        )

    return write_batch


def console(spark: SparkSession, path: str, max_lines: int = 20) -> Sink:
    """Create a stdout sink. All lines are saved to ``path``, by default in the job directory."""
    return console_sink(path, max_lines)


def table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    with_envelope: bool = False,
) -> Sink:
    """Create a sink that appends records to a catalog table."""
    sink = table_sink(name, location)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        sink(batch_df.select(*published_columns(batch_df, with_envelope)), batch_id)

    return write_batch


def keyed_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    version: Sequence[str] = MESSAGE_ORDER,
    tombstone: str | None = None,
) -> Sink:
    """Create a sink that upserts into a table, keeping the highest version for each key."""
    return KeyedTable(spark, path, keys, version, tombstone)


def connector(
    spark: SparkSession, format: str, options: Mapping[str, object] | None = None
) -> Sink:
    """Create an at-least-once append sink for any Spark data source on the classpath."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        writer = batch_df.select(*published_columns(batch_df)).write.format(format)
        writer.options(**options or {}).mode("append").save()

    return write_batch


def doris(
    spark: SparkSession,
    fenodes: str,
    table: str,
    options: Mapping[str, object] | None = None,
) -> Sink:
    """Create a sink for an Apache Doris table, specified as ``database.table``."""
    doris_options = {
        "doris.fenodes": fenodes,
        "doris.table.identifier": table,
        **(options or {}),
    }
    return connector(spark, "doris", doris_options)


SINKS = {
    "kafka": kafka,
    "file": file,
    "console": console,
    "table": table,
    "keyed_table": keyed_table,
    "doris": doris,
    "connector": connector,
}
