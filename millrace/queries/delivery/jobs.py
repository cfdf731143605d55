"""Jobs that load records from sources into sinks."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import routing
from millrace.operators.addresses import USER_DETAILS
from millrace.operators.records import ENTITY_FIELDS, MESSAGE_ORDER, ORDER_FIELDS
from millrace.queries.workspace import POSITION_SCHEMA, Workspace, texts
from millrace.session import default_parallelism
from millrace.sinks.folders import read_folder
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.feeds import FeedFactory, table_feed
from millrace.sources.tables import MESSAGE_SCHEMA, table_path
from millrace.streaming.runner import run_stream


def configured_job_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ``latest_records`` job and return the records written to its enabled sink."""
    workspace = Workspace(spark, "latest-records")
    archive_path = table_path(tables, "entity_messages")
    workspace.run_job(
        "latest_records", archive_path, parallelism=default_parallelism(spark)
    )
    details_schema = texts("entity_type", *USER_DETAILS, "source_type")
    output_df = workspace.results(
        f"user_id string, msg_ts timestamp_ntz, {details_schema}", "latest", "json"
    )
    return output_df.withColumnRenamed("msg_ts", "published_at")


def topic_relay_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ``topic_relay`` job and return its parsed JSON output."""
    workspace = Workspace(spark, "topic-relay")
    workspace.run_job("topic_relay", table_path(tables, "entity_messages"))
    schema = texts("source_type", *ENTITY_FIELDS, "message", "raw_message")
    return workspace.results(schema, "records", "json").withColumnRenamed(
        "timestamp", "payload_ts"
    )


def document_warehouse_job(
    spark: SparkSession, tables: str, first_load_before: str = "2025-03-16"
) -> DataFrame:
    """Upsert documents by user id in two loads: those before the cutoff date, then the rest."""
    workspace = Workspace(spark, "document-warehouse")
    collection_path = table_path(tables, "user_documents")
    for since, before in (("", first_load_before), (first_load_before, "")):
        workspace.run_job(
            "document_warehouse", collection_path, since=since, before=before
        )
    return KeyedTable(
        spark, workspace / "users", ["user_id"], ["modified_at", "doc_key"]
    ).read()


def warehouse_user_upsert(
    spark: SparkSession, tables: str, feed: FeedFactory = table_feed
) -> DataFrame:
    """Upsert streamed user messages, replacing each user's entire row with the latest message."""
    workspace = Workspace(spark, "user-warehouse")
    source = feed(spark, tables, "entity_messages")
    users_df = routing.users(routing.entities(source.stream, USER_DETAILS))
    table = KeyedTable(spark, workspace / "users", ["user_id"], MESSAGE_ORDER).create(
        users_df.schema
    )
    for _ in source.deliveries():
        run_stream(users_df, table, workspace.settings)
    return table.read().select("user_id", *USER_DETAILS, "msg_ts")


def file_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ``order_landing`` job and union its JSON and Parquet output, labelled by format."""
    workspace = Workspace(spark, "order-landing")
    workspace.run_job("order_landing", table_path(tables, "order_messages"))
    schema = f"{POSITION_SCHEMA}, msg_day date, {texts(*ORDER_FIELDS)}"
    dfs_by_format = {
        name: workspace.results(schema, name, name) for name in ("json", "parquet")
    }
    return _union_with_labels(dfs_by_format, "file_format")


def fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ``topic_fan_out`` job and summarize each sink's output by topic partition."""
    workspace = Workspace(spark, "topic-fan-out")
    table = f"message_archive_{uuid.uuid4().hex[:12]}"
    workspace.run_job(
        "topic_fan_out", table_path(tables, "entity_messages"), table=table
    )
    dfs_by_sink = {
        name: workspace.results(MESSAGE_SCHEMA, name, "json")
        for name in ("relay", "audit")
    }
    if spark.catalog.tableExists(table):
        dfs_by_sink["archive"] = spark.table(table).select(
            *dfs_by_sink["relay"].columns
        )
    return (
        _union_with_labels(dfs_by_sink, "sink_name")
        .groupBy("sink_name", "topic", "msg_partition")
        .agg(
            F.count("*").alias("record_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.col("msg_value").isNull()).alias("null_payloads"),
            F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("payload_bytes"),
        )
    )


def console_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ``topic_preview`` job, which defaults to the console sink, and return every line."""
    workspace = Workspace(spark, "topic-preview")
    job = workspace.run_job("topic_preview", table_path(tables, "entity_messages"))
    return read_folder(
        spark, f"{job.folder}/printed", f"{POSITION_SCHEMA}, printed_line string"
    )


def dropped_record_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ``user_emissions`` job, which configures no reject sink, and return its counts."""
    workspace = Workspace(spark, "user-emissions")
    job = workspace.run_job("user_emissions", table_path(tables, "entity_messages"))
    return job.outcomes().drop("step")


def _union_with_labels(dfs_by_label: dict[str, DataFrame], label_col: str) -> DataFrame:
    dfs = [
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, dfs)
