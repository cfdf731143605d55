"""Schemas and readers for the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.session import default_parallelism
from millrace.storage import SharedPath

MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp_ntz, "
    "msg_key string, msg_value string"
)
COMMIT_SCHEMA = (
    "group_id string, topic string, msg_partition int, next_offset bigint, "
    "committed_at timestamp_ntz"
)
CHANGE_LOG_SCHEMA = (
    "source_db string, source_table string, log_file string, log_pos bigint, log_row int, "
    "op string, id bigint, old_name string, old_email string, new_name string, new_email string, "
    "changed_at timestamp_ntz"
)
USERS_SCHEMA = "id bigint, name string, email string"
DOCUMENT_SCHEMA = "doc_key string, modified_at timestamp_ntz, doc_json string"

SCHEMAS = {
    "entity_messages": MESSAGE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "change_messages": MESSAGE_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
    "users_snapshot": USERS_SCHEMA,
    "users_backup": USERS_SCHEMA,
    "users_replica": f"{USERS_SCHEMA}, loaded_at timestamp_ntz",
    "user_documents": DOCUMENT_SCHEMA,
}

# By default, Spark's file source ignores files more than a week older than the newest one.
ALL_FILES_OPTIONS = {"maxFileAge": "365000d"}


def table_path(folder: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch-read a table. Schema columns missing from the files, such as ``msg_key``, are null."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table as a stream."""
    return stream_files(spark, table_path(folder, table), SCHEMAS[table])


def stream_files(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a folder.

    Each batch reads whole files up to ``batch_bytes``, which defaults to ``default_batch_bytes``.
    """
    if SharedPath(spark, path).is_file():
        # The file source only accepts folders and globs, so convert the file name to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_reader(spark, batch_bytes).schema(schema).parquet(path)


def file_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that reads files of any age in size-limited batches."""
    max_bytes = batch_bytes or default_batch_bytes(spark)
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, **ALL_FILES_OPTIONS)


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the batch size in bytes that fills one wave of tasks."""
    bytes_per_task = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return bytes_per_task * default_parallelism(spark)
