"""Example plugins showing how to add a custom source, processor and sink.

On the command line, ``--plugins millrace.queries.delivery.plugins`` calls ``register``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.job import Plugins
from millrace.queries.workspace import Workspace, texts
from millrace.sinks import Sink
from millrace.sinks.folders import folder_sink
from millrace.sources.tables import USERS_SCHEMA, table_path


def users_dump(spark: SparkSession, path: str) -> DataFrame:
    """Source plugin: read a Parquet dump of the users table as records."""
    users_df = spark.read.schema(USERS_SCHEMA).parquet(path)
    user_id = F.col("id").cast("string").alias("user_id")
    return users_df.select(
        user_id, "name", "email", F.lit("table").alias("source_type")
    )


def hash_field(records: DataFrame, field: str) -> DataFrame:
    """Processor plugin: replace a field with its SHA-256 hex digest, without normalising it."""
    return records.withColumn(field, F.sha2(field, 256))


def export_folder(spark: SparkSession, path: str) -> Sink:
    """Sink plugin: write Parquet files to a directory."""
    return folder_sink(path)


def register(registry: Plugins) -> None:
    """Register the plugins under the type names used in job configs."""
    registry.sources["users_dump"] = users_dump
    registry.processors["hash_field"] = hash_field
    registry.sinks["export_folder"] = export_folder


def custom_plugin_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ``masked_users`` job with these plugins and return the exported users."""
    workspace = Workspace(spark, "masked-users")
    registry = Plugins()
    register(registry)
    workspace.run_job(
        "masked_users", table_path(tables_dir, "users_snapshot"), registry
    )
    return workspace.results(texts("user_id", "name", "email", "source_type"), "masked")
