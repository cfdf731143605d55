"""Create and write tables in the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import scoped_settings
from millrace.sinks import BATCH_COLUMN, Sink
from millrace.storage import SharedPath


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    statement = f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) {_location_clause(spark, location)}"
    spark.sql(statement, {"name": database})


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: str,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a Parquet table and its database if missing. Existing ones are never replaced."""
    if database := table.rpartition(".")[0]:
        ensure_database(spark, database)
    if location and not SharedPath(spark, location).exists():
        SharedPath(spark, location).make_folder()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) "
        f"USING parquet {partition_clause} {_location_clause(spark, location)}",
        {"name": table},
    )


def seed_if_empty(seed_df: DataFrame, table: str) -> bool:
    """Insert ``seed_df`` if the table is empty, and return whether the insert ran."""
    target_df = seed_df.sparkSession.table(table)
    if not target_df.isEmpty():
        return False
    seed_df.select(*target_df.columns).write.insertInto(table)
    return True


def table_sink(table: str, location: str | None = None) -> Sink:
    """Return a sink that writes one table partition per batch, creating the table if needed."""

    def write(records: DataFrame, batch_id: str) -> None:
        spark = records.sparkSession
        batch_df = records.withColumn(BATCH_COLUMN, F.lit(batch_id))
        ensure_table(spark, table, batch_df.schema.toDDL(), location, [BATCH_COLUMN])
        columns = spark.catalog.listColumns(table)
        if not any(
            column.isPartition and column.name == BATCH_COLUMN for column in columns
        ):
            raise ValueError(f"{table} exists but is not partitioned by {BATCH_COLUMN}")
        with scoped_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            batch_df.to(spark.table(table).schema).write.insertInto(
                table, overwrite=True
            )

    return write


def _location_clause(spark: SparkSession, path: str | None) -> str:
    if not path:
        return ""
    # The catalog resolves relative paths against the warehouse, not the working directory.
    escaped = SharedPath(spark, path).absolute.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
