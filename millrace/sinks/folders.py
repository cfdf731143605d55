"""Write and read folders of JSON Lines or Parquet files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.records import JSON_TIME_FORMATS
from millrace.operators.reuse import quoted
from millrace.sinks import BATCH_COLUMN, Sink
from millrace.storage import SharedPath, empty_dataframe

FORMATS = ("json", "parquet")

# Compressed text files are not splittable across tasks, so keep them small.
_LINES_PER_COMPRESSED_FILE = 100_000


def folder_sink(
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    keep_nulls: bool = False,
    compression: str | None = None,
) -> Sink:
    """Return a sink that writes each batch to its own subfolder, making retries idempotent."""
    if file_format not in FORMATS:
        raise ValueError(f"Unknown file format {file_format!r}; use one of {FORMATS}")
    write_options = {"keep_nulls": keep_nulls, "compression": compression}

    def write(records: DataFrame, batch_id: str) -> None:
        if partition_by:
            batch_df = _rebalance_partitions(records, partition_by).withColumn(
                BATCH_COLUMN, F.lit(batch_id)
            )
            _replace(
                batch_df,
                path,
                file_format,
                [*partition_by, BATCH_COLUMN],
                **write_options,
            )
        else:
            _replace(
                records, batch_folder(path, batch_id), file_format, [], **write_options
            )

    return write


def batch_folder(path: str, batch_id: str) -> str:
    """Return the path where an unpartitioned ``folder_sink`` writes a batch, even an empty one."""
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def topic_folder_sink(path: str, compression: str | None = None) -> Sink:
    """Return a sink that emulates a topic by writing each ``msg_value`` as one line of text.

    ``compression`` is a Spark codec name. Readers detect the codec from the file extension.
    """
    max_lines = _LINES_PER_COMPRESSED_FILE if compression else None

    def write(messages: DataFrame, batch_id: str) -> None:
        lines = messages.select("msg_value", F.lit(batch_id).alias(BATCH_COLUMN))
        _replace(
            lines,
            path,
            "text",
            [BATCH_COLUMN],
            compression=compression,
            file_rows=max_lines,
        )

    return write


def overwrite_date_partitions(
    df: DataFrame, path: str, date_col: str, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Write ``df`` partitioned by ``date_col`` and return the full stored dataset.

    Overwrites all existing partitions by default. With ``date_range``, overwrites exactly the
    partitions in that inclusive range and skips rows outside it.
    """
    spark = df.sparkSession
    folder = SharedPath(df.sparkSession, path)
    prefix = f"{date_col}="
    partitions = [name for name in folder.names() if name.startswith(prefix)]
    if date_range:
        df = df.filter(F.col(date_col).between(*date_range))
        partitions = [
            name
            for name in partitions
            if f"{prefix}{date_range[0]}" <= name <= f"{prefix}{date_range[1]}"
        ]
    files_before = {name: (folder / name).names() for name in partitions}
    _replace(_rebalance_partitions(df, [date_col]), path, "parquet", [date_col])
    for name, files in files_before.items():
        if (folder / name).names() == files:
            _replace(
                empty_dataframe(spark, df.drop(date_col).schema),
                str(folder / name),
                "parquet",
                [],
            )
    return read_folder(spark, path, df.schema)


def write_partitioned(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder, partitioned by low-cardinality columns, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_folder(df.sparkSession, path, df.schema)


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder, or return an empty DataFrame if it does not exist."""
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not SharedPath(spark, path).exists():
        return empty_dataframe(spark, read_schema)
    df = spark.read.schema(read_schema).format(file_format).load(path)
    return df.select(*map(quoted, read_schema.names))


def _rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Skewed partitions are split."""
    return df.hint("rebalance", *partition_by)


def _replace(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    keep_nulls: bool = False,
    compression: str | None = None,
    file_rows: int | None = None,
) -> None:
    writer = df.write.format(file_format).partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    if file_rows:
        writer = writer.option("maxRecordsPerFile", file_rows)
    if file_format == "json":
        writer = writer.options(ignoreNullFields=not keep_nulls, **JSON_TIME_FORMATS)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)
