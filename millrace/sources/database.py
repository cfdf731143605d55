"""Read a relational database table in parallel. Requires the database's JDBC driver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.session import default_parallelism


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over JDBC in parallel, range-partitioned on the integer column ``key``.

    The partitions do not form a consistent snapshot. Record the log position before reading and
    replay the log from there; applying those changes as upserts makes the copy consistent.
    """
    properties = dict(options or {})
    bounds_query = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower_bound or 0,
        upperBound=upper_bound or 0,
        numPartitions=partitions or default_parallelism(spark),
        properties=properties,
    )
