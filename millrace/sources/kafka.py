"""Read topics from Kafka. Requires the ``spark-sql-kafka`` package."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import clock


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    group_id: str = "millrace",
    starting_offsets: str = "latest",
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream messages from ``topics``. ``options`` are passed through to the connector."""
    reader = spark.readStream.format("kafka").options(
        **{
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": ",".join(topics),
            "groupIdPrefix": group_id,
            "startingOffsets": starting_offsets,
            **(options or {}),
        }
    )
    return reader.load().select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        clock.without_zone(F.col("timestamp")).alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
