"""Write messages to Kafka. Requires the ``spark-sql-kafka`` package."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sinks import Sink


def kafka_sink(
    bootstrap_servers: str,
    topic: str,
    order: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> Sink:
    """Return an at-least-once sink that publishes ``msg_value``, keyed by ``msg_key`` if present.

    With ``order``, each key's messages are sorted by those columns. Kafka only preserves ordering
    per producer, so all messages for a key in a batch are sent from the same task.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        **(options or {}),
    }

    def write(messages: DataFrame, batch_id: str) -> None:
        if order:
            messages = messages.repartition("msg_key").sortWithinPartitions(*order)
        key_cols = (
            [F.col("msg_key").alias("key")] if "msg_key" in messages.columns else []
        )
        output_df = messages.select(*key_cols, F.col("msg_value").alias("value"))
        output_df.write.format("kafka").options(**kafka_options).mode("append").save()

    return write
