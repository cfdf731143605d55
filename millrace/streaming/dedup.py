"""Deduplicate messages in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.records import JSON_TIME_FORMATS


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop producer retries by deduplicating on topic, timestamp, key and payload.

    The state holds one SHA-256 digest per message and never expires, so nothing is dropped as late.
    """
    content = F.to_json(
        F.struct("topic", "msg_ts", "msg_key", "msg_value"), JSON_TIME_FORMATS
    )
    hashed = messages.withColumn("_digest", F.unhex(F.sha2(content, 256)))
    return hashed.dropDuplicates(["_digest"]).drop("_digest")
