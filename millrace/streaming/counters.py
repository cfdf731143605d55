"""Running counts over routed records. The aggregations also work on batch DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.rejects import REJECT_REASON
from millrace.operators.routing import is_address, is_user
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.runner import StreamSettings, run_batches


def route_counts(
    records: DataFrame, interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count user, address, rejected and inferred-type records per topic and period.

    State is only one row per topic and period, so it is never evicted and late data always counts.
    """
    is_routed = F.col(REJECT_REASON).isNull()
    period_start = clock.period_start(
        clock.period_index(F.col("msg_ts"), interval), interval
    )
    return records.groupBy("topic", period_start.alias("period_start")).agg(
        F.count_if(is_routed & is_user()).alias("user_count"),
        F.count_if(is_routed & is_address()).alias("address_count"),
        F.count_if(~is_routed).alias("rejected_count"),
        F.count_if(is_routed & F.col("entity_type").isNull()).alias("inferred_count"),
        (F.count_if(~is_routed) / F.count("*")).alias("rejected_share"),
    )


def user_activity(routed_df: DataFrame) -> DataFrame:
    """Return message counts by type, the last-seen timestamp and the latest name for each user."""
    latest_user = F.max(F.when(is_user(), F.struct(*MESSAGE_ORDER, "name")))
    return routed_df.groupBy("user_id").agg(
        F.count_if(is_user()).alias("user_count"),
        F.count_if(is_address()).alias("address_count"),
        F.max("msg_ts").alias("last_seen"),
        latest_user["name"].alias("name"),
    )


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], path: str, settings: StreamSettings
) -> KeyedTable:
    """Run a streaming aggregation and upsert each batch's updated rows into a table."""
    table = KeyedTable(agg_df.sparkSession, path, keys, version=["as_of_batch"])

    def with_version(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("as_of_batch", F.lit(batch_id).cast("long"))

    table.create(with_version(agg_df, 0).schema)
    run_batches(
        agg_df,
        lambda df, batch_id: table.upsert(with_version(df, batch_id)),
        settings,
        "update",
    )
    return table
