"""Queries that subscribe to, monitor and deduplicate archived topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.routing import entities, route_messages
from millrace.queries.workspace import Workspace
from millrace.sources import topics
from millrace.sources.feeds import FeedFactory, table_feed
from millrace.sources.tables import (
    MESSAGE_SCHEMA,
    read_table,
    stream_files,
    stream_table,
)
from millrace.streaming.counters import (
    upsert_streaming_aggregate,
    route_counts,
    user_activity,
)
from millrace.streaming.dedup import deduplicate_messages
from millrace.streaming.runner import run_stream

ARCHIVES = ("entity_messages", "order_messages", "change_messages")
SUBSCRIPTION = ("address-events", "input-orders", "user-changes", "enriched-users")


def union_topics(
    spark: SparkSession,
    tables_dir: str,
    subscribed_topics: Sequence[str] = SUBSCRIPTION,
) -> DataFrame:
    """Union the messages of the subscribed topics across all archives."""
    archives = {name: read_table(spark, tables_dir, name) for name in ARCHIVES}
    return topics.union_archives(archives, subscribed_topics)


def resume_from_commits(
    spark: SparkSession,
    tables_dir: str,
    group_id: str = "user-enrichment-consumer",
    subscribed_topics: Sequence[str] | None = None,
) -> DataFrame:
    """Resume streaming from a consumer group's committed offsets, by default for all its topics."""
    workspace = Workspace(spark, "resume")
    messages_df = stream_table(spark, tables_dir, "entity_messages").drop("msg_key")
    commits_df = read_table(spark, tables_dir, "offset_commits")
    run_stream(
        topics.resume(messages_df, commits_df, group_id, subscribed_topics),
        workspace.sink,
        workspace.settings,
    )
    return workspace.results(messages_df.schema)


def consumer_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each consumer group's lag in messages, per partition."""
    messages_df = read_table(spark, tables_dir, "entity_messages").unionByName(
        read_table(spark, tables_dir, "order_messages")
    )
    return topics.compute_consumer_lag(
        messages_df, read_table(spark, tables_dir, "offset_commits")
    )


def stream_drop_resent(
    spark: SparkSession, tables_dir: str, feed_factory: FeedFactory = table_feed
) -> DataFrame:
    """Deduplicate the message stream, including across restarts."""
    workspace = Workspace(spark, "distinct-messages")
    feed = feed_factory(spark, tables_dir, "entity_messages")
    deduplicated_df = deduplicate_messages(
        feed.stream.select("topic", "msg_ts", "msg_key", "msg_value")
    )
    for _ in feed.deliveries():
        run_stream(deduplicated_df, workspace.sink, workspace.settings)
    return workspace.results(deduplicated_df.schema)


def stream_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert counts of routed, inferred and rejected messages per topic and hour into a table."""
    workspace = Workspace(spark, "route-counts")
    counts_df = route_counts(
        route_messages(stream_table(spark, tables_dir, "entity_messages"))
    )
    hourly_df = counts_df.withColumnRenamed("period_start", "hour_start")
    table = upsert_streaming_aggregate(
        hourly_df, ["topic", "hour_start"], workspace / "counts", workspace.settings
    )
    return table.read().select(*hourly_df.columns)


def checkpointed_run(
    spark: SparkSession, tables_dir: str, stop_at: str = "2025-03-16"
) -> DataFrame:
    """Count each user's messages before ``stop_at``, then resume from checkpoint for the rest."""
    workspace = Workspace(spark, "user-activity")
    messages_df = read_table(spark, tables_dir, "entity_messages")
    before_cutoff = F.col("msg_ts") < clock.instant(stop_at)
    for predicate in (before_cutoff, ~before_cutoff):
        messages_df.filter(predicate).write.mode("append").parquet(workspace / "inbox")
        input_df = stream_files(spark, workspace / "inbox", MESSAGE_SCHEMA)
        activity_df = user_activity(entities(input_df, ["name"]))
        table = upsert_streaming_aggregate(
            activity_df, ["user_id"], workspace / "activity", workspace.settings
        )
    return table.read().select(*activity_df.columns)
