"""Subscriptions and consumer offsets for archived topics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.latest import latest_per_key
from millrace.operators.running import (
    min_following,
    with_running_aggregates,
    sum_following,
)
from millrace.sinks import BATCH_COLUMN
from millrace.sources.tables import file_reader

PARTITION = ("topic", "msg_partition")

_OFFSETS_PER_PAGE = 2**12
_OFFSETS_PER_BLOCK = 2**22


def stream_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the output of ``topic_folder_sink`` as messages with no key or offset."""
    return (
        file_reader(spark)
        .text(f"{path}/{BATCH_COLUMN}=*")
        .select(
            F.lit(path).alias("topic"),
            F.lit(None).cast("int").alias("msg_partition"),
            F.lit(None).cast("long").alias("msg_offset"),
            clock.without_zone(F.col("_metadata.file_modification_time")).alias(
                "msg_ts"
            ),
            F.col("value").alias("msg_value"),
        )
    )


def subscribe(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter messages to ``topics``, or return all messages if ``topics`` is None."""
    return (
        messages
        if topics is None
        else messages.filter(F.col("topic").isin(list(topics)))
    )


def union_archives(
    archives: Mapping[str, DataFrame], topics: Sequence[str]
) -> DataFrame:
    """Union the given topics across archives, adding each archive's name as ``origin``."""
    archive_dfs = [
        subscribe(messages, topics).select(F.lit(name).alias("origin"), "*")
        for name, messages in archives.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        archive_dfs,
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    keys = ["group_id", *PARTITION]
    return latest_per_key(commits, keys, ["committed_at", "next_offset"]).drop(
        "committed_at"
    )


def resume(
    messages: DataFrame,
    commits: DataFrame,
    group_id: str,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Return a consumer group's unread messages. Partitions with no commit start at the end."""
    group_commits = subscribe(commits, topics).filter(F.col("group_id") == group_id)
    committed_offsets = broadcast_if_small(latest_committed_offsets(group_commits))
    joined_df = lookup_join(
        subscribe(messages, topics), committed_offsets, PARTITION, "inner"
    )
    return joined_df.filter(F.col("msg_offset") >= F.col("next_offset")).select(
        *messages.columns
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset, unread count and oldest unread time per group and partition.

    Messages are pre-aggregated per page (a fixed-size offset range), except in pages containing a
    committed offset. Reverse running totals per partition then cover any number of groups at once.
    """
    committed_offsets = latest_committed_offsets(commits).withColumn(
        "_offset", F.col("next_offset")
    )
    commit_pages = committed_offsets.select(
        *PARTITION, _page("_offset").alias("_page")
    ).distinct()
    page_lookup = broadcast_if_small(commit_pages.withColumn("_is_open", F.lit(True)))
    paged_messages = messages.withColumn("_page", _page("msg_offset"))
    bucket_offset = F.when(F.col("_is_open"), F.col("msg_offset")).otherwise(
        F.col("_page")
    )
    bucket_stats = (
        lookup_join(paged_messages, page_lookup, [*PARTITION, "_page"])
        .groupBy(*PARTITION, bucket_offset.alias("_offset"))
        .agg(F.count("*").alias("_count"), F.min("msg_ts").alias("_oldest"))
    )
    # Committed offset rows have a null count, so they sort before the message at the same offset.
    running_totals = with_running_aggregates(
        committed_offsets.unionByName(bucket_stats, allowMissingColumns=True),
        PARTITION,
        ["_offset", "_count"],
        F.floor(F.col("_offset") / _OFFSETS_PER_BLOCK),
        unread_count=sum_following(F.col("_count")),
        oldest_unread_ts=min_following(F.col("_oldest")),
    )
    return running_totals.filter(F.col("_count").isNull()).select(
        "group_id", *PARTITION, "next_offset", "unread_count", "oldest_unread_ts"
    )


def _page(offset_col: str) -> Column:
    """Round ``offset_col`` down to the first offset of its page."""
    return F.col(offset_col) - F.pmod(offset_col, F.lit(_OFFSETS_PER_PAGE))
