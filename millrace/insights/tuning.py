"""Measure the effect of timeout, retention and debounce gap settings on real traffic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.insights.traffic import quantiles, with_lateness
from millrace.operators.addresses import attachment_status, with_nearest_users
from millrace.operators.debounce import merge_bursts
from millrace.operators.routing import is_address, is_user
from millrace.operators.running import (
    min_following,
    with_running_aggregates,
    time_block,
)

# A user is starved if a single burst delays its record by more than this many debounce gaps.
STARVATION_GAP_MULTIPLE = 10


def state_size(
    routed: DataFrame, retention: timedelta, interval: timedelta
) -> DataFrame:
    """Count the users and addresses held in state, sampled every ``interval``."""

    def ceil_period_index(timestamp: Column) -> Column:
        return clock.period_index(timestamp - clock.MICROSECOND, interval) + 1

    spans = routed.groupBy(
        "user_id",
        ceil_period_index(F.col("msg_ts")).alias("first"),
        (ceil_period_index(F.col("msg_ts") + retention) - 1).alias("last"),
    ).agg(
        F.bool_or(is_user()).alias("has_user"),
        F.count_if(is_address()).alias("addresses"),
    )
    per_user = (
        spans.filter(F.col("first") <= F.col("last"))
        .withColumn("instant", F.explode(F.sequence("first", "last")))
        .groupBy("instant", "user_id")
        .agg(
            F.bool_or("has_user").alias("has_user"),
            F.sum("addresses").alias("addresses"),
        )
    )
    waiting_addresses = F.when(F.col("has_user"), 0).otherwise(F.col("addresses"))
    return per_user.groupBy(
        clock.period_start(F.col("instant"), interval).alias("state_at")
    ).agg(
        F.count_if("has_user").alias("live_users"),
        F.sum("addresses").alias("live_addresses"),
        F.sum(waiting_addresses).alias("waiting_addresses"),
        F.max("addresses").alias("longest_list"),
    )


def gap_sweep(
    records: DataFrame, minutes: Sequence[int], key: str = "user_id"
) -> DataFrame:
    """Report the suppressed record count and added latency for each debounce gap."""
    bucket_index = clock.period_index(F.col("msg_ts"), timedelta(minutes=min(minutes)))
    buckets = (
        records.dropna(subset=key)
        .groupBy(key, bucket_index.alias("stretch"))
        .agg(
            F.min("msg_ts").alias("started_at"),
            F.max("msg_ts").alias("msg_ts"),
            F.count("*").alias("burst_size"),
        )
    )
    # Partitioning by key first lets all debounce gaps share one shuffle.
    partial_bursts = (
        buckets.repartition(key)
        .withColumn("gap_minutes", F.explode(F.lit(list(minutes))))
        .withColumn(
            "published_at", F.col("msg_ts") + F.make_dt_interval(mins="gap_minutes")
        )
    )
    hold_us = clock.epoch_micros(F.col("published_at")) - clock.epoch_micros(
        F.col("started_at")
    )
    hold_secs = hold_us / 1_000_000
    starved = F.when(
        hold_secs > F.col("gap_minutes") * 60 * STARVATION_GAP_MULTIPLE, F.col(key)
    )
    return (
        merge_bursts(partial_bursts, [key, "gap_minutes"])
        .groupBy("gap_minutes")
        .agg(
            F.count("*").alias("burst_count"),
            F.sum(F.col("burst_size") - 1).alias("suppressed_count"),
            F.max("burst_size").alias("largest_burst"),
            F.avg(hold_secs).alias("mean_hold_seconds"),
            F.max(hold_secs).alias("max_hold_seconds"),
            F.count_distinct(starved).alias("starved_users"),
        )
    )


def retention_sweep(routed: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """Count addresses attached to their user immediately, later or never, per retention period."""
    statuses = {
        "attached_at_once": "at_once",
        "attached_later": "later",
        "lost_count": "lost",
    }
    retention_stats = [
        F.struct(
            F.lit(retention).alias("retention_minutes"),
            *(
                F.count_if(
                    attachment_status(timedelta(minutes=retention)) == status
                ).alias(name)
                for name, status in statuses.items()
            ),
        )
        for retention in minutes
    ]
    attached = F.col("attached_at_once") + F.col("attached_later")
    return (
        with_nearest_users(routed)
        .agg(F.array(*retention_stats).alias("settings"))
        .select(F.inline("settings"))
        .withColumn(
            "attached_share", F.try_divide(attached, attached + F.col("lost_count"))
        )
    )


def lateness_sweep(messages: DataFrame, seconds: Sequence[int]) -> DataFrame:
    """Count the messages per topic that exceed each allowed lateness threshold."""
    threshold_stats = [
        F.struct(
            F.lit(threshold).alias("lateness_seconds"),
            F.count_if(F.col("late_micros") > threshold * 1_000_000).alias(
                "too_late_count"
            ),
        )
        for threshold in seconds
    ]
    return (
        with_lateness(messages)
        .groupBy("topic")
        .agg(
            F.array(*threshold_stats).alias("allowances"),
            F.count("*").alias("message_count"),
        )
        .select("topic", F.inline("allowances"), "message_count")
        .withColumn("too_late_share", F.col("too_late_count") / F.col("message_count"))
    )


def address_waits(
    routed: DataFrame, max_wait: timedelta, group_col: str = "channel"
) -> DataFrame:
    """Summarize how long users wait for an address per ``group_col``, if under ``max_wait``."""
    event_micros = clock.epoch_micros(F.col("msg_ts"))
    with_next_address = with_running_aggregates(
        routed.select("user_id", "msg_ts", is_address().alias("is_address"), group_col),
        ["user_id"],
        ["msg_ts", "is_address"],
        time_block(),
        next_address=min_following(F.when(F.col("is_address"), event_micros)),
    )
    wait_micros = F.col("next_address") - event_micros
    wait_secs = F.when(wait_micros < clock.micros(max_wait), wait_micros / 1_000_000)
    return (
        with_next_address.filter(~F.col("is_address"))
        .groupBy(F.coalesce(group_col, F.lit("unknown")).alias(group_col))
        .agg(
            F.count("*").alias("user_count"),
            F.count(wait_secs).alias("wait_count"),
            *quantiles(
                wait_secs, {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
            ),
        )
    )
