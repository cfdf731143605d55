"""Traffic metrics for topics and keys. Estimates use mergeable sketches built per task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.cdc.log import CREATE, DELETE, UPDATE
from millrace.functions import clock
from millrace.operators.records import MESSAGE_ORDER, POSITION_COLUMNS
from millrace.operators.running import highest, with_running_aggregates
from millrace.sources.topics import PARTITION

_OFFSETS_PER_BLOCK = 2**16

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def quantiles(value: Column, levels: Mapping[str, float]) -> list[Column]:
    """Build aggregates that estimate the named quantiles of ``value`` from a single sketch."""
    estimates = F.percentile_approx(value, list(levels.values()), _QUANTILE_ACCURACY)
    return [F.get(estimates, index).alias(name) for index, name in enumerate(levels)]


def with_lateness(messages: DataFrame) -> DataFrame:
    """Return each message's position and ``late_micros``.

    Lateness is measured against the latest timestamp in the partition up to that offset.
    """
    ts = clock.epoch_micros(F.col("msg_ts"))
    block = F.floor(F.col("msg_offset") / _OFFSETS_PER_BLOCK)
    df = messages.select(*MESSAGE_ORDER)
    with_max_ts = with_running_aggregates(
        df, PARTITION, ["msg_offset"], block, reached=highest(ts)
    )
    return with_max_ts.select(
        *POSITION_COLUMNS, (F.col("reached") - ts).alias("late_micros")
    )


def partition_health(messages: DataFrame) -> DataFrame:
    """Report the message count, offset gaps and out-of-order messages per partition."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    partitions = with_lateness(messages).groupBy(*PARTITION)
    return partitions.agg(
        F.count("*").alias("message_count"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
        F.count_if(F.col("late_micros") > 0).alias("late_count"),
        F.max("late_micros").alias("max_lateness_micros"),
    )


def active_users(records: DataFrame, key: str = "user_id") -> DataFrame:
    """Count keyed records per day and estimate daily and trailing 7-day distinct keys."""
    # Hash the keys because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(key), _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        records.dropna(subset=key)
        .groupBy(F.to_date("msg_ts").alias("msg_day"))
        .agg(F.count("*").alias("message_count"), sketch.alias("sketch"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("msg_day", "age").alias("msg_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("message_count"))).alias("message_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_users"),
        )
        .dropna(subset="message_count")
    )


def hot_keys(
    records: DataFrame, key: str = "user_id", share: float = 0.01
) -> DataFrame:
    """Find every key that accounts for at least ``share`` of its topic's keyed records.

    Counts are approximate, but keys at or below half that share are never returned.
    """
    # The count error is at most 3.5 / max_tracked of all records, well within the filter's margin.
    k = round(2 / share)
    max_tracked = round(100 / share)
    top_keys = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(max_tracked))
    return (
        records.dropna(subset=key)
        .groupBy("topic")
        .agg(top_keys.alias("frequent"), F.count("*").alias("topic_count"))
        .select(
            "topic", F.inline("frequent").alias(key, "estimated_count"), "topic_count"
        )
        .filter(F.col("estimated_count") >= 0.75 * share * F.col("topic_count"))
    )


def capture_lag(events: DataFrame) -> DataFrame:
    """Report daily database-to-topic latency for decoded change events."""
    changes = events.filter(
        F.col("op").isin(CREATE, UPDATE, DELETE) & (F.col("source_ts_ms") > 0)
    )
    lag = clock.epoch_millis(F.col("msg_ts")) - F.col("source_ts_ms")
    return changes.groupBy(F.to_date("msg_ts").alias("msg_day")).agg(
        F.count("*").alias("change_count"),
        F.max(lag).alias("max_lag_ms"),
        *quantiles(lag, {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}),
    )
