"""Debounce bursts of updates and drop consecutive duplicates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.latest import latest_per_key
from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.running import (
    running_count_if,
    if_busy,
    latest,
    with_running_aggregates,
    time_block,
)


def debounce(records: DataFrame, key: str, quiet_period: timedelta) -> DataFrame:
    """Keep the last record of each burst, regardless of its payload.

    A burst is a sequence of records for one key with gaps of at most ``quiet_period``. The result
    adds ``started_at``, ``burst_size`` and ``published_at`` (the end of the quiet period).

    A time bucket of length ``quiet_period`` overlaps at most one burst per key, so records are
    pre-aggregated to one row per bucket. This bounds a key's row count by its time span.
    """
    time_bucket = clock.period_index(
        F.col("msg_ts"), max(quiet_period, clock.MICROSECOND)
    )
    latest_per_bucket = latest_per_key(
        records.withColumn("_stretch", time_bucket),
        [key, "_stretch"],
        started_at=F.min("msg_ts"),
        burst_size=F.count("*"),
    )
    partial_bursts = latest_per_bucket.drop("_stretch").withColumn(
        "published_at", F.col("msg_ts") + quiet_period
    )
    return merge_bursts(partial_bursts, [key]) if quiet_period else partial_bursts


def merge_bursts(partial_bursts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial bursts that start at or before the previous one's ``published_at``.

    The input must have ``started_at``, ``published_at`` and ``burst_size``. Returns the last row of
    each merged burst, with the overall start time and total size.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    overlaps_previous = F.col("started_at") <= F.lag("published_at").over(window)
    overlaps_next = F.lead("started_at").over(window) <= F.col("published_at")
    with_boundaries = partial_bursts.withColumns(
        {
            "_opens": ~F.coalesce(overlaps_previous, F.lit(False)),
            "_closes": ~F.coalesce(overlaps_next, F.lit(False)),
            "_earlier": F.sum("burst_size").over(cumulative_window)
            - F.col("burst_size"),
        }
    )
    burst_start = F.when(F.col("_opens"), F.struct("started_at", "_earlier"))
    merged_columns = {
        "started_at": F.col("_opening.started_at"),
        "burst_size": F.col("burst_size")
        + F.col("_earlier")
        - F.col("_opening._earlier"),
    }
    return (
        with_boundaries.withColumn(
            "_opening", F.last(burst_start, ignorenulls=True).over(cumulative_window)
        )
        .filter("_closes")
        .withColumns(merged_columns)
        .drop("_opens", "_closes", "_earlier", "_opening")
    )


def suppress_unchanged(
    records: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Keep each key's first record and any record whose ``fields`` differ from the previous one.

    The result adds ``version_no``, a 1-based sequence number over each key's retained records.
    """
    payload = F.struct(*fields)
    block = if_busy(records, [key], MESSAGE_ORDER, time_block())
    with_previous = with_running_aggregates(
        records, [key], MESSAGE_ORDER, block, _before=latest(payload, inclusive=False)
    )
    changed = with_previous.filter(~payload.eqNullSafe(F.col("_before"))).drop(
        "_before"
    )
    return with_running_aggregates(
        changed, [key], MESSAGE_ORDER, block, version_no=running_count_if(F.lit(True))
    )
