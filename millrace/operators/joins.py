"""Joins that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.running import (
    RunningAggregate,
    if_busy,
    with_running_aggregates,
    time_block,
)

BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``limit`` rows. Triggers a count.

    Larger inputs are returned unchanged and use a shuffle join.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed join keys, to a ``lookup`` without skew.

    Adaptive query execution splits a skewed join partition only if both sides read directly from a
    shuffle, which is not the case for a lookup just aggregated by the same keys. A null-safe
    comparison partitions on different expressions, forcing that shuffle. Null keys never match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    for key, alias in aliases.items():
        lookup = lookup.filter(F.col(key).isNotNull()).withColumnRenamed(key, alias)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup, join_conditions, how).drop(*aliases.values())


def as_of_join(
    rows: DataFrame,
    updates: DataFrame,
    key: str,
    time_col: str = "msg_ts",
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add ``aggregates`` over the ``updates`` for each row's string ``key`` at or before its time.

    The inputs are unioned into one timeline per key, so the join never fans out. They must not
    share column names other than ``key`` and ``time_col``. Updates with equal timestamps have no
    defined order, so use an order-independent aggregate such as ``highest`` or ``total``.
    """
    # Null keys never match. Salt them with the timestamp to avoid a skewed partition.
    partition_key = F.coalesce(
        F.concat(F.lit("="), F.col(key)), F.col(time_col).cast("string"), F.lit("")
    )
    timeline = (
        updates.filter(F.col(key).isNotNull())
        .withColumn("_asks", F.lit(False))
        .unionByName(rows.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
        .withColumn("_key", partition_key)
    )
    block = if_busy(timeline, ["_key"], [time_col], time_block(time_col))
    aggregated = with_running_aggregates(
        timeline, ["_key"], [time_col, "_asks"], block, **aggregates
    )
    return aggregated.filter("_asks").select(*rows.columns, *aggregates)
