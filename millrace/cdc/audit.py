"""Check that a change log and a change topic are complete and in order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.cdc.log import (
    CREATE,
    DELETE,
    LOG_ORDER,
    TABLE,
    UPDATE,
    USER_COLUMNS,
    LogPosition,
    log_block,
    new_values,
    old_values,
)
from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.running import (
    highest,
    if_busy,
    latest,
    with_running_aggregates,
    time_block,
)


def find_continuity_errors(
    log: DataFrame, columns: Sequence[str] = USER_COLUMNS
) -> DataFrame:
    """Find and classify changes whose before image differs from the row's previous after image."""
    changes = log.select(
        *LOG_ORDER,
        *TABLE,
        "id",
        "op",
        old_values(columns).alias("before"),
        new_values(columns).alias("after"),
    ).distinct()
    previous_change = latest(F.struct("log_file", "log_pos", "after"), inclusive=False)
    block = if_busy(log, [*TABLE, "id"], LOG_ORDER, log_block())
    with_previous = with_running_aggregates(
        changes, [*TABLE, "id"], LOG_ORDER, block, previous=previous_change
    )

    before = F.col("before")
    previous_after = F.col("previous.after")
    problem = (
        F.when(before.isNull(), "missed_delete")
        .when(previous_after.isNull(), "missed_insert")
        .otherwise("missed_update")
    )
    return with_previous.filter(
        F.col("previous").isNotNull() & ~before.eqNullSafe(previous_after)
    ).select(
        *LOG_ORDER,
        *TABLE,
        "id",
        "op",
        problem.alias("problem"),
        F.col("previous.log_file").alias("previous_file"),
        F.col("previous.log_pos").alias("previous_pos"),
    )


def find_snapshot_mismatches(
    snapshot: DataFrame, snapshot_position: LogPosition, changes: DataFrame
) -> DataFrame:
    """Find ids whose snapshot row contradicts the log on either ``side`` of the snapshot position.

    The row must match the after image of the last earlier change and the before image of the first
    later one. Scattered mismatches indicate lost changes; many near the position mean it is wrong.
    """
    columns = [name for name in snapshot.columns if name != "id"]
    is_after_snapshot = snapshot_position.precedes()

    def build_side_struct(side: str, image: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), *LOG_ORDER, image.alias("logged"))

    sides = F.array(
        F.max(
            F.when(~is_after_snapshot, build_side_struct("before", new_values(columns)))
        ),
        F.min(
            F.when(is_after_snapshot, build_side_struct("after", old_values(columns)))
        ),
    )
    snapshot_row = F.col("stored")
    log_image = F.col("logged")
    problem = F.when(snapshot_row.isNull(), "missing").when(log_image.isNull(), "extra")
    return (
        changes.groupBy("id")
        .agg(sides.alias("sides"))
        .join(snapshot.select("id", F.struct(*columns).alias("stored")), "id", "left")
        .select("id", "stored", F.inline("sides"))
        .filter(F.col("side").isNotNull() & ~snapshot_row.eqNullSafe(log_image))
        .select(
            "id", "side", problem.otherwise("different").alias("problem"), *LOG_ORDER
        )
    )


def audit_deliveries(changes: DataFrame) -> DataFrame:
    """Count duplicate and out-of-order deliveries of decoded changes per id."""
    position = F.struct(*LOG_ORDER)
    deliveries = with_running_aggregates(
        changes.select("id", *MESSAGE_ORDER, *LOG_ORDER),
        ["id"],
        MESSAGE_ORDER,
        time_block(),
        furthest=highest(position),
    )
    is_stale = position < F.col("furthest")
    return deliveries.groupBy("id").agg(
        F.count("*").alias("delivery_count"),
        (F.count("*") - F.count_distinct(*LOG_ORDER)).alias("repeat_count"),
        F.count_if(is_stale).alias("stale_count"),
        F.count_distinct("msg_partition").alias("partition_count"),
        F.max_by(is_stale, F.struct(*MESSAGE_ORDER)).alias("ends_stale"),
    )


def daily_change_stats(log: DataFrame) -> DataFrame:
    """Compute op counts, changed ids, largest statement and cumulative growth per table and day."""
    day_keys = [*TABLE, "change_day"]
    changes = log.withColumn("change_day", F.to_date("changed_at"))
    deduplicated = changes.select(*day_keys, *LOG_ORDER, "id", "op").distinct()

    # Grouping sets count per id and per statement in one pass. Only per-id rows have a non-null id.
    by_id = [*day_keys, "id"]
    by_statement = [*day_keys, "log_file", "log_pos"]
    op_by_metric = {
        "insert_count": CREATE,
        "update_count": UPDATE,
        "delete_count": DELETE,
    }
    counts = deduplicated.groupingSets(
        [by_id, by_statement], *by_id, "log_file", "log_pos"
    ).agg(
        F.count("*").alias("size"),
        *(
            F.count_if(F.col("op") == op).alias(name)
            for name, op in op_by_metric.items()
        ),
    )
    is_id_group = F.col("id").isNotNull()
    daily_stats = counts.groupBy(*day_keys).agg(
        *(F.sum(F.when(is_id_group, F.col(name))).alias(name) for name in op_by_metric),
        F.count("id").alias("changed_ids"),
        F.max(F.when(~is_id_group, F.col("size"))).alias("largest_statement"),
    )
    growth = F.sum(F.col("insert_count") - F.col("delete_count"))
    cumulative_window = Window.partitionBy(*TABLE).orderBy("change_day")
    return daily_stats.withColumn("running_growth", growth.over(cumulative_window))
