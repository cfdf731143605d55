"""Table history: diffs, row versions and point-in-time reconstruction."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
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
from millrace.cdc.replicate import log_upserts, snapshot_upserts
from millrace.functions import clock
from millrace.operators.joins import as_of_join
from millrace.operators.running import (
    running_count_if,
    if_busy,
    highest,
    with_running_aggregates,
    next_non_null,
)
from millrace.sinks.keyed_table import DELETED


def diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return changes from ``old_df`` to ``new_df``: the keys, ``before``, ``after`` and ``op``."""
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    before = old_df.select(*keys, values.alias("before"))
    after = new_df.select(*keys, values.alias("after"))
    return _with_net_op(before.join(after, list(keys), "full_outer"))


def daily_net_changes(
    changes: DataFrame, columns: Sequence[str] = USER_COLUMNS
) -> DataFrame:
    """Return a table's net change, if any, per ``id`` and ``change_day``, with ``change_count``."""
    position = F.struct(*LOG_ORDER)
    by_day_and_id = changes.distinct().groupBy(
        F.to_date("changed_at").alias("change_day"), "id"
    )
    return _with_net_op(
        by_day_and_id.agg(
            F.min_by(old_values(columns), position).alias("before"),
            F.max_by(new_values(columns), position).alias("after"),
            F.count("*").alias("change_count"),
        )
    )


def column_changes(log: DataFrame, columns: Sequence[str] = USER_COLUMNS) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"old_{name}").cast("string").alias("old_value"),
            F.col(f"new_{name}").cast("string").alias("new_value"),
        )
        for name in columns
    ]
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = (
        F.when(old.isNull(), "set").when(new.isNull(), "cleared").otherwise("changed")
    )
    return (
        log.filter(F.col("op") == UPDATE)
        .select("*", F.inline(F.array(*value_pairs)))
        .filter(~old.eqNullSafe(new))
        .select(*LOG_ORDER, "column_name", *TABLE, "id", "changed_at", old, new)
        .distinct()
        .withColumn("change_kind", change_kind)
    )


def version_history(snapshot: DataFrame, later_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per id and version, with validity range and closing op."""
    columns = _value_columns(snapshot)
    upserts = snapshot_upserts(snapshot).unionByName(
        log_upserts(later_changes, columns).distinct()
    )
    versions = with_running_aggregates(
        upserts,
        ["id"],
        LOG_ORDER,
        if_busy(later_changes, ["id"], LOG_ORDER, log_block()),
        version_no=running_count_if(~F.col(DELETED)),
        _next=next_non_null(F.struct("last_op", "changed_at"), inclusive=False),
    )
    return versions.filter(~F.col(DELETED)).select(
        "id",
        "version_no",
        *columns,
        F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"),
        F.col("_next.last_op").alias("ended_by"),
        F.col("_next").isNull().alias("is_current"),
    )


def table_as_of(
    snapshot: DataFrame,
    snapshot_position: LogPosition,
    changes: DataFrame,
    target_positions: Mapping[str, LogPosition],
) -> DataFrame:
    """Reconstruct the table at each of the named ``target_positions``, with the name in ``as_of``.

    Changes are replayed for positions after the snapshot and rolled back for positions before it.
    All positions are computed in a single aggregation by id.
    """
    columns = _value_columns(snapshot)
    position = F.struct(*LOG_ORDER)
    states = []
    for name, target in target_positions.items():
        start, end = sorted([target, snapshot_position])
        position_in_range = F.when(start.precedes() & ~end.precedes(), position)
        agg_fn, image_fn = (
            (F.max_by, new_values)
            if target > snapshot_position
            else (F.min_by, old_values)
        )
        nearest_change = agg_fn(
            F.struct(image_fn(columns).alias("row")), position_in_range
        )
        row = F.when(nearest_change.isNull(), F.max("_snapshot")).otherwise(
            nearest_change["row"]
        )
        states.append(F.struct(F.lit(name).alias("as_of"), row.alias("row")))

    snapshot_rows = snapshot.select("id", F.struct(*columns).alias("_snapshot"))
    return (
        snapshot_rows.unionByName(changes, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.array(*states).alias("states"))
        .select("id", F.inline("states"))
        .filter(F.col("row").isNotNull())
        .select("as_of", "id", "row.*")
    )


def join_point_in_time(
    records: DataFrame,
    snapshot: DataFrame,
    later_changes: DataFrame,
    join_key: str = "user_id",
) -> DataFrame:
    """Join each record to the table as of its ``msg_ts``, matching ``join_key`` to the string id.

    ``row_state`` is ``snapshot``, ``changed``, ``deleted`` or ``unknown``. Change timestamps can be
    out of log order, so the highest log position among the changes up to ``msg_ts`` is used.
    """
    columns = _value_columns(snapshot)
    upserts = snapshot_upserts(snapshot).unionByName(
        log_upserts(later_changes, columns)
    )
    updates = upserts.select(
        F.col("id").cast("string").alias(join_key),
        F.coalesce("changed_at", clock.instant("0001-01-01")).alias("msg_ts"),
        F.struct(*LOG_ORDER, DELETED, *columns).alias("_update"),
    )
    row = F.col("_row")
    state = (
        F.when(row.isNull(), "unknown")
        .when(row["log_file"].isNull(), "snapshot")
        .when(row[DELETED], "deleted")
        .otherwise("changed")
    )
    return as_of_join(
        records, updates, join_key, _row=highest(F.col("_update"))
    ).select(
        *records.columns,
        state.alias("row_state"),
        *(F.when(~row[DELETED], row[name]).alias(name) for name in columns),
    )


def _value_columns(snapshot: DataFrame) -> list[str]:
    return [name for name in snapshot.columns if name != "id"]


def _with_net_op(df: DataFrame) -> DataFrame:
    """Keep rows where ``before`` and ``after`` differ, and derive the net ``op`` from them."""
    before, after = F.col("before"), F.col("after")
    op = F.when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    return df.filter(~before.eqNullSafe(after)).withColumn("op", op)
