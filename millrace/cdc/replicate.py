"""Replicate tables from CDC events, and validate and repair the replicas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cdc.events import decode_events
from millrace.cdc.log import DELETE, LOG_ORDER, READ, USER_COLUMNS
from millrace.operators.joins import lookup_join
from millrace.operators.latest import latest_per_key
from millrace.operators.records import POSITION_COLUMNS
from millrace.operators.rejects import REJECT_REASON
from millrace.sinks import Sink
from millrace.sinks.fan_out import split_rejects
from millrace.sinks.keyed_table import DELETED, KeyedTable
from millrace.streaming.runner import StreamSettings, run_stream


def snapshot_upserts(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to upserts with a null log position, so any change supersedes them."""
    null_column_types = {
        "changed_at": "timestamp_ntz",
        "log_file": "string",
        "log_pos": "long",
        "log_row": "int",
    }
    return snapshot.select(
        "*",
        F.lit(READ).alias("last_op"),
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in null_column_types.items()
        ),
        F.lit(False).alias(DELETED),
    )


def log_upserts(changes: DataFrame, columns: Sequence[str] = USER_COLUMNS) -> DataFrame:
    """Convert change log rows to upserts and tombstones."""
    return changes.select(
        "id",
        *(F.col(f"new_{name}").alias(name) for name in columns),
        F.col("op").alias("last_op"),
        "changed_at",
        *LOG_ORDER,
        (F.col("op") == DELETE).alias(DELETED),
    )


def current_rows(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply subsequent changes to a snapshot and return the current rows without writing them."""
    columns = [name for name in snapshot.columns if name != "id"]
    upserts = snapshot_upserts(snapshot).unionByName(log_upserts(changes, columns))
    return (
        latest_per_key(upserts, ["id"], LOG_ORDER)
        .filter(~F.col(DELETED))
        .select("id", *columns)
    )


def load_snapshot(snapshot: DataFrame, path: str) -> KeyedTable:
    """Write a snapshot to a keyed table that accepts rows from ``log_upserts``."""
    table = KeyedTable(snapshot.sparkSession, path, ["id"], LOG_ORDER, DELETED)
    table.upsert(snapshot_upserts(snapshot))
    return table


def replica_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that ``replicate`` maintains at ``path``."""
    return KeyedTable(spark, path, ["id"], [*LOG_ORDER, *POSITION_COLUMNS], DELETED)


def replicate(
    messages: DataFrame,
    path: str,
    quarantine: Sink,
    settings: StreamSettings,
    columns: Sequence[str] = USER_COLUMNS,
) -> KeyedTable:
    """Apply a stream of possibly out-of-order change events to the table at ``path``."""
    table = replica_table(messages.sparkSession, path)

    def to_upserts(changes: DataFrame) -> DataFrame:
        values = [F.col("after")[name].alias(name) for name in columns]
        is_deleted = (F.col("op") == DELETE).alias(DELETED)
        return changes.select("id", *values, *LOG_ORDER, *POSITION_COLUMNS, is_deleted)

    sink = split_rejects(
        lambda changes, batch: table.upsert(to_upserts(changes)),
        lambda rejects, batch: quarantine(
            rejects.select(*messages.columns, REJECT_REASON), batch
        ),
    )
    decoded = decode_events(messages, columns)
    table.create(to_upserts(decoded).schema)
    run_stream(decoded, sink, settings)
    return table


def find_replica_mismatches(expected: DataFrame, replica: DataFrame) -> DataFrame:
    """Return one row per mismatched id, with ``problem``, ``replica_rows`` and ``expected``.

    The ``expected`` column is a struct of the correct values, or null if the id should not exist.
    """
    values = F.struct(*(name for name in expected.columns if name != "id"))
    combined = expected.select("id", values.alias("expected")).unionByName(
        replica.select("id", values.alias("found")), allowMissingColumns=True
    )
    compared = combined.groupBy("id").agg(
        F.count("found").alias("replica_rows"),
        F.max("found").alias("found"),
        F.max("expected").alias("expected"),
    )
    mismatch_type = (
        F.when(F.col("replica_rows") == 0, "missing")
        .when(F.col("expected").isNull(), "extra")
        .when(F.col("replica_rows") > 1, "duplicated")
        .when(F.col("found") != F.col("expected"), "different")
    )
    classified = compared.select(
        "id", mismatch_type.alias("problem"), "replica_rows", "expected"
    )
    return classified.filter(F.col("problem").isNotNull())


def repair_replica(replica: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return the replica with only the ids from ``find_replica_mismatches`` corrected."""
    unchanged = lookup_join(replica, mismatches.select("id"), ["id"], "left_anti")
    replacements = mismatches.filter(F.col("expected").isNotNull()).select(
        "id", "expected.*"
    )
    return unchanged.unionByName(replacements, allowMissingColumns=True)
