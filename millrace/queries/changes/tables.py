"""Batch CDC queries over table snapshots and the change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cdc import audit, history, identity, replicate
from millrace.cdc.log import (
    TABLE,
    USER_COLUMNS,
    LogPosition,
    flatten_row_images,
    filter_included_tables,
)
from millrace.operators.routing import addresses, entities
from millrace.queries.changes._users import (
    SNAPSHOT_POSITION,
    read_all_changes,
    read_changes_after_snapshot,
    snapshot,
)
from millrace.queries.workspace import Workspace
from millrace.sinks.folders import write_partitioned
from millrace.sources.tables import read_table
from millrace.storage import materialize, work_folder

DATABASE_LIST = ("mydb", "billing")
TABLE_LIST = ("mydb.users", "mydb.users_archive", "billing.contacts", "staging.users")


def cdc_diff(spark: SparkSession, tables: str) -> DataFrame:
    """The inserts, updates and deletes that lead from the backup to the snapshot."""
    changes_df = history.diff(
        read_table(spark, tables, "users_backup"), snapshot(spark, tables)
    )
    return changes_df.select("id", "op", *flatten_row_images())


def cdc_filter_tables(
    spark: SparkSession,
    tables: str,
    databases: Sequence[str] = DATABASE_LIST,
    table_names: Sequence[str] = TABLE_LIST,
) -> DataFrame:
    """Write deduplicated changes that match both include lists, partitioned by source table."""
    included_df = filter_included_tables(
        read_table(spark, tables, "change_log"), databases, table_names
    )
    output_df = write_partitioned(
        included_df.distinct(), work_folder(spark, "captured-tables"), *TABLE
    )
    return output_df.drop("changed_at")


def cdc_apply_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Load the snapshot into a table and upsert the subsequent changes."""
    table = replicate.load_snapshot(
        snapshot(spark, tables), work_folder(spark, "users")
    )
    table.upsert(
        replicate.log_upserts(read_changes_after_snapshot(spark, tables)), compact=True
    )
    return table.read().select("id", *USER_COLUMNS, "last_op", "changed_at")


def cdc_net_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return one net change per user and day, omitting days with no net effect."""
    net_changes_df = history.daily_net_changes(read_all_changes(spark, tables))
    return net_changes_df.select(
        "change_day", "id", "op", *flatten_row_images(), "change_count"
    )


def cdc_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write a history table with every version of each user since the snapshot."""
    versions_df = history.version_history(
        snapshot(spark, tables), read_changes_after_snapshot(spark, tables)
    )
    return materialize(versions_df, work_folder(spark, "user-history"))


def cdc_table_as_of(
    spark: SparkSession,
    tables: str,
    log_files: Sequence[str] = ("binlog.000013", "binlog.000121", "binlog.000241"),
) -> DataFrame:
    """Rebuild the users table as of the start of each log file, before or after the snapshot."""
    positions = {file: LogPosition(file) for file in log_files}
    as_of_df = history.table_as_of(
        snapshot(spark, tables),
        SNAPSHOT_POSITION,
        read_all_changes(spark, tables),
        positions,
    )
    return as_of_df.withColumnRenamed("as_of", "as_of_file")


def cdc_column_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return an audit trail with the old and new values of each column changed by an update."""
    return history.column_changes(read_table(spark, tables, "change_log"))


def cdc_chain_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find continuity errors in the change log that indicate a missing change to a row."""
    return audit.find_continuity_errors(read_table(spark, tables, "change_log"))


def cdc_snapshot_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find users whose snapshot state is inconsistent with the log. Run before starting CDC."""
    changes_df = read_all_changes(spark, tables)
    return audit.find_snapshot_mismatches(
        snapshot(spark, tables), SNAPSHOT_POSITION, changes_df
    )


def cdc_daily_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return insert, update and delete counts and cumulative growth per table and day."""
    return audit.daily_change_stats(read_table(spark, tables, "change_log"))


def replica_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mismatched users in the warehouse replica and write a repaired replica."""
    workspace = Workspace(spark, "replica")
    replica_df = read_table(spark, tables, "users_replica")
    expected_df = replicate.current_rows(
        snapshot(spark, tables), read_changes_after_snapshot(spark, tables)
    )
    mismatches_df = materialize(
        replicate.find_replica_mismatches(expected_df, replica_df),
        workspace / "problems",
    )
    replicate.repair_replica(replica_df, mismatches_df).write.parquet(
        workspace / "users_replica"
    )
    expected_cols = [
        F.col("expected")[name].alias(f"expected_{name}") for name in USER_COLUMNS
    ]
    return mismatches_df.select("id", "problem", "replica_rows", *expected_cols)


def cdc_key_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each primary key change back to the user's original id."""
    return identity.key_lineage(read_all_changes(spark, tables))


def duplicate_user_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster user ids linked directly or transitively by a shared current or past email."""
    return identity.duplicate_clusters(
        snapshot(spark, tables), read_all_changes(spark, tables)
    )


def addresses_with_captured_user(spark: SparkSession, tables: str) -> DataFrame:
    """Join each address message to its user's database row as of the message timestamp."""
    addresses_df = addresses(
        entities(read_table(spark, tables, "entity_messages"), ["address_id"])
    )
    users_df = snapshot(spark, tables)
    changes_df = read_changes_after_snapshot(spark, tables)
    joined_df = history.join_point_in_time(addresses_df, users_df, changes_df)
    return joined_df.drop("msg_ts").withColumnRenamed("row_state", "user_state")


def purge_deleted_users(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the archive without deleted users' messages and return purged and retained counts."""
    messages_df = read_table(spark, tables, "entity_messages")
    retained_df = identity.exclude_users(
        messages_df, identity.deleted_ids(read_all_changes(spark, tables))
    )
    output_df = materialize(retained_df, work_folder(spark, "purged-archive"))

    combined_df = messages_df.withColumn("kept", F.lit(False)).unionByName(
        output_df.withColumn("kept", F.lit(True))
    )
    return combined_df.groupBy("topic", F.to_date("msg_ts").alias("msg_day")).agg(
        (F.count_if(~F.col("kept")) - F.count_if("kept")).alias("purged_count"),
        F.count_if("kept").alias("kept_count"),
    )
