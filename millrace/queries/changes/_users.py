"""Readers for the users snapshot and change log, shared by the CDC queries."""

from pyspark.sql import DataFrame, SparkSession

from millrace.cdc.log import CapturedTable, LogPosition
from millrace.sources.tables import read_table

USERS = CapturedTable("mydb", "users")

# Binlog position at which ``users_snapshot`` was taken.
SNAPSHOT_POSITION = LogPosition("binlog.000060", 504000000)


def snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Read the users snapshot taken at ``SNAPSHOT_POSITION``."""
    return read_table(spark, tables, "users_snapshot")


def read_all_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Read all change log entries for the users table."""
    return USERS.changes(read_table(spark, tables, "change_log"))


def read_changes_after_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Read the changes to the users table logged after ``SNAPSHOT_POSITION``."""
    return USERS.changes(
        read_table(spark, tables, "change_log"), after=SNAPSHOT_POSITION
    )
