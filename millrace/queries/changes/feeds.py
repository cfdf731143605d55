"""Queries that produce and consume the CDC event topic."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cdc.audit import audit_deliveries
from millrace.cdc.capture import capture, sequence_by_key
from millrace.cdc.events import (
    SOURCE_FIELDS,
    decode_events,
    encode_events,
    initial_events,
    log_events,
    reject_missing_position,
    snapshot_events,
)
from millrace.cdc.log import LOG_ORDER, TABLE, USER_COLUMNS, flatten_row_images
from millrace.cdc.profiles import maintain_profiles
from millrace.cdc.replicate import replicate
from millrace.cdc.summary import maintain_domain_counts
from millrace.operators import routing
from millrace.operators.addresses import ADDRESS_DETAILS
from millrace.operators.records import POSITION_COLUMNS
from millrace.operators.rejects import REJECT_REASON, accepted, rejected
from millrace.queries.changes._users import (
    SNAPSHOT_POSITION,
    USERS,
    read_changes_after_snapshot,
    snapshot,
)
from millrace.queries.workspace import Workspace
from millrace.sinks.catalog import ensure_database, ensure_table
from millrace.sinks.fan_out import split_rejects
from millrace.sinks.folders import folder_sink, topic_folder_sink
from millrace.sources.feeds import FeedFactory, table_feed, zip_feeds
from millrace.sources.tables import USERS_SCHEMA, read_table, stream_table, table_path
from millrace.storage import Scratch, materialize
from millrace.streaming.runner import run_stream


def change_capture_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the users snapshot and then its change log as JSON events, and read them back."""
    workspace = Workspace(spark, "change-capture")
    database = f"{USERS.database}_{uuid.uuid4().hex[:12]}"
    table = f"{database}.{USERS.table}"
    ensure_database(spark, database, workspace / "database")
    ensure_table(spark, table, USERS_SCHEMA, table_path(tables, "users_snapshot"))

    log_df = stream_table(spark, tables, "change_log")
    sink = topic_folder_sink(workspace / "user-changes")
    capture(
        spark.table(table), SNAPSHOT_POSITION, log_df, USERS, sink, workspace.settings
    )

    events_df = decode_events(
        workspace.results("msg_value string", "user-changes", "text")
    )
    return events_df.select(
        "id", "op", *LOG_ORDER, "source_ts_ms", *flatten_row_images()
    )


def cdc_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Return a read event for each row in the users snapshot."""
    return snapshot_events(snapshot(spark, tables), USERS).select(*_event_columns())


def cdc_initial(spark: SparkSession, tables: str) -> DataFrame:
    """Return the initial CDC load as one batch: snapshot events plus all subsequent changes."""
    events_df = initial_events(
        snapshot(spark, tables), read_changes_after_snapshot(spark, tables), USERS
    )
    return events_df.select(*_event_columns())


def cdc_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the full change log and serialize each change as a keyed JSON message."""
    return encode_events(log_events(read_table(spark, tables, "change_log").distinct()))


def cdc_read_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Decode a stream of change events into typed rows and quarantine all other messages."""
    workspace = Workspace(spark, "changes")
    messages_df = stream_table(spark, tables, "change_messages")
    decoded_df = decode_events(messages_df)
    output_cols = [
        *POSITION_COLUMNS,
        "op",
        "id",
        *flatten_row_images(),
        *TABLE,
        *LOG_ORDER,
        "source_ts_ms",
    ]
    quarantine_sink = folder_sink(workspace / "quarantine")
    sink = split_rejects(
        workspace.selecting(*output_cols),
        lambda df, batch_id: quarantine_sink(
            df.select(*messages_df.columns, REJECT_REASON), batch_id
        ),
    )
    run_stream(decoded_df, sink, workspace.settings)
    return workspace.results(decoded_df.select(*output_cols).schema)


def cdc_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish deduplicated changes unmodified, keyed by id and sequenced per id in log order."""
    workspace = Workspace(spark, "keyed-changes")
    messages_df = read_table(spark, tables, "change_messages")
    decoded_df = reject_missing_position(decode_events(messages_df))
    with Scratch(spark, "decoded") as scratch:
        staged_df = scratch.store(
            decoded_df.select(*messages_df.columns, "id", *LOG_ORDER, REJECT_REASON)
        )
        rejected(staged_df).write.parquet(workspace / "rejects")
        return materialize(
            sequence_by_key(accepted(staged_df)), workspace / "user-changes"
        )


def change_replication_job(
    spark: SparkSession, tables: str, feed: FeedFactory = table_feed
) -> DataFrame:
    """Stream the CDC topic into a replica of the users table."""
    workspace = Workspace(spark, "replication")
    source = feed(spark, tables, "change_messages")
    quarantine_sink = folder_sink(workspace / "quarantine")
    for _ in source.deliveries():
        replica = replicate(
            source.stream, workspace / "users", quarantine_sink, workspace.settings
        )
    return replica.read().select("id", *USER_COLUMNS, *LOG_ORDER)


def cdc_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate and out-of-order deliveries per id on the unkeyed CDC topic."""
    decoded_df = reject_missing_position(
        decode_events(read_table(spark, tables, "change_messages"), ())
    )
    return audit_deliveries(accepted(decoded_df))


def stream_domain_counts(
    spark: SparkSession, tables: str, feed: FeedFactory = table_feed
) -> DataFrame:
    """Count snapshot users per email domain, then update the counts from the change stream."""
    workspace = Workspace(spark, "domain-counts")
    source = feed(spark, tables, "change_log")
    users_df = snapshot(spark, tables)
    changes_df = USERS.changes(source.stream, after=SNAPSHOT_POSITION)
    for _ in source.deliveries():
        counts = maintain_domain_counts(
            users_df, changes_df, workspace / "counts", workspace.settings
        )
    return counts.read().select("email_domain", "user_count")


def captured_user_profile_job(
    spark: SparkSession, tables: str, feed: FeedFactory = table_feed
) -> DataFrame:
    """Maintain a table of users and all their addresses from the change log and address topic."""
    workspace = Workspace(spark, "user-profiles")
    log_feed = feed(spark, tables, "change_log")
    message_feed = feed(spark, tables, "entity_messages")
    users_df = snapshot(spark, tables)
    changes_df = USERS.changes(log_feed.stream, after=SNAPSHOT_POSITION)
    addresses_df = routing.addresses(
        routing.entities(message_feed.stream, ADDRESS_DETAILS)
    )
    for _ in zip_feeds(log_feed, message_feed):
        profiles = maintain_profiles(
            users_df,
            changes_df,
            addresses_df,
            workspace / "profiles",
            workspace.settings,
        )
    return profiles.read().select("id", *USER_COLUMNS, "address_count", "addresses")


def _event_columns() -> list[Column | str]:
    source_cols = [
        F.col("source")[name].alias(f"source_{name}") for name in SOURCE_FIELDS
    ]
    return ["id", "op", *source_cols, *flatten_row_images()]
