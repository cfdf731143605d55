"""Publish a table's initial snapshot followed by its change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.cdc.events import encode_events, log_events, snapshot_events
from millrace.cdc.log import LOG_ORDER, CapturedTable, LogPosition, log_block
from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.running import running_count_if, with_running_aggregates
from millrace.sinks import Sink
from millrace.sinks.catalog import ensure_database, ensure_table, seed_if_empty
from millrace.sources.tables import USERS_SCHEMA
from millrace.streaming.runner import StreamSettings, run_stream

# Seed row for a new users table.
SEED_USER = {"id": 1, "name": "Alice", "email": "alice@test.com"}


def bootstrap_users(
    spark: SparkSession, database: str, table: str, location: str | None = None
) -> None:
    """Create the database (at ``location``) and users table if missing; seed the table if empty."""
    ensure_database(spark, database, location)
    ensure_table(spark, f"{database}.{table}", USERS_SCHEMA)
    seed_columns = [F.lit(value).alias(name) for name, value in SEED_USER.items()]
    seed_if_empty(
        spark.range(1, numPartitions=1).select(*seed_columns), f"{database}.{table}"
    )


def capture(
    snapshot: DataFrame,
    snapshot_position: LogPosition,
    log: DataFrame,
    table: CapturedTable,
    sink: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish the snapshot, then later changes from the ``log`` stream, to ``sink`` as messages.

    A restart skips a fully published snapshot and resumes reading the log. Changes are
    deduplicated without a watermark, so each is published once no matter how late its duplicates
    arrive. This costs one small state row per change.
    """
    snapshot_marker = settings.folder(snapshot.sparkSession, "snapshot-published")
    if not snapshot_marker.exists():
        # This label sorts before every change batch label.
        label = f"0-snapshot-{table.database}.{table.table}"
        sink(encode_events(snapshot_events(snapshot, table)), label)
        snapshot_marker.write_text(f"{snapshot_position.file}:{snapshot_position.pos}")

    later_changes = table.changes(
        log, after=LogPosition.parse(snapshot_marker.read_text())
    )
    events = log_events(later_changes.dropDuplicates(list(LOG_ORDER)), table.columns)
    return run_stream(encode_events(events), sink, settings)


def sequence_by_key(changes: DataFrame, segment_size: int = 1_000_000) -> DataFrame:
    """Deduplicate decoded changes and return keyed messages, numbered per key in log order.

    ``msg_value`` is the payload of the first delivery. A key's messages are sorted within one
    partition. Keys with more than ``segment_size`` messages are partitioned in chunks of that size.
    """
    first_delivery = F.min_by("msg_value", F.struct(*MESSAGE_ORDER))
    deduplicated = changes.groupBy("id", *LOG_ORDER).agg(
        first_delivery.alias("msg_value")
    )
    return (
        with_running_aggregates(
            deduplicated,
            ["id"],
            LOG_ORDER,
            log_block(),
            sequence_no=running_count_if(F.lit(True)),
        )
        .select(F.col("id").cast("string").alias("msg_key"), "sequence_no", "msg_value")
        .repartition("msg_key", F.floor((F.col("sequence_no") - 1) / segment_size))
        .sortWithinPartitions("msg_key", "sequence_no")
    )
