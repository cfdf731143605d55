"""Capture tables with arbitrary schemas to a single topic and maintain a replica of each.

Schemas are not declared up front. The server's log holds row images as JSON and, in ``row_schema``,
the table's schema at the time of the change as Spark DDL. Every event embeds that schema in
``source.schema``, so it can be applied independently, even if delivered out of order or repeatedly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.cdc.log import CREATE, DELETE, LOG_ORDER, READ, TABLE, UPDATE, LogPosition
from millrace.functions import clock
from millrace.operators.parsing import with_json_object
from millrace.operators.records import JSON_TIME_FORMATS
from millrace.operators.rejects import REJECT_REASON, accepted, mark_rejects, rejected
from millrace.operators.reuse import quoted
from millrace.sinks import Sink
from millrace.sinks.keyed_table import KeyedTable
from millrace.storage import Scratch
from millrace.streaming.runner import StreamSettings, run_stream

ROW_LOG_SCHEMA = (
    "source_db string, source_table string, log_file string, log_pos bigint, log_row int, "
    "op string, before string, after string, row_schema string"
)

# Replica metadata columns: the position and ``op`` of a row's last change, and its tombstone flag.
LAST_CHANGE, _GONE = "_last_change", "_gone"

_ENVELOPE = (
    "op string, source struct<db: string, table: string, file: string, pos: bigint, row: int, "
    "schema: string>, before map<string, string>, after map<string, string>"
)
_ROW_IMAGE_JSON_OPTIONS = {**JSON_TIME_FORMATS, "ignoreNullFields": "false"}


@dataclass(frozen=True)
class MirroredTable:
    """A source table's qualified name (``database.table``) and primary key columns."""

    name: str
    key: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> "MirroredTable":
        """Parse ``database.table:column,column``."""
        name, _, key = text.partition(":")
        if "." not in name or not key:
            raise ValueError(f"Expected DATABASE.TABLE:KEY, not {text!r}")
        return cls(name, tuple(key.split(",")))

    def copy(self, spark: SparkSession, replica_dir: str) -> KeyedTable:
        """Return the replica that ``mirror_tables`` maintains under ``replica_dir``."""
        return KeyedTable(
            spark, f"{replica_dir}/{self.name}", self.key, [LAST_CHANGE], _GONE
        )


def row_image(row: Column) -> Column:
    """Serialize a struct as a JSON row image, preserving nulls and full timestamp precision."""
    return F.to_json(row, _ROW_IMAGE_JSON_OPTIONS)


def capture_tables(
    tables: Sequence[MirroredTable],
    read_snapshot: Callable[[MirroredTable], DataFrame],
    snapshot_position: LogPosition,
    log: DataFrame,
    sink: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish each table's snapshot, then its later changes from the ``log`` stream, to ``sink``.

    A restart skips fully published snapshots and resumes reading the log. Duplicate log entries
    are republished, which consumers tolerate, so the stream is stateless.
    """
    capture_filter = F.lit(False)
    for table in tables:
        snapshot_marker = settings.folder(
            log.sparkSession, f"snapshot-published-{table.name}"
        )
        if not snapshot_marker.exists():
            # This label sorts before every change batch label.
            sink(
                _encode_log_events(
                    _snapshot_to_log(read_snapshot(table), table), [table]
                ),
                f"0-snapshot-{table.name}",
            )
            snapshot_marker.write_text(
                f"{snapshot_position.file}:{snapshot_position.pos}"
            )
        is_after_snapshot = LogPosition.parse(snapshot_marker.read_text()).precedes()
        capture_filter |= (F.concat_ws(".", *TABLE) == table.name) & is_after_snapshot
    return run_stream(
        _encode_log_events(log.filter(capture_filter), tables), sink, settings
    )


def mirror_tables(
    messages: DataFrame,
    tables: Sequence[MirroredTable],
    replica_dir: str,
    quarantine: Sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Apply a stream of change events to one replica per table, created on its first event.

    Each key keeps its latest event in log order. New columns are added to the replica's schema.
    Messages that are not valid changes to one of ``tables`` are sent to ``quarantine``.
    """
    tables_by_name = {table.name: table for table in tables}

    def apply_batch(validated: DataFrame, label: str) -> None:
        # A batch can contain full snapshots, so materialize it to files instead of caching it.
        with Scratch(validated.sparkSession, "batch", settings.checkpoint) as scratch:
            batch = scratch.store(validated)
            quarantine(rejected(batch).select(*messages.columns, REJECT_REASON), label)
            # Only one row per table is collected, listing its schema versions in this batch.
            table_schemas = (
                accepted(batch).groupBy("_table").agg(F.collect_set("_source.schema"))
            )
            for name, schemas in table_schemas.collect():
                events = accepted(batch).filter(F.col("_table") == name)
                upserts = [
                    _events_to_upserts(events, schema) for schema in sorted(schemas)
                ]
                unioned = reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), upserts
                )
                tables_by_name[name].copy(batch.sparkSession, replica_dir).upsert(
                    unioned
                )

    return run_stream(_validate_messages(messages, tables), apply_batch, settings)


def _qualified_key(
    table_name: Column, image: Column, tables: Sequence[MirroredTable]
) -> Column:
    """Return an array of the table name and key values from ``image``; null for unlisted tables."""
    keys = {
        table.name: F.array(table_name, *map(image.getItem, table.key))
        for table in tables
    }
    return F.coalesce(*(F.when(table_name == name, key) for name, key in keys.items()))


def _snapshot_to_log(snapshot: DataFrame, table: MirroredTable) -> DataFrame:
    """Convert snapshot rows to ``READ`` log entries whose position sorts before any change."""
    values = [*table.name.split(".", 1), "", 0, 0, READ, None]
    image = row_image(F.struct(*map(quoted, snapshot.columns)))
    entry = F.struct(
        *map(F.lit, values), image, F.lit(snapshot.schema.toNullable().toDDL())
    )
    return snapshot.select(
        F.inline(F.array(entry.cast(StructType.fromDDL(ROW_LOG_SCHEMA))))
    )


def _encode_log_events(log: DataFrame, tables: Sequence[MirroredTable]) -> DataFrame:
    """Encode log rows as messages keyed by table and primary key, leaving row images unchanged."""
    image = F.from_json(F.coalesce("after", "before"), "map<string, string>")
    source = F.struct(*TABLE, *LOG_ORDER, "row_schema")
    fields = {
        "before": F.col("before"),
        "after": F.col("after"),
        "source": F.to_json(
            source.cast(StructType.fromDDL(_ENVELOPE)["source"].dataType)
        ),
        "op": F.format_string('"%s"', "op"),
        "ts_ms": clock.epoch_millis(clock.now()),
    }
    json_template = "{" + ",".join(f'"{name}":%s' for name in fields) + "}"
    return log.select(
        F.to_json(_qualified_key(F.concat_ws(".", *TABLE), image, tables)).alias(
            "msg_key"
        ),
        F.format_string(json_template, *fields.values()).alias("msg_value"),
        *LOG_ORDER,
    )


def _validate_messages(
    messages: DataFrame, tables: Sequence[MirroredTable]
) -> DataFrame:
    """Add ``_table``, ``_op`` and ``_source`` columns and mark invalid messages as rejects."""
    parsed = with_json_object(
        messages, "msg_value", StructType.fromDDL(_ENVELOPE), "_event"
    )
    op = F.col("_event.op")
    source = F.col("_event.source")
    table_name = F.concat_ws(".", source["db"], source["table"])
    image = F.when(op == DELETE, F.col("_event.before")).otherwise(
        F.col("_event.after")
    )
    key = _qualified_key(table_name, image, tables)
    reject_reason = (
        F.when(F.col("_event").isNull(), "not_an_object")
        .when(op.isNull() | ~op.isin(READ, CREATE, UPDATE, DELETE), "unknown_op")
        .when(key.isNull(), "unlisted_table")
        .when(F.exists(key, F.isnull), "no_key")
        .when(
            F.concat(source["file"], source["pos"], source["row"]).isNull(),
            "no_position",
        )
        .when(source["schema"].isNull(), "no_schema")
    )
    with_metadata = parsed.withColumns(
        {"_table": table_name, "_op": op, "_source": source}
    )
    return mark_rejects(with_metadata, reject_reason).drop("_event")


def _events_to_upserts(events: DataFrame, schema_ddl: str) -> DataFrame:
    """Convert the events for one schema version to typed rows to upsert into the replica."""
    row_schema = StructType.fromDDL(schema_ddl)
    op = F.col("_op")
    source = F.col("_source")
    images = F.from_json(
        "msg_value", StructType().add("before", row_schema).add("after", row_schema)
    )
    position = [source[field].alias(field) for field in ("file", "pos", "row")]
    change = F.struct(*position, op.alias("op"))
    return (
        events.filter(source["schema"] == schema_ddl)
        .withColumn(
            "_row", F.when(op == DELETE, images["before"]).otherwise(images["after"])
        )
        .select("_row.*", change.alias(LAST_CHANGE), (op == DELETE).alias(_GONE))
    )
