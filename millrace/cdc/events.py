"""Change events: JSON objects with ``before``, ``after``, ``source``, ``op`` and ``ts_ms``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.cdc.log import (
    CREATE,
    DELETE,
    LOG_ORDER,
    READ,
    UPDATE,
    USER_COLUMNS,
    CapturedTable,
    new_values,
    old_values,
)
from millrace.functions import clock
from millrace.functions.casts import cast_int, cast_long
from millrace.operators.parsing import text_schema, with_json_object
from millrace.operators.records import JSON_TIME_FORMATS
from millrace.operators.rejects import mark_rejects

SOURCE_FIELDS = ("db", "table", "file", "pos", "row", "ts_ms")


def snapshot_events(snapshot: DataFrame, table: CapturedTable) -> DataFrame:
    """Build a read event per row, with an empty log position that sorts before any change."""
    row = F.struct("id", *table.columns)
    source = _source(
        F.lit(table.database), F.lit(table.table), F.lit(""), *[F.lit(0)] * 3
    )
    return snapshot.select(
        "id",
        F.when(F.lit(False), row).alias("before"),
        row.alias("after"),
        source.alias("source"),
        F.lit(READ).alias("op"),
    )


def log_events(changes: DataFrame, columns: Sequence[str] = USER_COLUMNS) -> DataFrame:
    """Build an event for each change log row."""

    def build_row_image(values: Column) -> Column:
        return F.when(
            values.isNotNull(), F.struct("id", *(values[c].alias(c) for c in columns))
        )

    source_columns = map(F.col, ("source_db", "source_table", *LOG_ORDER))
    return changes.select(
        "id",
        build_row_image(old_values(columns)).alias("before"),
        build_row_image(new_values(columns)).alias("after"),
        _source(*source_columns, clock.epoch_millis(F.col("changed_at"))).alias(
            "source"
        ),
        "op",
    )


def initial_events(
    snapshot: DataFrame, later_changes: DataFrame, table: CapturedTable
) -> DataFrame:
    """Combine the snapshot and the deduplicated later changes into one batch of events."""
    change_events = log_events(later_changes.distinct(), table.columns)
    return snapshot_events(snapshot, table).unionByName(change_events)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize events and their publish time as messages keyed by id, keeping the log position."""
    published_at = clock.epoch_millis(clock.now()).alias("ts_ms")
    event = F.struct("before", "after", "source", "op", published_at)
    return events.select(
        F.col("id").cast("string").alias("msg_key"),
        F.to_json(event, {**JSON_TIME_FORMATS, "ignoreNullFields": "false"}).alias(
            "msg_value"
        ),
        *(
            F.col("source")[field].alias(f"log_{field}")
            for field in ("file", "pos", "row")
        ),
    )


def decode_events(
    messages: DataFrame, columns: Sequence[str] = USER_COLUMNS
) -> DataFrame:
    """Parse ``msg_value`` and mark messages that are not valid change events as rejects.

    Adds ``op``, ``id``, the ``before`` and ``after`` structs, the source table, the log position
    and ``source_ts_ms``.
    """
    image_schema = text_schema(["id", *columns])
    source_schema = text_schema(SOURCE_FIELDS)
    envelope_schema = (
        text_schema(["op"])
        .add("before", image_schema)
        .add("after", image_schema)
        .add("source", source_schema)
    )
    parsed = with_json_object(messages, "msg_value", envelope_schema, "_event")

    event = F.col("_event")
    key = F.when(event["op"] == DELETE, event["before"]["id"]).otherwise(
        event["after"]["id"]
    )
    typed = parsed.withColumns(
        {
            "op": event["op"],
            "id": cast_long(key),
            "before": event["before"],
            "after": event["after"],
            "source_db": event["source"]["db"],
            "source_table": event["source"]["table"],
            "log_file": event["source"]["file"],
            "log_pos": cast_long(event["source"]["pos"]),
            "log_row": cast_int(event["source"]["row"]),
            "source_ts_ms": cast_long(event["source"]["ts_ms"]),
        }
    )
    reject_reason = (
        F.when(F.col("msg_value").isNull(), "no_payload")
        .when(event.isNull(), "not_an_object")
        .when(F.col("op").isNull(), "no_op")
        .when(~F.col("op").isin(READ, CREATE, UPDATE, DELETE), "unknown_op")
        .when(F.col("id").isNull(), "no_id")
    )
    return mark_rejects(typed, reject_reason).drop("_event")


def reject_missing_position(changes: DataFrame) -> DataFrame:
    """Mark decoded changes with an incomplete log position as rejects; they cannot be ordered."""
    missing_position = (
        F.col("log_file").isNull()
        | F.col("log_pos").isNull()
        | F.col("log_row").isNull()
    )
    return mark_rejects(changes, F.when(missing_position, "no_position"))


def _source(
    db: Column, table: Column, file: Column, pos: Column, row: Column, ts_ms: Column
):
    return F.struct(
        db.alias("db"),
        table.alias("table"),
        file.alias("file"),
        pos.cast("long").alias("pos"),
        row.alias("row"),
        ts_ms.cast("long").alias("ts_ms"),
    )
