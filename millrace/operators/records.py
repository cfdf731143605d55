"""Convert messages to records and format records for output.

A *message* has the envelope columns below and its payload in ``msg_value``. A *record* keeps the
envelope for ordering and adds ``source_type``, one column per field, and metadata columns.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from millrace.functions import clock, json_text
from millrace.operators.parsing import with_json_fields, with_lenient_fields
from millrace.operators.reuse import quoted

POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_ts", *POSITION_COLUMNS)
ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "msg_ts", "msg_key")
METADATA_COLUMNS = ("raw_message", "processed_by", "original_user_id")

# Payload fields sent by user and address producers, and by order producers.
ENTITY_FIELDS = (
    "entity_type",
    "user_id",
    "address_id",
    "email",
    "name",
    "street",
    "city",
    "timestamp",
)
ORDER_FIELDS = ("order_id", "customer_id", "product_id", "quantity", "price", "status")

# Format string for printed records.
_LINE_FORMAT = "DataRecord{fields={%s}, sourceType='%s', timestamp=%s}"

# Spark writes JSON timestamps with millisecond precision by default.
JSON_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def extract_fields(
    messages: DataFrame, fields: Sequence[str] = ENTITY_FIELDS, mode: str = "json"
) -> DataFrame:
    """Extract ``fields`` from ``msg_value`` as string columns. Missing fields are null.

    Mode ``json`` parses the payload. Mode ``lenient`` uses pattern matching, for consumers that
    depend on the behaviour documented in ``with_lenient_fields``.
    """
    if mode == "json":
        return with_json_fields(messages, "msg_value", fields)
    if mode == "lenient":
        return with_lenient_fields(messages, "msg_value", fields)
    raise ValueError(f"Unknown extraction mode {mode!r}; use 'json' or 'lenient'")


def extract_plain_text(payload: Column, mode: str = "json") -> Column:
    """Return the payload if it is not enclosed in braces, otherwise null.

    Only mode ``json`` allows whitespace around the braces.
    """
    return F.when(~json_text.is_braced(payload, padded=mode == "json"), payload)


def to_records(
    messages: DataFrame,
    fields: Sequence[str] = ENTITY_FIELDS,
    mode: str = "json",
    keep_text: bool = True,
    source_type: str = "kafka",
) -> DataFrame:
    """Convert messages to records with the extracted fields and the original ``raw_message``.

    If ``keep_text`` is set, plain-text payloads are also stored in the ``message`` field.
    """
    text_columns = (
        [extract_plain_text(F.col("msg_value"), mode).alias("message")]
        if keep_text
        else []
    )
    return extract_fields(messages, fields, mode).select(
        *(name for name in ENVELOPE_COLUMNS if name in messages.columns),
        F.lit(source_type).alias("source_type"),
        *map(quoted, fields),
        *text_columns,
        F.col("msg_value").alias("raw_message"),
    )


def fill_envelope(records: DataFrame) -> DataFrame:
    """Add a default timestamp and read-order position to records that do not come from a topic."""
    if records.isStreaming and "msg_offset" not in records.columns:
        records = _with_partition_row_number(records, "msg_offset")
    defaults = {
        "topic": F.lit(""),
        "msg_partition": F.spark_partition_id(),
        "msg_offset": F.monotonically_increasing_id(),
        "msg_ts": clock.now(),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in records.columns
    }
    return records.withColumns(missing)


def _with_partition_row_number(stream: DataFrame, output_col: str) -> DataFrame:
    """Number the rows within each partition. Spark has no streaming-compatible built-in for it."""

    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            yield batch.append_column(output_col, pa.arange(start, start + len(batch)))
            start += len(batch)

    return stream.mapInArrow(
        add_row_numbers, StructType(list(stream.schema)).add(output_col, "long")
    )


def field_names(records: DataFrame) -> list[str]:
    """Return the data column names, excluding the envelope, metadata and source type."""
    reserved = {*ENVELOPE_COLUMNS, *METADATA_COLUMNS, "source_type"}
    return [name for name in records.columns if name not in reserved]


def published_columns(records: DataFrame, with_envelope: bool = False) -> list[Column]:
    """Return the output columns: source type, fields, metadata and optionally the envelope."""
    names = [
        "source_type",
        *field_names(records),
        *METADATA_COLUMNS,
        *(ENVELOPE_COLUMNS if with_envelope else ()),
    ]
    return [quoted(name) for name in names if name in records.columns]


def record_to_json(
    records: DataFrame, with_envelope: bool = False, keep_nulls: bool = False
) -> Column:
    """Serialize each record as a flat, single-line JSON object."""
    options = {**JSON_TIME_FORMATS, "ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*published_columns(records, with_envelope)), options)


def format_record_line(records: DataFrame) -> Column:
    """Format each record's fields, source type and timestamp as a human-readable line."""
    pairs = []
    for name in field_names(records):
        is_nested = isinstance(
            records.schema[name].dataType, ArrayType | MapType | StructType
        )
        text = F.to_json(quoted(name)) if is_nested else quoted(name).cast("string")
        pairs.append(F.concat(F.lit(f"{name}="), text))
    source_type = (
        F.col("source_type") if "source_type" in records.columns else F.lit(None)
    )
    timestamp = F.col("msg_ts") if "msg_ts" in records.columns else clock.now()
    fields = F.concat_ws(", ", *pairs)
    return F.format_string(
        _LINE_FORMAT, fields, source_type, clock.epoch_millis(timestamp)
    )


def with_formatted_timestamp(
    records: DataFrame,
    field: str = "processed_time",
    time_format: str = "ISO_LOCAL_DATE_TIME",
    time: Column | None = None,
) -> DataFrame:
    """Add ``time`` as a formatted UTC string, defaulting to the current system time.

    The format is ``ISO_LOCAL_DATE_TIME``, ``ISO_LOCAL_DATE``, ``ISO_INSTANT``, ``EPOCH_MILLIS`` or
    a Spark datetime pattern.
    """
    time = clock.now() if time is None else time
    named_formats = {
        "ISO_LOCAL_DATE_TIME": clock.iso_text(time),
        "ISO_LOCAL_DATE": F.to_date(time).cast("string"),
        "ISO_INSTANT": F.concat(clock.iso_text(time), F.lit("Z")),
        "EPOCH_MILLIS": clock.epoch_millis(time).cast("string"),
    }
    if time_format in named_formats:
        return records.withColumn(field, named_formats[time_format])
    # Unlike date_format, to_json formats a TIMESTAMP_NTZ without applying the session time zone.
    encoded = F.to_json(F.array(time), {"timestampNTZFormat": time_format})
    return records.withColumn(field, F.get_json_object(encoded, "$[0]"))
