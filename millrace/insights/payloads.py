"""Profile the schemas and field values of message payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.functions.casts import cast_double, cast_int, cast_string
from millrace.operators.joins import lookup_join
from millrace.operators.parsing import with_json_members
from millrace.operators.records import ENTITY_FIELDS, extract_fields
from millrace.operators.reuse import (
    with_columns_no_pushdown,
    quoted,
    repartition_for_reuse,
)


def schema_profile(messages: DataFrame) -> DataFrame:
    """Report the count, first/last seen time and share per topic, top-level field and JSON type."""
    objects = with_json_members(messages, "msg_value").filter(
        F.col("members").isNotNull()
    )
    exploded = F.posexplode_outer("members").alias("place", "member")
    members = objects.select("topic", "msg_ts", exploded)
    fields = members.groupBy("topic", "member.field_name", "member.json_type").agg(
        F.count("*").alias("message_count"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
        # Each object has one row at position 0 (null if empty), so these sum to the object count.
        F.count_if(F.zeroifnull("place") == 0).alias("first_count"),
    )
    fields = repartition_for_reuse(
        fields.withColumn("lane", F.xxhash64("topic", "field_name")), ["lane"]
    )
    topic_totals = fields.groupBy("topic").agg(
        F.sum("first_count").alias("object_count")
    )
    return (
        lookup_join(
            fields.filter(F.col("field_name").isNotNull()), topic_totals, ["topic"]
        )
        .withColumn("topic_share", F.col("message_count") / F.col("object_count"))
        .drop("lane", "first_count", "object_count")
    )


def compare_extraction(
    messages: DataFrame, fields: Sequence[str] = ENTITY_FIELDS
) -> DataFrame:
    """Compare strict parsing with lenient extraction for each topic and field."""
    parsed = extract_fields(messages, fields).withColumn(
        "_strict", F.struct(*map(quoted, fields))
    )
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("_strict")[name].alias("strict"),
            quoted(name).alias("lenient"),
        )
        for name in fields
    ]
    strict = F.col("strict")
    lenient = F.col("lenient")
    return (
        extract_fields(parsed, fields, "lenient")
        .select("topic", F.inline(F.array(*field_structs)))
        .groupBy("topic", "field_name")
        .agg(
            F.count_if(strict == lenient).alias("same_count"),
            F.count_if(strict != lenient).alias("different_count"),
            F.count_if(strict.isNotNull() & lenient.isNull()).alias("strict_only"),
            F.count_if(strict.isNull() & lenient.isNotNull()).alias("lenient_only"),
            F.count_if(strict.isNull() & lenient.isNull()).alias("absent_count"),
        )
    )


def typed_readings(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot records by ``field_name``, with ``as_text``, ``as_int`` and ``as_double`` casts."""
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"), cast_string(quoted(name)).alias("as_text")
        )
        for name in fields
    ]
    return records.select("*", F.inline(F.array(*field_structs))).withColumns(
        {
            "as_int": cast_int(F.col("as_text")),
            "as_double": cast_double(F.col("as_text")),
        }
    )


def with_event_time(records: DataFrame, field: str = "timestamp") -> DataFrame:
    """Parse a free-form timestamp field into ``event_ts`` in UTC, falling back to ``msg_ts``.

    ``time_format`` is ``epoch_ms``, ``iso``, ``missing`` or ``invalid``, and ``lag_micros`` is the
    delay from the event time to the message timestamp.
    """
    text = quoted(field)
    parsed = {"_epoch": clock.parse_epoch_millis(text), "_iso": clock.parse_iso(text)}
    time_format = (
        F.when(text.isNull(), "missing")
        .when(F.col("_epoch").isNotNull(), "epoch_ms")
        .when(F.col("_iso").isNotNull(), "iso")
        .otherwise("invalid")
    )
    event_ts = F.coalesce("_epoch", "_iso", "msg_ts")
    lag = clock.epoch_micros(F.col("msg_ts")) - clock.epoch_micros(event_ts)
    new_columns = {"time_format": time_format, "event_ts": event_ts, "lag_micros": lag}
    return (
        with_columns_no_pushdown(records, parsed).withColumns(new_columns).drop(*parsed)
    )
