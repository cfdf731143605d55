"""Parse JSON payloads into columns."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions import json_text
from millrace.operators.reuse import with_columns_no_pushdown, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_MAP_TYPE = MapType(StringType(), StringType())

# Random field names for the wrapper array and its end sentinel, to avoid collisions with payloads.
_BODY, _END = (f"_{uuid.uuid4().hex[:16]}" for _ in range(2))

_STRING_TAG = "s"
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_TAG: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def text_schema(names: Sequence[str]) -> StructType:
    """Build a schema with one string field per name."""
    return StructType([StructField(name, StringType()) for name in names])


def with_json_object(
    df: DataFrame,
    payload_col: str,
    schema: DataType,
    output_col: str,
    convert: Callable[[Column], Column] = lambda parsed: parsed,
) -> DataFrame:
    """Parse ``payload_col``, apply ``convert`` and add the result as ``output_col``.

    The result is null unless the payload is exactly one valid JSON object. A field that does not
    match its type in ``schema`` becomes null without affecting the others.
    """
    # from_json ignores anything after the first value. To detect trailing content, wrap the
    # payload in an array and require a sentinel directly after it. Failed parses are slow, so
    # skip strings that cannot be an object.
    wrapped = F.when(
        json_text.is_braced(F.col(payload_col), padded=True),
        F.concat(F.lit(f'{{"{_BODY}":['), payload_col, F.lit(f',{{"{_END}":""}}]}}')),
    )

    def parse(element_type: DataType) -> Column:
        wrapper_schema = text_schema(["error"]).add(_BODY, ArrayType(element_type))
        return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)

    parsed = F.col(output_col)
    body, value = parsed[_BODY], parsed[_BODY][0]
    if isinstance(schema, StructType):
        schema = StructType([*schema, *text_schema([_END])])
        value = value.dropFields(_END)
    # On error, reparse with a permissive schema to distinguish malformed JSON from a type mismatch.
    is_well_formed = (
        parsed["error"].isNull() | parse(_STRING_MAP_TYPE)["error"].isNull()
    )
    validated = F.when(
        F.get(body, 1)[_END].isNotNull() & is_well_formed, convert(value)
    )
    return with_columns_no_pushdown(
        df.withColumn(output_col, parse(schema)), {output_col: validated}
    )


def with_json_fields(
    df: DataFrame,
    payload_col: str,
    fields: Sequence[str],
    valid_flag: str | None = None,
) -> DataFrame:
    """Extract top-level ``fields`` of the JSON object in ``payload_col`` as string columns.

    Strings are decoded and other values keep their raw text, so ``1.50`` keeps its trailing zero.
    Duplicate keys resolve to the last value. All fields are null if the payload is not a valid
    object; ``valid_flag`` names an optional boolean column that indicates whether it is.
    """

    def extract_field_values(parsed: Column) -> Column:
        return json_text.restore_raw_values(
            F.col(payload_col), fields, F.array(*map(parsed.getField, fields))
        )

    df = with_json_object(
        df, payload_col, text_schema(fields), "_texts", extract_field_values
    )
    columns = {name: F.col("_texts")[index] for index, name in enumerate(fields)}
    if valid_flag:
        columns[valid_flag] = F.col("_texts").isNotNull()
    return df.withColumns(columns).drop("_texts")


def with_lenient_fields(
    df: DataFrame, payload_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add one string column per field, using its first pattern match in a brace-enclosed payload.

    The payload need not be valid JSON. However, nested fields also match, values are trimmed and
    end at a comma, brace or quote, escapes are not decoded, and JSON null is the string ``null``.
    """
    matches = {
        name: json_text.lenient_match(F.col(payload_col), name) for name in fields
    }
    values = {name: json_text.lenient_value(quoted(name)) for name in fields}
    return with_columns_no_pushdown(df.withColumns(matches), values)


def with_json_elements(df: DataFrame, payload_col: str, field: str) -> DataFrame:
    """Extract the elements of array ``field`` from a valid JSON object as raw strings.

    A non-array value yields no elements.
    """
    df = df.withColumn(field, json_text.raw_members(F.col(payload_col)))
    raw_elements = json_text.raw_elements(
        json_text.raw_member_value(F.col(field), field)
    )
    return df.withColumn(field, raw_elements)


def with_json_members(
    df: DataFrame, payload_col: str, output_col: str = "members"
) -> DataFrame:
    """Add an array with one entry per distinct top-level key, or null if the payload is invalid.

    Each entry has ``field_name``, ``json_type`` and ``string``, which is set for string values.
    """
    # With strings tagged, the first character of any value identifies its JSON type.
    tagged = df.withColumn(
        "_tagged", json_text.tag_strings(F.col(payload_col), _STRING_TAG)
    )
    return with_json_object(
        tagged, "_tagged", _STRING_MAP_TYPE, output_col, _extract_members
    ).drop("_tagged")


def _extract_members(tagged: Column) -> Column:
    entries = F.map_entries(tagged)
    keys = F.map_keys(tagged)
    deduplicated = F.filter(
        F.reverse(entries),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == index + 1,
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.transform(
        F.when(has_duplicates, deduplicated).otherwise(entries), _to_member_struct
    )


def _to_member_struct(entry: Column) -> Column:
    value = entry["value"]
    json_type = F.when(value.isNull(), "null")
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(value.startswith(first_char), type_name)
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("field_name"),
        json_type.otherwise("number").alias("json_type"),
        F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2))).alias(
            "string"
        ),
    )
