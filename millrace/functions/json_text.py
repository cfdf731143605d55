"""Expressions on raw JSON text, for input that a parser would reject or normalize."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.casts import TRIM_CHARS

# Matches the text after a quoted field name in lenient extraction. Group 1 captures the value.
_LENIENT_VALUE = r'\s*:\s*"?([^,}"]+)'

_STRING = r'"(?:[^"\\]++|\\.)*+"'

# The parser may normalize objects, arrays, numbers with a fraction or exponent, and negative zero.
# These patterns detect them in newline-delimited parsed values and in a raw payload, respectively.
_MAYBE_NORMALIZED = r'\n(?:[\[{]|(?:-?\d++\.[\dE-]++|0|"-?Infinity")\n)'
_NORMALIZABLE_VALUE = r":\s*+([\[{]|(?:-?\d++[.eE][\d.eE+-]*+|-0)(?=[\s,}]))"

_SPACE = " \t\r\n"
_MEMBER_NAME = rf"\A{_STRING}\s*+:\s*+"

# A token is a comma, a bracket, or a run of other text. To reduce the token count, a run consumes
# whole values nested up to two levels; deeper values emit bracket tokens for depth tracking.
_FLAT = rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++)*+[\]}}]'
_SHALLOW = rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|{_FLAT})*+[\]}}]'
_TOKEN = rf'(?:{_STRING}|[^"\[\]{{}},]++|{_SHALLOW})++|[\[\]{{}},]'


def is_braced(text: Column, padded: bool = False) -> Column:
    """Check whether the text is wrapped in braces, ignoring outer whitespace if ``padded``."""
    braced = text.startswith("{") & text.endswith("}")
    return braced | is_braced(_trim_whitespace(text)) if padded else braced


def lenient_match(payload: Column, name: str) -> Column:
    """Return the first value matched for ``name`` in a braced payload, or an empty string."""
    pattern = rf'"\Q{name}\E"{_LENIENT_VALUE}'
    return F.when(is_braced(payload), F.regexp_extract(payload, pattern, 1))


def lenient_value(match: Column) -> Column:
    """Trim a ``lenient_match`` result, or return null if there was no match."""
    is_padded = (match < "!") | (F.right(match, F.lit(1)) < "!")
    return F.when(
        match != "",
        F.when(is_padded, F.btrim(match, F.lit(TRIM_CHARS))).otherwise(match),
    )


def restore_raw_values(payload: Column, names: Sequence[str], parsed: Column) -> Column:
    """Restore the raw text of non-string values in ``parsed``, an array of a valid object's fields.

    The payload is tokenized only if two cheap checks cannot rule out normalization by the parser.
    """

    def fails_round_trip(text: Column) -> Column:
        return ~text.try_cast("double").cast("string").eqNullSafe(text)

    def restore_fields(members: Column) -> Column:
        def restore_field(name: Column, value: Column) -> Column:
            raw = raw_member_value(members, name)
            return F.when(value.isNotNull() & ~raw.startswith('"'), raw).otherwise(
                value
            )

        return F.zip_with(F.lit(list(names)), parsed, restore_field)

    # Use a single-element array so the payload is tokenized once rather than once per field.
    restored = F.transform(F.array(raw_members(payload)), restore_fields)[0]
    lines = F.concat_ws("\n", F.lit(""), parsed, F.lit(""))
    candidates = F.regexp_extract_all(payload, F.lit(_NORMALIZABLE_VALUE))
    maybe_normalized = lines.rlike(_MAYBE_NORMALIZED) & F.exists(
        candidates, fails_round_trip
    )
    return F.when(maybe_normalized, restored).otherwise(parsed)


def raw_members(payload: Column) -> Column:
    """Return the ``names`` and full raw ``texts`` of a valid object's members, in reverse order."""
    return F.struct(
        F.reverse(F.json_object_keys(payload)).alias("names"),
        F.reverse(_split_top_level(_trim_whitespace(payload))).alias("texts"),
    )


def raw_member_value(members: Column, name: Column | str) -> Column:
    """Look up the raw value of ``name`` in ``raw_members``, or return null if it is absent.

    For duplicate keys, the last occurrence in the payload is used.
    """
    position = F.array_position(members["names"], name).cast("int")
    return F.regexp_replace(F.get(members["texts"], position - 1), _MEMBER_NAME, "")


def raw_elements(text: Column) -> Column:
    """Return the raw elements of a valid array, or an empty array for any other JSON value."""

    def split_array(value: Column) -> Column:
        return F.when(value.startswith("["), _split_top_level(value)).otherwise(
            F.array()
        )

    return F.transform(F.array(text), split_array)[0]


def tag_strings(payload: Column, tag: str) -> Column:
    """Prefix every string in the payload with ``tag``, including member names."""
    return F.regexp_replace(payload, f'"({_STRING[1:]})', f'"{tag}$1')


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACE))


def _split_top_level(text: Column) -> Column:
    """Split a valid object or array of any nesting depth on its top-level commas."""

    def make_state(depth: Column, current: Column, completed: Column) -> Column:
        return F.struct(
            depth.alias("depth"), current.alias("last"), completed.alias("earlier")
        )

    def get_parts(acc: Column) -> Column:
        return F.concat(acc["earlier"], F.array(_trim_whitespace(acc["last"])))

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        appended = make_state(
            depth + depth_delta, F.concat(acc["last"], token), acc["earlier"]
        )
        flushed = make_state(depth, F.lit(""), get_parts(acc))
        return F.when((token == ",") & (depth == 0), flushed).otherwise(appended)

    tokens = F.regexp_extract_all(
        F.substr(text, F.lit(2), F.length(text) - 2), F.lit(_TOKEN), 0
    )
    initial_state = make_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    return F.array_remove(
        F.aggregate(tokens, initial_state, consume_token, get_parts), ""
    )
