"""Safe casts for loosely typed fields. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and the ASCII control characters below it (0x00-0x20).
TRIM_CHARS = "".join(map(chr, range(0x21)))

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_DECIMAL = rf"\A *+{_DECIMAL} *+\z"
_FLOATING_POINT = (
    rf"\A[\x00-\x20]*+(?:{_DECIMAL}[dDfF]?|[+-]?(?:NaN|Infinity))[\x00-\x20]*+\z"
)
_NEGATIVE = r"\A *+-[0.]*+[1-9]"


def cast_string(value: Column) -> Column:
    """Cast any value to a string."""
    return value.cast("string")


def cast_int(value: Column) -> Column:
    """Cast optionally signed digits to a 32-bit int. Padded or fractional values become null."""
    return _cast_matching(value, _INTEGER, "int")


def cast_long(value: Column) -> Column:
    """Cast to a 64-bit integer using the same rules as ``cast_int``."""
    return _cast_matching(value, _INTEGER, "long")


def cast_double(value: Column) -> Column:
    """Cast a float literal to a double, allowing padding, a d or f suffix, NaN and Infinity."""
    return _cast_matching(value, _FLOATING_POINT, "double")


def cast_decimal(value: Column) -> Column:
    """Cast a plain decimal number to a double, allowing a sign, exponent and surrounding spaces."""
    return _cast_matching(value, _PLAIN_DECIMAL, "double")


def is_at_least(value: Column, minimum: float) -> Column:
    """Check whether the value is a plain decimal number >= ``minimum``. Never returns null."""
    meets_minimum = cast_decimal(value) >= minimum
    if minimum == 0:
        # A tiny negative number would otherwise underflow to zero as a double and pass.
        meets_minimum &= ~cast_string(value).rlike(_NEGATIVE)
    return F.coalesce(meets_minimum, F.lit(False))


def _cast_matching(value: Column, pattern: str, data_type: str) -> Column:
    text = cast_string(value)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
