"""Column expressions shared by corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\x09-\x0D]\s*+| \s++", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Inside higher-order functions like ``transform``, Spark otherwise recomputes it per element.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
