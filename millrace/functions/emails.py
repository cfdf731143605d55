"""Normalize email addresses for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_email(email: Column) -> Column:
    """Return the trimmed, lowercase address, or null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def email_domain(email: Column) -> Column:
    """Return the trimmed, lowercase domain after the last ``@``, or an empty string if absent."""
    domain = F.lower(F.trim(F.substring_index(email, "@", -1)))
    return F.when(email.contains("@"), domain).otherwise("")
