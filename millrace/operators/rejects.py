"""Flag invalid records with a reject reason instead of dropping them or failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON = "reject_reason"


def mark_rejects(records: DataFrame, reason: Column) -> DataFrame:
    """Flag records as rejected where ``reason`` is not null, preserving any existing reason."""
    if REJECT_REASON in records.columns:
        reason = F.coalesce(REJECT_REASON, reason)
    return records.withColumn(REJECT_REASON, reason)


def require_field(records: DataFrame, field: str) -> DataFrame:
    """Flag records where ``field`` is null with the reject reason ``no_<field>``."""
    return mark_rejects(records, F.when(F.col(field).isNull(), f"no_{field}"))


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that have no reject reason."""
    if REJECT_REASON not in records.columns:
        return records
    return records.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def rejected(records: DataFrame) -> DataFrame:
    """Return the rejected records with their reject reason."""
    return records.filter(F.col(REJECT_REASON).isNotNull())
