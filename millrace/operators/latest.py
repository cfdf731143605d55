"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.reuse import quoted


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = MESSAGE_ORDER,
    **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with all its columns. Nulls sort first.

    ``aggregates`` adds columns computed over all of the key's rows. Partial aggregation before the
    shuffle means a hot key costs no more than any other.
    """
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_latest"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return grouped.select(*keys, "_latest.*", *aggregates)
