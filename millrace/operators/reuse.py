"""Avoid expensive recomputation in Spark query plans without caching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    The optimizer pushes a filter below a projection by inlining the projected expressions, so a
    parser would run once per reference. Filters on a generator's output cannot be pushed below it.
    """
    passthrough_columns = [quoted(name) for name in df.columns if name not in columns]
    packed = F.array(F.struct(*map(quoted, columns)))
    return df.withColumns(columns).select(*passthrough_columns, F.inline(packed))


def repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that all downstream branches reuse the same shuffle files.

    Spark reuses an exchange only if the branches need exactly the same rows and columns. Packing
    the columns for the shuffle prevents per-branch column pruning, so select the required columns
    first. Rows with a null key are dropped.
    """
    packed = F.array(
        F.struct(*(quoted(name) for name in df.columns if name not in keys))
    )
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    shuffled = df.select(*keys, packed.alias("_packed")).repartition(*keys)
    return shuffled.select(*keys, F.inline_outer("_packed"))


def quoted(name: str) -> Column:
    """Return the column ``name``, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
