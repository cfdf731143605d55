"""Helpers for inspecting Spark query plans and shuffle statistics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_shuffle_share(df: DataFrame) -> tuple[float, int]:
    """Execute the DataFrame and measure its shuffle skew.

    Return the size of the largest partition in any shuffle as a fraction of the largest shuffle,
    and the size of that shuffle in bytes.
    """
    shuffles = shuffle_sizes(df)
    max_shuffle_bytes = max(map(sum, shuffles))
    return max(map(max, shuffles)) / max_shuffle_bytes, max_shuffle_bytes


def shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the DataFrame and return the partition sizes of each shuffle, in bytes."""
    df.collect()
    return list(
        _partition_sizes(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def _partition_sizes(node) -> Iterator[list[int]]:
    node_name = node.nodeName()
    is_shuffle = (
        node_name == "ShuffleQueryStage" and node.plan().nodeName() != "ReusedExchange"
    )
    if is_shuffle and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_name.endswith("QueryStage"):
        yield from _partition_sizes(node.plan())
    for i in range(node.children().size()):
        yield from _partition_sizes(node.children().apply(i))


def reads_cache(df: DataFrame) -> bool:
    """Return whether the DataFrame's optimized plan reads any cached data."""
    return "InMemoryRelation" in df._jdf.queryExecution().optimizedPlan().toString()
