"""Input feeds for incremental jobs that process the available data, stop, and can be restarted."""

from collections.abc import Callable, Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import stream_table


class Feed:
    """A ``stream`` and when to consume it: once, unless a subclass waits for more input."""

    def __init__(self, stream: DataFrame):
        self.stream = stream

    def deliveries(self) -> Iterator[bool]:
        """Yield whether the input is complete. Consume the stream after each yield."""
        yield True


# Creates a feed from a session, a folder and a table name.
FeedFactory = Callable[[SparkSession, str, str], Feed]


def table_feed(spark: SparkSession, folder: str, table: str) -> Feed:
    """Return a feed that streams a table's files in place, batched by Spark's file source."""
    return Feed(stream_table(spark, folder, table))


def zip_feeds(*feeds: Feed) -> Iterator[bool]:
    """Advance several feeds in lockstep, yielding whether all of their input is complete."""
    return map(all, zip_longest(*(feed.deliveries() for feed in feeds), fillvalue=True))
