"""Write one batch to multiple sinks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from millrace.operators.rejects import accepted, rejected
from millrace.session import scoped_settings
from millrace.sinks import Sink

# A cached batch is only read a few times, so compression costs more time than it saves.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": False}


@contextmanager
def cached(rows: DataFrame, worthwhile: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block to avoid recomputation, if ``worthwhile`` is true."""
    if not worthwhile:
        yield rows
        return
    with scoped_settings(rows.sparkSession, _UNCOMPRESSED_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fan_out(sinks: Sequence[Sink]) -> Sink:
    """Return a sink that writes the same records to each of ``sinks``.

    If one fails, the batch is retried for all of them. Sinks that already wrote it overwrite it.
    """

    def write(records: DataFrame, batch_id: str) -> None:
        with cached(records, len(sinks) > 1) as cached_df:
            for sink in sinks:
                sink(cached_df, batch_id)

    return write


def split_rejects(sink: Sink, reject_sink: Sink) -> Sink:
    """Return a sink that routes rejected records to ``reject_sink`` and the rest to ``sink``."""
    return fan_out(
        [
            lambda records, batch_id: reject_sink(rejected(records), batch_id),
            lambda records, batch_id: sink(accepted(records), batch_id),
        ]
    )
