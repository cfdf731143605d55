"""Run checkpointed streaming queries that pass each micro-batch to a handler."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.functions import clock
from millrace.session import SHUFFLE_PARTITIONS, default_parallelism, scoped_settings
from millrace.sinks import Sink
from millrace.storage import SharedPath

# Default trigger and checkpoint interval for long-running queries.
CHECKPOINT_INTERVAL = timedelta(seconds=5)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_POLL_SECONDS = 0.1
_GRACE_SECONDS = 5


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and execution settings for a streaming query.

    With an ``interval`` the query runs until stopped, checkpointing one batch per interval. Without
    one it processes the available input and terminates; the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: timedelta | None = None
    name: str | None = None
    parallelism: int | None = None

    def folder(self, spark: SparkSession, name: str) -> SharedPath:
        """Return a path under the checkpoint directory."""
        return SharedPath(spark, self.checkpoint) / name

    def require_end(self) -> None:
        """Raise ``ValueError`` if the query is configured to run indefinitely."""
        if self.interval is not None:
            raise ValueError(
                "A stream that runs until it is stopped has no final batch"
            )

    def partitioning(self, spark: SparkSession) -> dict[str, int]:
        """Return the shuffle partition setting for the configured parallelism."""
        return {SHUFFLE_PARTITIONS: self.parallelism or default_parallelism(spark)}

    def label(self, spark: SparkSession, batch_id: int) -> str:
        """Return a batch label that is stable across retries and unique across queries."""
        metadata = json.loads((self.folder(spark, "stream") / "metadata").read_text())
        return f"{metadata['id'][:8]}-{batch_id:010d}"


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its batch ID.

    Returns immediately if the settings have an interval; otherwise blocks until the query ends.
    """
    spark = stream.sparkSession

    def handle_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive query execution, but joins inside a batch rely on it.
        with scoped_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(settings.folder(spark, "stream")))
        .foreachBatch(handle_with_aqe)
    )
    if settings.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        millis = settings.interval // timedelta(milliseconds=1)
        writer = writer.trigger(processingTime=f"{millis} milliseconds")
    with scoped_settings(spark, _session_settings(spark, settings)):
        query = writer.start(queryName=settings.name)
    if settings.interval is None:
        query.awaitTermination()
    return query


def run_stream(
    stream: DataFrame, sink: Sink, settings: StreamSettings, output_mode: str = "append"
) -> StreamingQuery:
    """Write each micro-batch to a sink using ``run_batches``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink(batch, settings.label(batch.sparkSession, batch_id))

    return run_batches(stream, write_batch, settings, output_mode)


def stop_when(
    query: StreamingQuery, predicate: Callable[[StreamingQueryProgress], bool]
) -> None:
    """Stop a running query once a batch with no new input satisfies ``predicate``."""
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if (
                (progress := query.lastProgress)
                and _is_empty_batch(progress)
                and predicate(progress)
            ):
                break
        # Interrupting a batch is safe but noisy, so wait briefly for the active trigger to finish.
        deadline = time.monotonic() + _GRACE_SECONDS
        while query.status["isTriggerActive"] and time.monotonic() < deadline:
            time.sleep(_POLL_SECONDS / 10)
    finally:
        query.stop()


def heartbeat(spark: SparkSession) -> DataFrame:
    """Return a stream that emits the processing time as ``msg_ts`` once per batch.

    Spark triggers a batch only when a source has new data, which this source always does.
    """
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().select(clock.now().alias("msg_ts"))


def _is_empty_batch(progress: StreamingQueryProgress) -> bool:
    data_sources = (
        source
        for source in progress.sources
        if "RatePerMicroBatch" not in source.description
    )
    return all(source.startOffset == source.endOffset for source in data_sources)


def _session_settings(
    spark: SparkSession, settings: StreamSettings
) -> dict[str, object]:
    defaults = {
        # RocksDB keeps state off-heap and lets it exceed available memory.
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        ),
        # For frequent small batches, checkpoint changelogs rather than full snapshots.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": (
            settings.interval is not None
        ),
        # Both sides of a join share one state store rather than four.
        "spark.sql.streaming.join.stateFormatVersion": 3,
        # Merge a hot key's sessions within each partition before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
    }
    if SharedPath(spark, settings.checkpoint).scheme == "file":
        # On the local file system the default manager spawns several processes for every rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    unset = {
        name: value
        for name, value in defaults.items()
        if not spark.conf.get(name, None)
    }
    return {**unset, **settings.partitioning(spark)}
