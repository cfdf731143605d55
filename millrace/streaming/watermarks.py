"""Advance a stream's watermark without records, and look up the watermarks of a batch.

A *tick* is a row containing only ``msg_ts``. Integer timestamps are epoch microseconds.
"""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions import clock
from millrace.operators.reuse import quoted
from millrace.session import scoped_settings
from millrace.sources.tables import ALL_FILES_OPTIONS
from millrace.streaming.runner import StreamSettings, run_batches

# Sentinel timestamps before and after any record. The upper bound is the start of the year 9999.
BEGINNING = -(10**17)
END_OF_TIME = 253_370_764_800_000_000

TOO_LATE = "too_late"


def with_tick_watermark(
    records: DataFrame, ticks: DataFrame, lateness: timedelta
) -> DataFrame:
    """Pack each record into ``_record``, with a watermark on ``_time`` that ticks also advance."""
    packed = records.select(
        "msg_ts", F.struct(*map(quoted, records.columns)).alias("_record")
    )
    # Ticks are dropped after they advance the watermark. The always-false condition on _time
    # prevents the optimizer from pushing this filter below the watermark.
    is_record = F.col("_record").isNotNull() | (F.unix_micros("_time") < BEGINNING)
    # Nullability is part of the checkpointed state schema, so it must not vary between batches.
    event_time = F.coalesce(
        clock.with_zone(F.col("msg_ts")), F.timestamp_micros(F.lit(0))
    )
    return (
        packed.unionByName(ticks.select("msg_ts"), allowMissingColumns=True)
        .select(event_time.alias("_time"), "_record")
        .withWatermark("_time", clock.duration(lateness))
        .filter(is_record)
    )


def batch_watermarks(
    spark: SparkSession, settings: StreamSettings, batch_id: int
) -> tuple[int, int]:
    """Return the watermarks Spark uses to drop late rows and to close windows in a batch.

    The first is the previous batch's watermark. Both are in the offset log before the batch runs,
    so they are stable across retries.
    """

    def read_watermark(log_batch_id: int) -> int:
        entry = (
            settings.folder(spark, "stream") / f"offsets/{log_batch_id}"
        ).read_text()
        return json.loads(entry.splitlines()[1])["batchWatermarkMs"] * 1000

    return read_watermark(batch_id - 1) if batch_id else 0, read_watermark(batch_id)


class EndOfInputTicks:
    """Persisted ticks that mark a stream's input as complete."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self._settings = settings
        self._folder = settings.folder(spark, "ending")
        self._folder.make_folder()
        lines = spark.readStream.options(**ALL_FILES_OPTIONS).text(str(self._folder))
        tick_time = clock.from_epoch_micros(F.col("value").cast("long"))
        self.ticks = lines.select(tick_time.alias("msg_ts"))

    @property
    def last_tick(self) -> int:
        """The timestamp of the latest tick, or 0 if there is none."""
        return max(
            (int(name) for name in self._folder.names() if name.isdigit()), default=0
        )

    def run(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        end: Callable[[], int] | None,
    ) -> StreamingQuery:
        """Process the input with ``run_batches``, then a tick at ``end()`` if ``end`` is given."""
        if end:
            self._settings.require_end()
            # Skip the no-data batch, since the tick's batch closes the same windows.
            no_empty_batch_conf = {
                "spark.sql.streaming.noDataMicroBatches.enabled": "false"
            }
            with scoped_settings(stream.sparkSession, no_empty_batch_conf):
                run_batches(stream, handler, self._settings)
            if (tick := end()) > self.last_tick:
                (self._folder / str(tick)).write_text(str(tick))
        return run_batches(stream, handler, self._settings)
