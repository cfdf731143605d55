"""Apply a batch transformation with a bounded lookback to a stream.

Spark's stateful operators buffer records according to the clock, and the watermark determines when
a time window closes. The batch transformation then computes that window's results from its records.
The stream therefore produces the same output as the batch job and splits hot keys in the same way.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from millrace.functions import clock
from millrace.operators.records import fill_envelope
from millrace.operators.rejects import mark_rejects
from millrace.operators.reuse import quoted
from millrace.session import scoped_settings
from millrace.sinks import Sink
from millrace.sinks.folders import folder_sink
from millrace.storage import Scratch
from millrace.streaming.clocks import Reach, RecordClock, WallClock
from millrace.streaming.revision import BatchHistory, TimeRange
from millrace.streaming.runner import StreamSettings, stop_when
from millrace.streaming.watermarks import (
    TOO_LATE,
    EndOfInputTicks,
    batch_watermarks,
    with_tick_watermark,
)

# Computes results from records and writes those matching a predicate under a batch label.
ReleaseHandler = Callable[[DataFrame, str, Column], None]

# File size underestimates a materialized batch, so Spark would otherwise broadcast too much of it.
_COMPRESSION_FACTOR_CONF = {"spark.sql.sources.fileCompressionFactor": 10}


def make_release_handler(
    transform: Callable[[DataFrame], DataFrame], sink: Sink
) -> ReleaseHandler:
    """Build a handler that applies one transformation and writes the due results to one sink."""
    return lambda records, label, is_due: sink(transform(records).filter(is_due), label)


class RecordPreprocessor:
    """Preprocesses incoming records before they are buffered. The default is a no-op."""

    def usable(self, records: DataFrame) -> DataFrame:
        """Return the records to buffer from a streaming or batch DataFrame."""
        return records

    def applied(
        self, records: DataFrame, label: str
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields a batch's valid records and handles the rest."""
        return nullcontext(records)


class TimedStream:
    """Calls ``release_handler`` on a stream's records as their results become due.

    Late records are written to ``late_sink``, unless the clock is configured to revise earlier
    results. The default sink is the ``too_late`` folder in the checkpoint directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        release_handler: ReleaseHandler,
        reach: Reach,
        stream_clock: RecordClock | WallClock,
        settings: StreamSettings,
        late_sink: Sink | None = None,
    ):
        self._spark = spark
        self._release = release_handler
        self._reach = reach
        self._clock = stream_clock
        self._settings = settings
        self._too_late = late_sink or folder_sink(str(settings.folder(spark, TOO_LATE)))
        self._history = BatchHistory(settings.folder(spark, "history"), reach.memory)

    def run(
        self,
        stream: DataFrame,
        final: bool = False,
        intake: RecordPreprocessor = RecordPreprocessor(),
    ) -> StreamingQuery:
        """Consume the stream. ``final`` marks the input as complete and flushes all results."""
        end_of_input = EndOfInputTicks(self._spark, self._settings)
        records = self._clock.stamp(fill_envelope(stream), end_of_input)
        ticks = self._clock.ticks(end_of_input)
        buffered = self._clock.hold(intake.usable(records), ticks, self._reach)
        combined = buffered.unionByName(
            self._arrivals(records, ticks), allowMissingColumns=True
        )
        get_end_time = (
            partial(self._clock.end, self._spark, self._reach, end_of_input)
            if final
            else None
        )
        return end_of_input.run(combined, partial(self._handle, intake), get_end_time)

    def _arrivals(self, records: DataFrame, ticks: DataFrame) -> DataFrame:
        """Pass every record through as ``_arrived``, as stateful operators silently drop late ones.

        Spark uses the minimum of all watermarks, so capping this one at the processing time stops
        a future-dated record from making all other records late.
        """
        record_struct = F.struct(*map(quoted, records.columns)).alias("_arrived")
        packed = records.select(
            F.least("msg_ts", clock.now()).alias("msg_ts"), record_struct
        )
        return with_tick_watermark(packed, ticks, self._clock.lateness).select(
            "_record._arrived"
        )

    def _handle(
        self, intake: RecordPreprocessor, batch: DataFrame, batch_id: int
    ) -> None:
        label = self._settings.label(self._spark, batch_id)
        steps = self._clock.steps(self._reach)
        due_range = TimeRange(
            *map(
                steps.closed_until,
                batch_watermarks(self._spark, self._settings, batch_id),
            )
        )
        if self._clock.revise:
            self._history.note(label, due_range)
        required_rows = batch.filter(
            F.col("_end").isNull() | self._clock.is_needed(self._reach, due_range.start)
        )
        # Spark does not reuse shuffles across plan branches that read a cache, so use files.
        scratch = Scratch(batch.sparkSession, "batch", self._settings.checkpoint)
        with scratch, scoped_settings(batch.sparkSession, _COMPRESSION_FACTOR_CONF):
            # Materializing also evaluates the whole batch, which Spark requires to commit state.
            materialized, counts = self._store(required_rows, scratch)
            if counts["arrived"]:
                new_records = materialized.filter("_end IS NULL").select("_arrived.*")
                with intake.applied(new_records, label) as valid_records:
                    self._mind_late_records(valid_records, label, due_range.start)
            if counts["held"]:
                buffered = materialized.filter("_end IS NOT NULL")
                all_due = counts["due"] == counts["held"]
                records = self._clock.each_once(buffered, self._reach, all_due)
                # The handler may read its input several times, so filter to the due keys only once.
                self._release(
                    records if all_due else scratch.store(records),
                    label,
                    due_range.holds(),
                )

    def _store(
        self, batch: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, dict[str, int]]:
        """Materialize a batch and count its new, buffered and due rows in the same pass."""
        observation = Observation()
        is_buffered = F.col("_end").isNotNull()
        observed = batch.observe(
            observation,
            F.count_if(~is_buffered).alias("arrived"),
            F.count_if(is_buffered).alias("held"),
            F.count_if(is_buffered & self._clock.is_due(self._reach)).alias("due"),
        )
        return scratch.store(observed), observation.get

    def _mind_late_records(
        self, valid_records: DataFrame, label: str, emitted_until: int
    ) -> None:
        is_late = clock.epoch_micros(F.col("msg_ts")) < emitted_until
        if self._clock.revise:
            # Count late records while archiving to avoid an extra scan when there are none.
            observation = Observation()
            self._history.add(
                valid_records.observe(observation, F.count_if(is_late).alias("late")),
                label,
            )
            late_records = valid_records.filter(
                is_late if observation.get["late"] else F.lit(False)
            )
            for affected_label, time_range, records in self._history.affected_by(
                late_records, emitted_until
            ):
                self._release(records, affected_label, time_range.holds())
        elif self._clock.any_before(valid_records, emitted_until):
            self._too_late(
                mark_rejects(valid_records.filter(is_late), F.lit(TOO_LATE)),
                f"{label}-late",
            )


def stop_when_idle(query: StreamingQuery) -> None:
    """Stop a processing-time ``TimedStream`` as soon as no key has pending results."""

    def is_idle(progress: StreamingQueryProgress) -> bool:
        state_row_counts = {
            state.operatorName: state.numRowsTotal for state in progress.stateOperators
        }
        return state_row_counts.get("stateStoreSave") == 0

    stop_when(query, is_idle)
