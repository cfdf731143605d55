"""Event-time and processing-time clocks, and how each buffers records in streaming state.

Both divide time into steps. When the watermark passes the end of a step, Spark emits the buffered
records that the step's results depend on and evicts those that no later step needs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.functions import clock
from millrace.operators.joins import lookup_join
from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.reuse import repartition_for_reuse
from millrace.streaming.runner import heartbeat
from millrace.streaming.watermarks import (
    END_OF_TIME,
    EndOfInputTicks,
    with_tick_watermark,
)

# Column identifying a record's source stream in a union.
INPUT = "input"

# Default time to wait for late records before emitting results.
LATENESS = timedelta(minutes=10)

_OFFSETS_PER_STATE_ROW = 512
_RECORDS_PER_BUNDLE = 256
_STEPS_PER_DELAY = 16
_MILLISECOND = 1000


@dataclass(frozen=True)
class Reach:
    """Bounds on the input records that a result can depend on. A result is due at its ``msg_ts``.

    It is triggered by a record one of the ``delays`` earlier, and ``memory`` is its maximum
    lookback. If ``key`` is set, it depends only on records with the same value in that column.
    """

    memory: timedelta
    delays: frozenset[timedelta] = frozenset({timedelta(0)})
    key: str | None = None

    def __add__(self, following: "Reach") -> "Reach":
        """Return the combined bounds of two chained transformations."""
        delays = frozenset(
            left + right for left in self.delays for right in following.delays
        )
        return Reach(self.memory + following.memory, delays)


@dataclass(frozen=True)
class StepWindows:
    """Sliding windows that each cover one step of ``length`` plus the preceding ``overlap``."""

    length: timedelta
    overlap: timedelta

    def window(self) -> Column:
        return F.window(
            "_time", *map(clock.duration, (self.overlap + self.length, self.length))
        )

    def closed_until(self, watermark: int) -> int:
        """Return the end of the last window closed by ``watermark``, in epoch microseconds."""
        return watermark - (watermark - clock.micros(self.overlap)) % clock.micros(
            self.length
        )


@dataclass(frozen=True)
class RecordClock:
    """Event-time clock. Uses each record's ``msg_ts`` unchanged, so reruns are deterministic.

    Results wait ``lateness`` for late records, and for the end of their step, which is twice the
    lookback in length. Records beyond the allowed lateness are set aside or, with ``revise``, cause
    the affected results to be re-emitted. For a union of streams, list them in ``inputs`` and set
    each record's ``input`` column, so that results wait for the slowest stream.

    State is kept in a windowed aggregation that groups records by offset to avoid key skew.
    """

    lateness: timedelta
    inputs: Sequence[str] = ()
    revise: bool = False

    def steps(self, reach: Reach) -> StepWindows:
        return StepWindows(
            _ceil_to_seconds(2 * reach.memory), _ceil_to_seconds(reach.memory)
        )

    def stamp(self, records: DataFrame, end_of_input: EndOfInputTicks) -> DataFrame:
        """Return the records with this clock's timestamp in ``msg_ts``."""
        return records

    def ticks(self, end_of_input: EndOfInputTicks) -> DataFrame:
        """Return the tick stream that advances the watermark when no records arrive."""
        return end_of_input.ticks

    def end(
        self, spark: SparkSession, reach: Reach, end_of_input: EndOfInputTicks
    ) -> int:
        """Return a timestamp by which all results for the input so far are due."""
        return END_OF_TIME

    def hold(self, records: DataFrame, ticks: DataFrame, reach: Reach) -> DataFrame:
        """Buffer records in state and emit each ``_record`` a step needs with the step's ``_end``."""
        inputs = [records.filter(F.col(INPUT) == name) for name in self.inputs] or [
            records
        ]
        watermarked_df = reduce(
            DataFrame.union,
            [with_tick_watermark(df, ticks, self.lateness) for df in inputs],
        )
        offset_bucket = F.floor(F.col("_record.msg_offset") / _OFFSETS_PER_STATE_ROW)
        state_key = F.xxhash64("_record.topic", "_record.msg_partition", offset_bucket)
        return (
            watermarked_df.groupBy(self.steps(reach).window(), state_key)
            .agg(F.collect_list("_record").alias("_records"))
            .selectExpr(
                "unix_micros(window.end) AS _end", "explode(_records) AS _record"
            )
        )

    def any_before(self, batch_df: DataFrame, cutoff: int) -> bool:
        """Return whether any record in the batch has a timestamp before ``cutoff``."""
        return not batch_df.filter(
            clock.epoch_micros(F.col("msg_ts")) < cutoff
        ).isEmpty()

    def is_due(self, reach: Reach) -> Column:
        """Check whether a step needs a buffered record regardless of other records for its key."""
        return F.lit(True)

    def is_needed(self, reach: Reach, start: int) -> Column:
        """Check whether steps from ``start`` need a buffered row, excluding later overlap copies."""
        step_start = F.col("_end") - clock.micros(self.steps(reach).length)
        is_in_step = clock.epoch_micros(F.col("_record.msg_ts")) >= step_start
        return is_in_step | (step_start == start)

    def each_once(
        self, buffered_df: DataFrame, reach: Reach, all_due: bool
    ) -> DataFrame:
        """Return each record in the needed rows once. ``all_due`` means all satisfy ``is_due``."""
        return buffered_df.select("_record.*")


@dataclass(frozen=True)
class WallClock:
    """Processing-time clock. Uses arrival time, which advances even when no records arrive.

    Records in a batch share one arrival time and are ordered by message position. Steps are a few
    seconds long. A windowed aggregation tracks the steps with results due, and a time-bounded
    stream-stream join fetches their records. Spark scans all of the join's state in every batch,
    so each state row holds a bundle of records. Bundles are hashed by position into ``lanes``
    buckets to avoid key skew. See ``RecordClock`` for the method contracts.
    """

    now: Callable[[], Column] = clock.now
    lanes: int = 1024
    lateness = timedelta(0)
    revise = False

    def steps(self, reach: Reach) -> StepWindows:
        max_delay = max(reach.delays)
        return StepWindows(
            _ceil_to_seconds(max_delay / _STEPS_PER_DELAY), _ceil_to_seconds(max_delay)
        )

    def stamp(self, records: DataFrame, end_of_input: EndOfInputTicks) -> DataFrame:
        return records.withColumn("msg_ts", self._arrival(end_of_input))

    def ticks(self, end_of_input: EndOfInputTicks) -> DataFrame:
        return end_of_input.ticks.union(
            heartbeat(end_of_input.ticks.sparkSession).select(self.now())
        )

    def end(
        self, spark: SparkSession, reach: Reach, end_of_input: EndOfInputTicks
    ) -> int:
        steps = self.steps(reach)
        last_due_time = self._arrival(end_of_input) + steps.overlap + steps.length
        return spark.range(1).select(clock.epoch_micros(last_due_time)).first()[0]

    def hold(self, records: DataFrame, ticks: DataFrame, reach: Reach) -> DataFrame:
        steps = self.steps(reach)
        age = F.unix_micros("window.end") - F.unix_micros("_time")
        all_buckets = F.explode(
            F.sequence(F.lit(0), F.lit(self.lanes - 1).cast("long"))
        )
        # The hash is never null. With null keys, the join would drop ticks before the watermark.
        position_hash = F.xxhash64(
            *(F.col("_record._records")[0][name] for name in MESSAGE_ORDER)
        )
        bundles = with_tick_watermark(_bundle_records(records), ticks, self.lateness)
        bundles = _repartition_for_join(
            bundles.withColumn("_lane", F.pmod(position_hash, F.lit(self.lanes)))
        )
        due_steps = (
            bundles.select("_time", steps.window())
            .filter(self._falls_due(age, reach))
            .groupBy("window")
            .count()
            .select(F.window_time("window").alias("_until"), all_buckets.alias("_lane"))
        )
        lookback_start = F.col("_until") - _ceil_to_seconds(reach.memory + steps.length)
        return (
            due_steps.join(bundles, "_lane")
            .filter(F.col("_time").between(lookback_start, F.col("_until")))
            .select(
                (F.unix_micros("_until") + 1).alias("_end"),
                F.explode_outer("_record._records").alias("_record"),
            )
        )

    def any_before(self, batch_df: DataFrame, cutoff: int) -> bool:
        # All records in a batch share a timestamp, so checking the first is enough.
        first_row = batch_df.select(
            clock.epoch_micros(F.col("msg_ts")) < cutoff
        ).first()
        return bool(first_row and first_row[0])

    def is_due(self, reach: Reach) -> Column:
        age = F.col("_end") - clock.epoch_micros(F.col("_record.msg_ts"))
        return self._falls_due(age, reach) if reach.key else F.lit(True)

    def is_needed(self, reach: Reach, start: int) -> Column:
        # Steps with nothing due are skipped, so duplicates cannot be identified from a single row.
        return F.lit(True)

    def each_once(
        self, buffered_df: DataFrame, reach: Reach, all_due: bool
    ) -> DataFrame:
        if reach.key:
            # Bundles contain multiple keys, but only keys with a due record can produce results.
            keyed_df = buffered_df.withColumn(
                "_key", F.xxhash64(F.col("_record")[reach.key])
            )
            is_due = F.lit(True) if all_due else self.is_due(reach)
            due_df = keyed_df.filter(is_due)
            due_keys = due_df.select("_key").distinct()
            buffered_df = due_df.unionByName(
                lookup_join(keyed_df.filter(~is_due), due_keys, ["_key"], "left_semi")
            )
        # Avoid dropDuplicates: Spark would repeat each downstream shuffle for every consuming branch.
        row_number = F.row_number().over(
            Window.partitionBy(*MESSAGE_ORDER).orderBy("msg_ts")
        )
        return (
            buffered_df.select("_record.*")
            .withColumn("_copy", row_number)
            .filter("_copy = 1")
            .drop("_copy")
        )

    def _falls_due(self, age: Column, reach: Reach) -> Column:
        """Check whether a record of this ``age`` at a step's end triggers a result in that step."""
        step_micros = clock.micros(self.steps(reach).length)
        delays = sorted(map(clock.micros, reach.delays))
        return reduce(
            or_, (age.between(delay + 1, delay + step_micros) for delay in delays)
        )

    def _arrival(self, end_of_input: EndOfInputTicks) -> Column:
        """Return the current time, or just after the last end-of-input tick if that is later."""
        min_arrival_time = clock.from_epoch_micros(
            F.lit(end_of_input.last_tick + _MILLISECOND)
        )
        return F.greatest(self.now(), min_arrival_time)


def _bundle_records(records: DataFrame) -> DataFrame:
    """Pack each partition's records into bounded ``_records`` arrays with their shared timestamp."""

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_offsets = [*range(0, len(batch), _RECORDS_PER_BUNDLE), len(batch)]
            bundles = pa.ListArray.from_arrays(list_offsets, batch.to_struct_array())
            yield pa.record_batch({"_records": bundles})

    # A groupBy would require a shuffle and a second copy of the state.
    schema = StructType().add("_records", ArrayType(records.schema.toNullable()))
    return records.mapInArrow(bundle_batches, schema).withColumn(
        "msg_ts", F.col("_records")[0]["msg_ts"]
    )


def _repartition_for_join(bundles: DataFrame) -> DataFrame:
    """Repartition by the join key so both sides reuse one shuffle and the source is read once."""
    # The checkpointed state schema has a non-nullable _time, and its metadata holds the watermark.
    time_col = F.coalesce("_time", F.timestamp_micros(F.lit(0)))
    time_col = time_col.alias("_time", metadata=bundles.schema["_time"].metadata)
    return repartition_for_reuse(bundles, ["_lane"]).select(
        time_col, "_record", "_lane"
    )


def _ceil_to_seconds(duration: timedelta) -> timedelta:
    return timedelta(seconds=max(math.ceil(duration.total_seconds()), 1))
