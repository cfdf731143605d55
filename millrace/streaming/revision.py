"""Recompute and rewrite results when a record arrives after the allowed lateness.

A sink that overwrites replayed batches ends up with the same output as if the record had been on
time. This requires an archive of all valid records, which is read only when a record is late.
"""

from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import clock
from millrace.sinks.folders import folder_sink, read_folder
from millrace.storage import SharedPath
from millrace.streaming.watermarks import BEGINNING

_DAY = timedelta(days=1)


class TimeRange(NamedTuple):
    """The half-open interval ``[start, end)``, in epoch microseconds."""

    start: int
    end: int

    def holds(self) -> Column:
        """Return a range predicate on ``msg_ts`` that allows data skipping on file statistics."""
        start, end = (clock.from_epoch_micros(F.lit(bound)) for bound in self)
        return (F.col("msg_ts") >= start) & (F.col("msg_ts") < end)


class BatchHistory:
    """An archive of each batch's records and the time range of the results it wrote."""

    def __init__(self, folder: SharedPath, memory: timedelta):
        self._records = str(folder / "records")
        self._spans = folder / "spans"
        self._memory = clock.micros(memory)

    def add(self, records: DataFrame, label: str) -> None:
        folder_sink(self._records)(records, label)

    def records(self, schema: StructType) -> DataFrame:
        """Read the archived records of all batches."""
        return read_folder(self._spans.spark, self._records, schema)

    def note(self, label: str, time_range: TimeRange) -> None:
        """Record a batch's time range. The first batch also covers all earlier times."""
        names = self._spans.names()
        if not names or names[0].startswith(f"{label}_"):
            time_range = time_range._replace(start=BEGINNING)
        if time_range.start < time_range.end:
            (self._spans / f"{label}_{time_range.start}_{time_range.end}").make_folder()

    def spans(self) -> Iterator[tuple[str, TimeRange]]:
        """Yield the label and time range of each batch in which results were due."""
        for name in self._spans.names():
            label, *bounds = name.split("_")
            yield label, TimeRange(*map(int, bounds))

    def affected_by(
        self, late_records: DataFrame, until: int
    ) -> Iterator[tuple[str, TimeRange, DataFrame]]:
        """Yield (label, time range, records) for batches before ``until`` affected by late data."""
        event_time = clock.epoch_micros(F.col("msg_ts"))
        by_day = late_records.groupBy(clock.period_index(F.col("msg_ts"), _DAY)).agg(
            F.min(event_time), F.max(event_time)
        )
        affected_ranges = [
            (first, last + self._memory) for _, first, last in by_day.collect()
        ]
        for label, time_range in self.spans() if affected_ranges else ():
            if time_range.end <= until and any(
                lo < time_range.end and time_range.start <= hi
                for lo, hi in affected_ranges
            ):
                input_range = time_range._replace(start=time_range.start - self._memory)
                yield label, time_range, self.records(late_records.schema).filter(
                    input_range.holds()
                )
