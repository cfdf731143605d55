"""Arithmetic on UTC timestamps stored without a time zone (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and casts to ``TIMESTAMP`` interpret these values in the session
time zone, which shifts them at daylight saving transitions. The functions in this module are
independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)

_ISO_TIME = (
    r"\A(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)
_EPOCH_MILLIS = r"\A\d{13}\z"


def micros(length: timedelta) -> int:
    """Convert a duration to microseconds."""
    return length // MICROSECOND


def duration(length: timedelta) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{micros(length)} microseconds"


def instant(text: str) -> Column:
    """Create a timestamp literal from text like ``"2025-03-16"`` or ``"2025-03-16 08:30:00"``."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.call_function("div", time - instant("1970-01-01"), F.lit(MICROSECOND))


def epoch_millis(time: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return period_index(time, timedelta(milliseconds=1))


def from_epoch_micros(epoch_us: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``epoch_micros``."""
    return instant("1970-01-01") + F.lit(MICROSECOND) * epoch_us


def period_index(time: Column, length: timedelta) -> Column:
    """Return the index of the period of ``length`` containing ``time``, counted from the epoch."""
    return period_index_from_micros(epoch_micros(time), length)


def period_index_from_micros(epoch_us: Column, length: timedelta) -> Column:
    """Return the ``period_index`` of a timestamp given in epoch microseconds."""
    # Integer division truncates towards zero, so add an offset to keep the dividend positive.
    period_us = micros(length)
    offset = timedelta(days=2000 * 366) // length + 1
    return (
        F.call_function("div", epoch_us + offset * period_us, F.lit(period_us)) - offset
    )


def period_start(index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return from_epoch_micros(index * micros(length))


def with_zone(time: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, which watermarks require."""
    return F.timestamp_micros(epoch_micros(time))


def without_zone(time: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``. Inverse of ``with_zone``."""
    return from_epoch_micros(F.unix_micros(time))


def now() -> Column:
    """Return the processing time. In a stream it is fixed per micro-batch, even across retries."""
    return without_zone(F.current_timestamp())


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``."""
    seconds = F.replace(
        F.substring_index(time.cast("string"), ".", 1), F.lit(" "), F.lit("T")
    )
    fraction = F.lpad(
        F.pmod(epoch_micros(time), F.lit(1_000_000)).cast("string"), 6, "0"
    )
    return F.concat(seconds, F.lit("."), fraction)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fraction and offset to UTC, or null if invalid."""
    local_time = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, _ISO_TIME, 2)
    utc_offset = (
        F.when(offset != "", offset).otherwise("00:00").cast("interval hour to minute")
    )
    return local_time - utc_offset


def parse_epoch_millis(text: Column) -> Column:
    """Parse 13-digit epoch milliseconds to a timestamp, or null for any other input."""
    return F.when(
        text.rlike(_EPOCH_MILLIS), from_epoch_micros(text.cast("long") * 1000)
    )
