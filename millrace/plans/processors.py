"""Built-in processor plugins.

A stateless processor is a function that takes a DataFrame and its options. It can reject records
with ``mark_rejects``. A processor that depends on earlier batches is a ``TimedProcessor``.
Stateless processors upstream of one also receive the streaming DataFrame, so they must use only
row-level transformations.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.debounce import debounce
from millrace.operators.enrichment import Timing, enrich, to_enriched_records
from millrace.operators.parsing import with_json_fields
from millrace.operators.records import METADATA_COLUMNS, with_formatted_timestamp
from millrace.operators.rejects import mark_rejects, require_field
from millrace.operators.reuse import quoted
from millrace.operators.routing import route
from millrace.operators.validation import parse_rules, validate
from millrace.streaming.clocks import Reach


class TimedProcessor(ABC):
    """Base class for processors that depend on recent history. Options go to the constructor.

    Subclasses implement batch logic; the job supplies the history and emits each result once.
    """

    @property
    @abstractmethod
    def reach(self) -> Reach:
        """The range of input records that a result can depend on."""

    @abstractmethod
    def apply(self, records: DataFrame, crowded: bool) -> DataFrame:
        """Compute the results, setting ``msg_ts`` to the time each is due to be emitted.

        ``crowded`` indicates that all records in a batch share the same timestamp.
        """

    def screen(self, records: DataFrame) -> DataFrame:
        """Mark invalid records as rejected."""
        return records

    def slim(self, records: DataFrame) -> DataFrame:
        """Prune the valid records to the columns that must be retained in state."""
        return records

    def absorb(self, next_processor: object) -> "TimedProcessor | None":
        """Fuse this processor and the next into a cheaper one, or return ``None`` if unable."""
        return None


@dataclass(frozen=True)
class Debounce(TimedProcessor):
    """Emit the latest record for each key after ``timeout_minutes`` of inactivity on that key."""

    timeout_minutes: int = 5
    key: str = "user_id"

    @property
    def quiet(self) -> timedelta:
        return timedelta(minutes=self.timeout_minutes)

    @property
    def reach(self) -> Reach:
        return Reach(self.quiet, frozenset({self.quiet}), self.key)

    def screen(self, records: DataFrame) -> DataFrame:
        return require_field(records, self.key)

    def apply(self, records: DataFrame, crowded: bool) -> DataFrame:
        debounced_df = debounce(records, self.key, self.quiet)
        debounced_df = debounced_df.withColumn("msg_ts", F.col("published_at"))
        return debounced_df.select(*map(quoted, records.columns))


@dataclass(frozen=True)
class Enrichment(TimedProcessor):
    """Emit each user with their addresses on every message and, unless disabled, on timeout."""

    timeout_seconds: int = 30
    state_retention_minutes: int = 60
    enable_partial_enrichment: bool = True
    quiet_minutes: int | None = None
    block_seconds: int = 30
    key: str = "user_id"

    @property
    def timing(self) -> Timing:
        return Timing(
            (
                timedelta(seconds=self.timeout_seconds)
                if self.enable_partial_enrichment
                else None
            ),
            timedelta(minutes=self.state_retention_minutes),
            (
                None
                if self.quiet_minutes is None
                else timedelta(minutes=self.quiet_minutes)
            ),
            timedelta(seconds=self.block_seconds),
        )

    @property
    def reach(self) -> Reach:
        return Reach(self.timing.memory, self.timing.delays, self.key)

    def screen(self, records: DataFrame) -> DataFrame:
        if "raw_message" in records.columns:
            records = mark_rejects(
                records, F.when(F.col("raw_message").isNull(), "no_payload")
            )
        return route(records, self.key)

    def slim(self, records: DataFrame) -> DataFrame:
        return records.drop("source_type", "msg_key", *METADATA_COLUMNS)

    def apply(self, records: DataFrame, crowded: bool) -> DataFrame:
        return to_enriched_records(
            enrich(records, self.timing, self.key, crowded), self.key
        )

    def absorb(self, next_processor: object) -> "Enrichment | None":
        """Fuse a downstream debounce so that it runs before the address lists are built."""
        debounces_same_key = (
            isinstance(next_processor, Debounce) and next_processor.key == self.key
        )
        if debounces_same_key and self.quiet_minutes is None:
            return replace(self, quiet_minutes=next_processor.timeout_minutes)
        return None


def json_parser(
    records: DataFrame, fields_to_extract: Sequence[str], keep_payload: bool = True
) -> DataFrame:
    """Extract the given top-level fields from each record's JSON payload."""
    payload_col = "raw_message" if "raw_message" in records.columns else "msg_value"
    parsed_df = with_json_fields(records, payload_col, fields_to_extract)
    return parsed_df if keep_payload else parsed_df.drop(payload_col)


def timestamp_enricher(
    records: DataFrame,
    timestamp_field: str = "processed_time",
    format: str = "ISO_LOCAL_DATE_TIME",
) -> DataFrame:
    """Add the processing time as a formatted string column."""
    return with_formatted_timestamp(records, timestamp_field, format)


def data_validator(
    records: DataFrame, rules: Sequence[Mapping[str, object]] = ()
) -> DataFrame:
    """Mark records that fail a validation rule as rejected."""
    return validate(records, parse_rules(rules))


PROCESSORS = {
    "user_address_enrichment": Enrichment,
    "deduplication-processor": Debounce,
    "json_parser": json_parser,
    "timestamp_enricher": timestamp_enricher,
    "data_validator": data_validator,
}
