"""Run a batch of records through a job's processors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.records import fill_envelope
from millrace.operators.rejects import REJECT_REASON, accepted, rejected
from millrace.operators.routing import ROUTE
from millrace.plans.processors import TimedProcessor
from millrace.sinks import Sink
from millrace.sinks.fan_out import cached
from millrace.streaming.clocks import Reach
from millrace.streaming.timed import RecordPreprocessor

OUTCOME_SCHEMA = (
    "step string, topic string, outcome string, entity_type string, record_count long"
)


@dataclass(frozen=True)
class Step:
    """A single transformation. ``reach`` is set if it needs records from earlier batches."""

    name: str
    transform: Callable[[DataFrame], DataFrame]
    reach: Reach | None = None


def build_steps(plugins: Sequence[partial], crowded: bool) -> list[Step]:
    """Build the steps from processor plugins that are bound to their options."""
    steps = []
    for number, processor in enumerate(_fuse_processors(plugins), 1):
        if isinstance(processor, TimedProcessor):
            steps += [
                Step(f"{number}-place", fill_envelope),
                Step(f"{number}-screen", processor.screen),
                Step(f"{number}-slim", processor.slim),
                Step(
                    f"{number}",
                    partial(processor.apply, crowded=crowded),
                    processor.reach,
                ),
            ]
        else:
            steps.append(Step(f"{number}", processor))
    return steps


@dataclass(frozen=True)
class Chain(RecordPreprocessor):
    """A sequence of steps with sinks for results, rejected records and outcome counts.

    Validated records are read several times, so they are cached unless ``cheap`` to recompute.
    """

    steps: Sequence[Step]
    sink: Sink
    reject_sink: Sink
    outcome_sink: Sink
    cheap: bool = False

    @property
    def reach(self) -> Reach | None:
        """The combined ``reach`` of the steps, or ``None`` if all steps are stateless."""
        reaches = [step.reach for step in self.steps if step.reach]
        return sum(reaches[1:], reaches[0]) if reaches else None

    def split(self) -> tuple["Chain", "Chain"]:
        """Split the chain just before its first stateful step (the first with a ``reach``)."""
        split_index = next(index for index, step in enumerate(self.steps) if step.reach)
        # The leading steps are row-wise transforms of a stored batch, so are cheap to recompute.
        stateless_chain = replace(self, steps=self.steps[:split_index], cheap=True)
        return stateless_chain, replace(self, steps=self.steps[split_index:])

    def usable(self, records: DataFrame) -> DataFrame:
        """Apply the steps and return the accepted records without writing to any sink."""
        for step in self.steps:
            records = accepted(records.transform(step.transform))
        return records

    @contextmanager
    def applied(
        self, records: DataFrame, batch_id: str, emit_filter: Column | None = None
    ) -> Iterator[DataFrame]:
        """Apply the steps, write rejects and outcome counts, and yield the accepted records.

        Only records matching ``emit_filter`` are reported or yielded.
        """
        emit_filter = F.lit(True) if emit_filter is None else emit_filter
        with ExitStack() as caches:
            for step in self.steps:
                records = records.transform(step.transform)
                if REJECT_REASON in records.columns:
                    records = caches.enter_context(cached(records, not self.cheap))
                    self.report(
                        step.name,
                        records.filter(emit_filter),
                        f"{batch_id}-step{step.name}",
                    )
                records = accepted(records)
            yield records.filter(emit_filter)

    def report(self, step_name: str, flagged: DataFrame, batch_id: str) -> None:
        """Write a step's rejected records and outcome counts to their sinks."""
        self.reject_sink(rejected(flagged), batch_id)
        self.outcome_sink(_count_outcomes(flagged, step_name), batch_id)

    def deliver(
        self, records: DataFrame, batch_id: str, emit_filter: Column | None = None
    ) -> None:
        """Run ``applied`` and write the results to the sink."""
        with self.applied(records, batch_id, emit_filter) as results:
            self.sink(results, batch_id)


def _count_outcomes(flagged: DataFrame, step_name: str) -> DataFrame:
    """Count a step's records by topic, entity type and outcome (accepted or the reject reason)."""

    def column_or_empty(name: str) -> Column:
        return F.coalesce(name, F.lit("")) if name in flagged.columns else F.lit("")

    return flagged.groupBy(
        F.lit(step_name).alias("step"),
        column_or_empty("topic").alias("topic"),
        F.coalesce(REJECT_REASON, F.lit("accepted")).alias("outcome"),
        column_or_empty(ROUTE).alias("entity_type"),
    ).agg(F.count("*").alias("record_count"))


def _fuse_processors(plugins: Sequence[partial]) -> list[Callable | TimedProcessor]:
    """Return the processors, instantiating timed ones and fusing them with the next if possible."""
    processors = []
    for plugin in plugins:
        is_timed = isinstance(plugin.func, type) and issubclass(
            plugin.func, TimedProcessor
        )
        processor = plugin() if is_timed else plugin
        previous = processors[-1] if processors else None
        if isinstance(previous, TimedProcessor) and (
            fused := previous.absorb(processor)
        ):
            processors[-1] = fused
        else:
            processors.append(processor)
    return processors
