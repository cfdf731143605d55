"""Run a configured job."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.chain import OUTCOME_SCHEMA, Chain, build_steps
from millrace.plans.config import (
    ConfigError,
    JobConfig,
    Stage,
    parse_bool,
    resolve_plugin_options,
    report,
)
from millrace.plans.processors import PROCESSORS
from millrace.plans.sinks import SINKS
from millrace.plans.sources import SOURCES
from millrace.session import scoped_settings
from millrace.sinks import Sink
from millrace.sinks.fan_out import fan_out
from millrace.sinks.folders import folder_sink, read_folder
from millrace.storage import CHECKPOINT_DIR, work_folder
from millrace.streaming.clocks import RecordClock, WallClock
from millrace.streaming.runner import CHECKPOINT_INTERVAL, StreamSettings, run_stream
from millrace.streaming.timed import TimedStream

log = logging.getLogger(__name__)


class Mode(Enum):
    """Execution mode for a job with a streaming source."""

    CONTINUOUS = "continuous"
    """Run until stopped."""

    AVAILABLE = "available"
    """Process the available input, deferring results that are not yet due to the next run."""

    FINAL = "final"
    """Process the available input, treat it as complete and flush all pending results."""


@dataclass
class Plugins:
    """Maps configured type names to plugins. Add entries to register custom plugins.

    - A source is ``(spark, **options) -> DataFrame``, either batch or streaming.
    - A processor is ``(records, **options) -> DataFrame`` or a ``TimedProcessor`` class.
    - A sink is ``(spark, **options) -> Sink``.
    """

    sources: dict[str, Callable] = field(default_factory=SOURCES.copy)
    processors: dict[str, Callable] = field(default_factory=PROCESSORS.copy)
    sinks: dict[str, Callable] = field(default_factory=SINKS.copy)


class Job:
    """A pipeline that reads one source, applies processors in order and writes to every sink.

    The job's ``folder`` stores its checkpoints and ``outcomes`` counts. Unless configured
    otherwise, rejected records go to its ``dropped`` subdirectory and console output to
    ``printed``.
    """

    def __init__(
        self, spark: SparkSession, config: JobConfig, plugins: Plugins | None = None
    ):
        self._spark = spark
        self._config = config
        self._plugins = plugins or Plugins()
        if config.source.type not in self._plugins.sources:
            raise ConfigError(f"Unknown source type {config.source.type!r}")
        if config.revise and not all(map(_replaces_whole_batches, config.sinks)):
            raise ConfigError(
                "Only file sinks without by_day can have their records revised"
            )
        self.folder = self._own_folder()
        (self._source,) = self._resolve(
            "source", self._plugins.sources, [config.source]
        )
        processors = self._resolve(
            "processor", self._plugins.processors, config.processors
        )
        default_reject_sink = folder_sink(f"{self.folder}/dropped", "json")
        self._chain = Chain(
            build_steps(processors, crowded=config.clock == "wall"),
            self._sink(config.sinks),
            self._sink([config.rejects]) if config.rejects else default_reject_sink,
            folder_sink(f"{self.folder}/outcomes"),
        )

    def run(self, mode: Mode = Mode.FINAL) -> StreamingQuery | None:
        """Run the job and return its streaming query. A batch job runs once and returns ``None``.

        In continuous mode this returns as soon as the query has started.
        """
        source_df = self._source(self._spark)
        settings = self._settings(mode)
        if self._chain.steps and not self._config.rejects:
            log.warning(
                "Any records that the job drops are kept in %s/dropped", self.folder
            )
        if not source_df.isStreaming:
            with scoped_settings(self._spark, settings.partitioning(self._spark)):
                self._chain.deliver(source_df, self._run_label())
            return None
        if self._chain.reach is None:
            return run_stream(source_df, self._chain.deliver, settings)

        preprocess, timed_chain = self._chain.split()
        event_time_clock = RecordClock(
            self._config.lateness, revise=self._config.revise
        )
        clock = WallClock() if self._config.clock == "wall" else event_time_clock
        late_record_sink = partial(self._chain.report, "clock")
        timed_stream = TimedStream(
            self._spark,
            timed_chain.deliver,
            timed_chain.reach,
            clock,
            settings,
            late_record_sink,
        )
        return timed_stream.run(source_df, final=mode is Mode.FINAL, intake=preprocess)

    def outcomes(self) -> DataFrame:
        """Return cumulative accepted and dropped record counts by step, topic, outcome and type."""
        counts_df = read_folder(self._spark, f"{self.folder}/outcomes", OUTCOME_SCHEMA)
        *group_cols, count_col = counts_df.columns
        return counts_df.groupBy(*group_cols).agg(F.sum(count_col).alias(count_col))

    def _resolve(
        self, kind: str, registry: Mapping[str, Callable], stages: Sequence[Stage]
    ) -> list[partial]:
        """Look up each stage's plugin and bind its options."""
        resolved, strict = [], self._config.strict
        for stage in stages:
            if plugin := registry.get(stage.type):
                resolved.append(
                    partial(plugin, **resolve_plugin_options(plugin, stage, strict))
                )
            else:
                report(f"Skipping unknown {kind} type {stage.type!r}", strict)
        return resolved

    def _sink(self, stages: Sequence[Stage]) -> Sink:
        defaults = {"path": f"{self.folder}/printed"}
        stages = [
            (
                Stage(stage.type, {**defaults, **stage.options})
                if stage.type == "console"
                else stage
            )
            for stage in stages
        ]
        plugins = self._resolve("sink", self._plugins.sinks, stages)
        return fan_out([plugin(self._spark) for plugin in plugins])

    def _own_folder(self) -> str:
        """Return the job directory: stable across restarts with checkpointing, otherwise new."""
        config = self._config
        if config.checkpoint_interval is None:
            return work_folder(self._spark, "job")
        if config.checkpoint_location:
            return config.checkpoint_location
        if checkpoint_root := self._spark.conf.get(CHECKPOINT_DIR, None):
            return f"{checkpoint_root.rstrip('/')}/{config.name}"
        raise ConfigError(
            f"To be resumed, a job needs checkpointing.location or {CHECKPOINT_DIR}"
        )

    def _settings(self, mode: Mode) -> StreamSettings:
        config = self._config
        checkpoint_interval = config.checkpoint_interval or CHECKPOINT_INTERVAL
        trigger_interval = checkpoint_interval if mode is Mode.CONTINUOUS else None
        return StreamSettings(
            self.folder, trigger_interval, config.name, config.parallelism
        )

    def _run_label(self) -> str:
        """Derive a deterministic ID for a batch run from the job name and source config."""
        run_key = repr((self._config.name, self._config.source))
        return f"run-{hashlib.sha256(run_key.encode()).hexdigest()[:12]}"


def _replaces_whole_batches(sink: Stage) -> bool:
    return sink.type == "file" and not parse_bool(sink.options.get("by_day"))
