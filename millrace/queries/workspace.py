"""Working directory for the checkpoints and output of a single query run."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.plans.config import bundled_config
from millrace.plans.job import Job, Mode, Plugins
from millrace.sinks import Sink
from millrace.sinks.folders import folder_sink, read_folder
from millrace.storage import work_folder
from millrace.streaming.runner import StreamSettings

POSITION_SCHEMA = "topic string, msg_partition int, msg_offset bigint"


def texts(*column_names: str) -> str:
    """Build a DDL schema fragment that declares the given columns as strings."""
    return ", ".join(f"`{name}` string" for name in column_names)


class Workspace:
    """A new directory on the shared file system; ``workspace / "name"`` is a path inside it."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.folder = work_folder(spark, name)
        self.settings = StreamSettings(self / "checkpoint")
        self.sink = folder_sink(self / "results")

    def __truediv__(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def every(self, interval: timedelta) -> StreamSettings:
        """Return settings for a long-running stream with the given trigger interval."""
        return replace(self.settings, interval=interval)

    def selecting(self, *columns: object) -> Sink:
        """Return a sink that selects ``columns`` before writing to ``self.sink``."""
        return lambda batch_df, batch_label: self.sink(
            batch_df.select(*columns), batch_label
        )

    def results(
        self,
        schema: StructType | str,
        subdir: str = "results",
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read ``subdir``, which defaults to the output directory of ``self.sink``."""
        return read_folder(self._spark, self / subdir, schema, file_format)

    def run_job(
        self,
        name: str,
        input_path: str,
        plugins: Plugins | None = None,
        **variables: object,
    ) -> Job:
        """Run a bundled job config over all of its input, writing output to this workspace."""
        config = bundled_config(name, input=input_path, output=self.folder, **variables)
        job = Job(self._spark, config, plugins)
        job.run(Mode.FINAL)
        return job
