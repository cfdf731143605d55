"""Access the cluster's shared storage through the Hadoop FileSystem API."""

import tempfile
import uuid
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import is_local, scoped_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each Arrow batch for a Python UDF is held off-heap twice: in the JVM and in the Python worker.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


@dataclass(frozen=True)
class SharedPath:
    """A file or folder on any file system that Spark can read."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file``, ``hdfs`` or ``s3a``."""
        fs, _ = self._open()
        return fs.getUri().getScheme()

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme."""
        fs, hadoop_path = self._open()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.isFile(hadoop_path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._open()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or folder."""
        fs, hadoop_path = self._open()
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self) -> None:
        fs, hadoop_path = self._open()
        fs.mkdirs(hadoop_path)

    def move_to(self, target: "SharedPath") -> None:
        fs, hadoop_path = self._open()
        if not fs.rename(hadoop_path, target._open()[1]):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        fs, hadoop_path = self._open()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = SharedPath(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        fs, hadoop_path = temp_file._open()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


class TempFolderManager:
    """Allocates unique folder names under ``parent`` and deletes only those from this process."""

    _made: ClassVar[set[str]] = set()

    def __init__(self, parent: SharedPath):
        self._parent = parent

    def new(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._made.add(str(self._parent / name))
        return name

    def discard(self, name: str) -> None:
        """Delete the folder only if it was allocated by ``new`` in this process."""
        if (folder := self._parent / name).path in self._made:
            self._made.remove(folder.path)
            fs, hadoop_path = folder._open()
            fs.delete(hadoop_path, True)


def shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder with the given Parquet ``options`` and read it back.

    This truncates the lineage and survives executor loss, so Spark can clean up the upstream
    shuffle files immediately.
    """
    with scoped_settings(
        df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF
    ):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A temporary shared folder for intermediate results, deleted when the ``with`` block exits.

    The folder is located under ``parent``, which defaults to the shared root.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        root = SharedPath(spark, parent or shared_root(spark))
        self._outer = TempFolderManager(root)
        self._name = self._outer.new(prefix)
        self.folder = root / self._name
        self._inner = TempFolderManager(self.folder)
        self._stored: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._outer.discard(self._name)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame backed by the written files."""
        name = self._inner.new("rows")
        materialized_df = materialize(df, str(self.folder / name))
        self._stored[materialized_df] = name
        return materialized_df

    def discard(self, materialized_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``store``."""
        self._inner.discard(self._stored.pop(materialized_df))
