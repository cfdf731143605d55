"""Run Arrow functions in Spark tasks on batches of bounded size."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.arrays import chunk_slices
from millrace.session import is_local
from millrace.storage import SharedPath, work_folder

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20
_PACKAGE_DIR = Path(__file__).absolute().parents[1]
_ARCHIVE_NAME = "millrace-tasks.zip"
_SHIP_LOCK = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` without requiring this package to be installed on the executors.

    Python workers are reused across tasks, so each task releases unused memory when it finishes.
    """

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``map_batches`` on batches of about ``size`` bytes of text, or a single oversized row."""
    return map_batches(df, lambda batches: func(_split_batches(batches, size)), schema)


def _split_batches(batches: Batches, size: int) -> Batches:
    for batch in batches:
        text_cols = [
            col for col in batch.columns if col.type in (pa.string(), pa.large_string())
        ]
        row_sizes = sum(
            pc.binary_length(col).fill_null(0).to_numpy() for col in text_cols
        )
        for chunk in chunk_slices(row_sizes, size):
            yield batch[chunk]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, via ``PYTHONPATH`` locally or a zip on a cluster.

    A package loaded from an archive has already been distributed through ``--py-files``.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if is_local(spark):
            existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
            paths = dict.fromkeys(
                filter(None, [*existing_paths, str(_PACKAGE_DIR.parent)])
            )
            sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
        elif _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            archive_path = SharedPath(spark, work_folder(spark, "code")) / _ARCHIVE_NAME
            archive_path.write_bytes(_build_source_archive())
            sc.addPyFile(archive_path.absolute)


def _build_source_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
