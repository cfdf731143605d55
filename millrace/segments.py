"""Log-structured Parquet storage that appends batches without a full rewrite each time."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.storage import TempFolderManager, SharedPath, empty_dataframe

_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Commit:
    """A manifest of segments and their sizes, oldest first, with arbitrary metadata in ``note``."""

    number: int
    schema: dict
    segments: dict[str, int] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


class SegmentedFolder:
    """A dataset of subdirectories, or *segments*, that become visible once a commit lists them.

    A failed write leaves the previous commit active. When a segment is no larger than all newer
    segments combined, it is compacted with them and the new rows. This keeps the segment count low
    and write amplification logarithmic. Concurrent writers are not supported.

    Compacted segments are deleted if this process wrote them; ``superseded`` lists the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = SharedPath(spark, path)
        self._own = TempFolderManager(self._root)

    def current(self) -> Commit | None:
        """Return the latest commit, or ``None`` if there are no commits."""
        for name in reversed(self._root.names()):
            if (commit_file := self._root / name / _COMMIT_FILE).exists():
                return Commit(**json.loads(commit_file.read_text()))
        return None

    def create(self, schema: StructType) -> Commit:
        """Create an empty dataset if none exists and return the latest commit."""
        return self.current() or self._commit(
            self._new_folder(0), Commit(0, schema.jsonValue())
        )

    def read(self, commit: Commit) -> DataFrame:
        """Read all rows in the commit's segments."""
        return self._read(self._root.spark, commit, list(commit.segments))

    def append(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        metadata: dict | None = None,
        merge_all: bool = False,
    ) -> Commit:
        """Merge ``df`` with any segments due for compaction and commit it with ``metadata``."""
        previous_commit = self.create(df.schema)
        segment_names = list(previous_commit.segments)
        sizes = list(previous_commit.segments.values())
        compaction_candidates = (
            i
            for i, size in enumerate(sizes)
            if merge_all or size <= sum(sizes[i + 1 :])
        )
        compaction_start = next(compaction_candidates, len(segment_names))

        segment_dir = self._new_folder(previous_commit.number + 1)
        to_compact_df = self._read(
            df.sparkSession, previous_commit, segment_names[compaction_start:]
        )
        merged_df = merge_fn(to_compact_df.unionByName(df, allowMissingColumns=True))
        merged_df.write.parquet(str(self._root / segment_dir))
        segments = {
            **dict(zip(segment_names[:compaction_start], sizes)),
            segment_dir: (self._root / segment_dir).size(),
        }
        new_commit = Commit(
            previous_commit.number + 1,
            merged_df.schema.jsonValue(),
            segments,
            metadata or {},
        )
        return self._commit(segment_dir, new_commit)

    def superseded(self) -> list[str]:
        """Return the paths of older segments that the latest commit does not reference."""
        commit = self.current()
        unreferenced = (
            name
            for name in self._root.names()
            if commit and name not in commit.segments
        )
        return [
            str(self._root / name)
            for name in unreferenced
            if "0" <= name < f"{commit.number:012d}"
        ]

    def _new_folder(self, commit_number: int) -> str:
        return self._own.new(f"{commit_number:012d}")

    def _read(
        self, spark: SparkSession, commit: Commit, segment_names: list[str]
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema).toNullable()
        paths = [str(self._root / name) for name in segment_names]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _commit(self, segment_dir: str, commit: Commit) -> Commit:
        previous_commit = self.current()
        (self._root / segment_dir / _COMMIT_FILE).write_text(json.dumps(asdict(commit)))
        # Retain the previous commit's segments so in-flight reads can finish.
        in_use = {
            segment_dir,
            *commit.segments,
            *(previous_commit.segments if previous_commit else ()),
        }
        for name in set(self._root.names()) - in_use:
            self._own.discard(name)
        return commit
