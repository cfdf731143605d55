"""Tables with one row per key, maintained by upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.latest import latest_per_key
from millrace.operators.reuse import quoted
from millrace.segments import SegmentedFolder

DELETED = "deleted"


class KeyedTable:
    """A persistent table that keeps the row with the highest ``version`` for each key.

    Conflicts are resolved by version, so batches can arrive out of order or be replayed. If a
    ``tombstone`` column is given, a true value soft-deletes the key. Tombstones are retained so
    that older rows cannot restore it. Upserts may add columns, which are null for existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str],
        tombstone: str | None = None,
    ):
        self.path = path
        self._folder = SegmentedFolder(spark, path)
        self._keys = list(keys)
        self._version = list(version)
        self._tombstone = tombstone

    def create(self, schema: StructType) -> "KeyedTable":
        """Create an empty table if it does not exist."""
        self._folder.create(schema)
        return self

    def upsert(self, df: DataFrame, compact: bool = False) -> None:
        """Upsert ``df``, creating the table if needed. ``compact`` rewrites the entire table."""
        self._folder.append(df, self._newest, merge_all=compact)

    def __call__(self, df: DataFrame, batch_id: str) -> None:
        """Upsert a batch, so the table can be used as a sink."""
        self.upsert(df)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.current() is not None

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``among``."""
        commit = self._folder.current()
        if commit is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        df = self._folder.read(commit)
        if among is not None:
            df = df.join(among, self._keys, "left_semi")
        if len(commit.segments) > 1:
            df = self._newest(df)
        if self._tombstone is None:
            return df
        return df.filter(~quoted(self._tombstone).eqNullSafe(True)).drop(
            self._tombstone
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._version).select(
            *map(quoted, df.columns)
        )
