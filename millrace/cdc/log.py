"""Types and helpers for a database server's row-level change log.

Each row has the source table, the position ``(log_file, log_pos, log_row)``, ``op``, the primary
key ``id``, ``changed_at``, and ``old_<name>`` and ``new_<name>`` for every other column. Only the
position gives a reliable ordering, and rows with the same position are duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ, CREATE, UPDATE, DELETE = "r", "c", "u", "d"

LOG_ORDER = ("log_file", "log_pos", "log_row")
TABLE = ("source_db", "source_table")
USER_COLUMNS = ("name", "email")

_BYTES_PER_BLOCK = 32 * 2**20


@dataclass(frozen=True, order=True)
class LogPosition:
    """The position just after the statement at ``pos`` in ``file``; defaults to the file start."""

    file: str
    pos: int = -(2**63)

    @classmethod
    def parse(cls, text: str) -> "LogPosition":
        """Parse ``file`` or ``file:pos``."""
        file, colon, pos = text.partition(":")
        return cls(file, int(pos)) if colon else cls(file)

    def precedes(self) -> Column:
        """Return a predicate for changes after this position, written to allow data skipping."""
        file = F.col("log_file")
        return (file > self.file) | (
            (file == self.file) & (F.col("log_pos") > self.pos)
        )


@dataclass(frozen=True)
class CapturedTable:
    """A CDC source table and its columns other than ``id``."""

    database: str = "mydb"
    table: str = "users"
    columns: Sequence[str] = USER_COLUMNS

    def changes(self, log: DataFrame, after: LogPosition | None = None) -> DataFrame:
        """Return this table's log rows, including duplicates, optionally ``after`` a position."""
        matches_table = (F.col("source_db") == self.database) & (
            F.col("source_table") == self.table
        )
        return log.filter(matches_table & after.precedes() if after else matches_table)


def filter_included_tables(
    log: DataFrame, databases: Sequence[str], tables: Sequence[str]
) -> DataFrame:
    """Keep changes whose database is in ``databases`` and ``database.table`` is in ``tables``."""
    in_database = F.col("source_db").isin(list(databases))
    return log.filter(in_database & F.concat_ws(".", *TABLE).isin(list(tables)))


def old_values(columns: Sequence[str] = USER_COLUMNS) -> Column:
    """Return a change's before image as a struct, or null for an insert."""
    return F.when(F.col("op") != CREATE, _row_image_struct("old", columns))


def new_values(columns: Sequence[str] = USER_COLUMNS) -> Column:
    """Return a change's after image as a struct, or null for a delete."""
    return F.when(F.col("op") != DELETE, _row_image_struct("new", columns))


def flatten_row_images(columns: Sequence[str] = USER_COLUMNS) -> list[Column]:
    """Flatten the ``before`` and ``after`` structs into ``before_<name>`` and ``after_<name>``."""
    images = ("before", "after")
    return [
        F.col(image)[name].alias(f"{image}_{name}")
        for image in images
        for name in columns
    ]


def log_block() -> Column:
    """Return the block key for ``with_running_aggregates`` over changes in log order."""
    return F.struct(
        "log_file", F.floor(F.col("log_pos") / _BYTES_PER_BLOCK).alias("stretch")
    )


def _row_image_struct(prefix: str, columns: Sequence[str]) -> Column:
    return F.struct(*(F.col(f"{prefix}_{name}").alias(name) for name in columns))
