"""Test data builders. All names, addresses and malformed payloads in the tests are synthetic."""

import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import CHANGE_LOG_SCHEMA, MESSAGE_SCHEMA, stream_files
from millrace.streaming.runner import StreamSettings

# Daylight saving time starts 30 minutes after this in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)

_offsets = itertools.count(1)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def seconds(time: datetime) -> float:
    return (time - START).total_seconds()


def message(
    payload, time=0, topic="user-events", partition=0, key=None, offset=None
) -> tuple:
    """Build a message row. Offsets auto-increment by default; dict payloads are encoded as JSON."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return (
        topic,
        partition,
        next(_offsets) if offset is None else offset,
        at(time),
        key,
        text,
    )


def user(time, user_id="1", **fields) -> tuple:
    return message({"entity_type": "user", "user_id": user_id, **fields}, time)


def address(time, user_id="1", **fields) -> tuple:
    return message({"entity_type": "address", "user_id": user_id, **fields}, time)


def change(
    op, id, pos, old=None, new=None, row=0, file="log.2", time=0, table="users"
) -> tuple:
    """Build a change log row. ``old`` and ``new`` are (name, email) pairs."""
    values = (*(old or (None, None)), *(new or (None, None)))
    return ("mydb", table, file, pos, row, op, id, *values, at(time))


def change_event_message(
    op, id, pos, name=None, time=0, partition=0, **source
) -> tuple:
    """Build a message row containing a CDC event."""
    row_image = {"id": id, "name": name, "email": None}
    payload = {
        "before": row_image if op in ("u", "d") else None,
        "after": None if op == "d" else row_image,
        "source": {"file": "log.1", "pos": pos, "row": 0, **source},
        "op": op,
    }
    return message(payload, time, "user-changes", partition)


def random_messages(seed: int, size: int, span: int = 30_000) -> list[tuple]:
    """Generate user and address bursts with coarse timestamps to cover ties and boundary cases."""
    rng, rows, time = random.Random(seed), [], 0
    for i in range(size):
        if rng.random() < 0.15:
            time = rng.randrange(0, span, 600)
        time += rng.choice([0, 0, 30, 30, 60, 90])
        fields = {"user_id": rng.choice(["hot", "hot", "a", "b", ""])}
        if rng.random() < 0.4:
            fields.update(
                entity_type="user", name=rng.choice([None, "", "Ann", f"n{i}"])
            )
        else:
            fields.update(street="s", address_id=rng.choice([None, "same", f"a{i}"]))
        topic = rng.choice(["user-events", "address-events"])
        rows.append(message(fields, time, topic, rng.randrange(2), offset=i * 7919))
    return rows


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def change_log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, CHANGE_LOG_SCHEMA)


def write_parquet(path: Path, rows: list[tuple], schema: str = MESSAGE_SCHEMA) -> None:
    pq.write_table(_to_arrow_table(rows, schema), path)


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sort_rows(selected.collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        is_nested = isinstance(value, list | tuple)
        return (value is not None, [*map(sort_key, value)] if is_nested else value)

    return sorted(map(tuple, rows), key=sort_key)


def read_json_lines(folder: Path) -> list[dict]:
    """Read all records from the JSON Lines part files under a folder, recursively."""
    files = sorted(folder.rglob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def simulate_crash_before_commit(settings: StreamSettings) -> None:
    """Delete the latest commit log entry to simulate a crash just after the batch was written."""
    commits = Path(settings.checkpoint, "stream", "commits")
    last_commit = max(commits.glob("[0-9]*"), key=lambda file: int(file.name))
    for file in (last_commit, commits / f".{last_commit.name}.crc"):
        file.unlink(missing_ok=True)


class StreamInputFolder:
    """A streaming file source that tests can append files to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str = MESSAGE_SCHEMA):
        folder.mkdir()
        self.path = folder
        self._schema = schema
        self._numbers = itertools.count()
        self.stream = stream_files(spark, str(folder), schema)

    def add(self, *rows: tuple) -> None:
        temp_path = self.path / "_draft"
        write_parquet(temp_path, list(rows), self._schema)
        temp_path.rename(self.path / f"{next(self._numbers)}.parquet")


class CollectingSink:
    """An in-memory sink that, like the production sinks, overwrites a batch when it is replayed."""

    def __init__(self, *columns, failures: int = 0):
        self._columns = columns
        self.failures = failures
        self.batches = {}

    def __call__(self, records: DataFrame, label: str) -> None:
        self.batches[label] = collect_sorted_rows(records, *self._columns)
        if self.failures:
            self.failures -= 1
            raise ConnectionError("outage staged by the test")

    @property
    def rows(self) -> list[tuple]:
        return sort_rows(row for rows in self.batches.values() for row in rows)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
