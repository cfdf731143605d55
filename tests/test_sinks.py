"""Tests for sinks and table storage."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.segments import SegmentedFolder
from millrace.sinks.catalog import ensure_table, table_sink
from millrace.sinks.console import console_sink
from millrace.sinks.fan_out import fan_out
from millrace.sinks.folders import folder_sink, read_folder
from millrace.sinks.keyed_table import KeyedTable
from millrace.storage import TempFolderManager, SharedPath, shared_root, work_folder
from tests.builders import CollectingSink, at, frame, collect_sorted_rows

VERSIONED_SCHEMA = "id int, version int, name string, deleted boolean"


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_folder_sink_round_trips_values_and_is_idempotent(spark, tmp_path, file_format):
    texts = [None, "", " a ", 'quote " and \\', "line\nbreak\r", " 🌿\0"]
    rows = [(text, at(0.000001), index % 2) for index, text in enumerate(texts)]
    df = frame(spark, rows, "text string, time timestamp_ntz, part int")
    sink = folder_sink(str(tmp_path), file_format, ["part"])
    for batch_label in ("first", "first", "second"):
        sink(df, batch_label)
    stored_df = read_folder(spark, str(tmp_path), df.schema, file_format)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df.union(df))


def test_missing_folder_reads_as_empty(spark, tmp_path):
    assert read_folder(spark, str(tmp_path / "missing"), "id int").collect() == []


def test_fan_out_retry_after_sink_failure_writes_exactly_once(spark, tmp_path):
    flaky_sink = CollectingSink(failures=1)
    folder = str(tmp_path / "folder")
    write_batch = fan_out(
        [folder_sink(folder), table_sink("fanned.out", str(tmp_path / "t")), flaky_sink]
    )
    with pytest.raises(ConnectionError):
        write_batch(spark.range(2), "one")
    write_batch(spark.range(2), "one")
    write_batch(spark.range(2, 3), "two")
    expected = [(0,), (1,), (2,)]
    assert (
        collect_sorted_rows(read_folder(spark, folder, "id long"))
        == flaky_sink.rows
        == expected
    )
    assert collect_sorted_rows(spark.table("fanned.out"), "id") == expected


def test_table_sink_refuses_to_overwrite_unpartitioned_table(spark):
    ensure_table(spark, "someone_elses", "id long, batch_label string")
    with pytest.raises(ValueError, match="not partitioned"):
        table_sink("someone_elses")(spark.range(1), "one")


def test_relative_table_location_resolves_against_working_directory(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "dump"))
    ensure_table(spark, "dumped", "id long", os.path.relpath(tmp_path / "dump"))
    assert spark.table("dumped").count() == 3


def test_out_of_order_upserts_keep_latest_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], "deleted")
    newer = [(1, 2, None, False), (2, 2, None, True), (3, 2, "back", False)]
    older = [
        (1, 1, "old", False),
        (2, 1, "old", False),
        (3, 1, None, True),
        (4, 1, "only", False),
    ]
    expected = [(1, 2, None), (3, 2, "back"), (4, 1, "only")]
    table.upsert(frame(spark, newer, VERSIONED_SCHEMA))
    for compact in (False, True, False):
        table.upsert(frame(spark, older, VERSIONED_SCHEMA), compact)
        assert collect_sorted_rows(table.read()) == expected


def test_row_is_excluded_only_when_configured_tombstone_column_is_true(spark, tmp_path):
    rows = [(1, 1, "a", None), (2, 1, "b", True), (3, 1, "c", False)]
    plain_table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    plain_table.upsert(frame(spark, rows, VERSIONED_SCHEMA))
    assert collect_sorted_rows(plain_table.read()) == rows
    soft_delete_table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], "deleted")
    assert collect_sorted_rows(soft_delete_table.read()) == [(1, 1, "a"), (3, 1, "c")]


def test_reopened_folder_deletes_only_current_run_segments_and_lists_superseded(
    spark, tmp_path
):
    previous_run_segment = tmp_path / "000000000000-earlier"
    previous_run_segment.mkdir()
    for _ in range(5):
        folder = SegmentedFolder(spark, str(tmp_path))
        folder.append(spark.range(1), lambda df: df, merge_all=True)
    assert len(list(tmp_path.iterdir())) == 3
    assert (
        folder.superseded()[0] == str(previous_run_segment)
        and len(folder.superseded()) == 2
    )


def test_empty_batch_overwrites_batch_with_same_label(spark, tmp_path):
    for num_rows in (3, 0):
        folder_sink(str(tmp_path), "json")(spark.range(num_rows), "only")
    assert read_folder(spark, str(tmp_path), "id long", "json").collect() == []


def test_console_sink_limits_printed_lines_and_stores_all(spark, tmp_path, capsys):
    console_sink(str(tmp_path), max_lines=2)(spark.range(50), "only")
    assert capsys.readouterr().out.count("DataRecord") == 2
    assert (
        read_folder(spark, str(tmp_path), "printed_line string").distinct().count()
        == 50
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"], "deleted")
    df = frame(spark, [(1, 1, "kept", False)], VERSIONED_SCHEMA)
    table.upsert(df)
    with pytest.raises(PySparkException):
        table.upsert(
            df.withColumn("name", F.raise_error("staged").cast("string")), compact=True
        )
    assert collect_sorted_rows(table.read()) == [(1, 1, "kept")]


def test_small_appends_are_compacted_without_rewriting_large_segment(spark, tmp_path):
    folder = SegmentedFolder(spark, str(tmp_path))
    (large_segment,) = folder.append(spark.range(50_000), lambda df: df).segments
    for _ in range(12):
        commit = folder.append(spark.range(1), lambda df: df.coalesce(1))
    assert large_segment in commit.segments and len(commit.segments) <= 5
    assert len(list(tmp_path.iterdir())) <= 7
    assert folder.read(commit).count() == 50_012


def test_discard_removes_only_folders_created_in_current_run(spark, tmp_path):
    manager = TempFolderManager(SharedPath(spark, str(tmp_path)))
    names = ["found", manager.new("made")]
    for name in names:
        (tmp_path / name).mkdir()
        manager.discard(name)
    manager.discard("")
    assert list(tmp_path.iterdir()) == [tmp_path / "found"]


def test_work_folders_are_unique_and_under_shared_root(spark):
    first = work_folder(spark, "work")
    second = work_folder(spark, "work")
    assert first != second and Path(first).parent == Path(shared_root(spark))
