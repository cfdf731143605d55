"""Tests for the command-line interface."""

import json

import pytest

from millrace import cli
from millrace.cdc.mirror import ROW_LOG_SCHEMA, MirroredTable
from millrace.cdc.replicate import replica_table
from millrace.queries.expected import with_views
from millrace.sources.tables import CHANGE_LOG_SCHEMA, USERS_SCHEMA
from tests.builders import (
    address,
    at,
    change,
    change_event_message,
    read_json_lines,
    collect_sorted_rows,
    user,
    write_parquet,
)
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a CLI runner that uses the test SparkSession and expands ``~`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_runs_job_from_config_file(run, tmp_path):
    write_parquet(tmp_path / "in.parquet", [user(0, name="Ann")])
    job_config = {
        "source": {"type": "archive", "config": {"path": "${folder}/in.parquet"}},
        "sinks": [
            {"type": "file", "enabled": True, "config": {"path": "${folder}/out"}}
        ],
    }
    (tmp_path / "job.json").write_text(json.dumps(job_config))
    run("run --conf ~/job.json --set folder=~ --mode final")
    assert [record["name"] for record in read_json_lines(tmp_path / "out")] == ["Ann"]


def test_runs_bundled_job_with_plugin_module(spark, run, tmp_path):
    write_parquet(tmp_path / "users.parquet", [(1, "Ann", "")], USERS_SCHEMA)
    run(
        "run --conf masked_users --plugins millrace.queries.delivery.plugins "
        "--set input=~/users.parquet --set output=~"
    )
    assert (
        spark.read.parquet(str(tmp_path / "masked"))
        .first()
        .email.startswith("e3b0c442")
    )


def test_missing_config_file_is_reported_without_traceback(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("run --conf ~/nothing.yaml")
    assert "Cannot read" in capsys.readouterr().err


def test_capture_creates_and_seeds_table(run, tmp_path):
    log = [change("c", 1, 5), change("c", 2, 9, new=("Bo", None))]
    write_parquet(tmp_path / "log.parquet", log, CHANGE_LOG_SCHEMA)
    for _ in range(2):
        run(
            "capture --snapshot-at log.2:5 --log ~/log.parquet "
            "--folder ~/topic --checkpoint ~/saved --once"
        )
    events = [
        (record["op"], record["after"]["name"])
        for record in read_json_lines(tmp_path / "topic")
    ]
    assert events == [("r", "Alice"), ("c", "Bo")]


def test_replicate_populates_replica(spark, run, tmp_path):
    write_parquet(tmp_path / "in.parquet", [change_event_message("c", 1, 1, "Ann")])
    run(
        "replicate --archive ~/in.parquet --copy ~/copy --quarantine ~/bad "
        "--checkpoint ~/saved --once"
    )
    replica = replica_table(spark, str(tmp_path / "copy"))
    assert collect_sorted_rows(replica.read(), "id", "name") == [(1, "Ann")]


def test_capture_then_replicate_reproduces_current_table(spark, run, tables, tmp_path):
    run(
        f"capture --dump {tables}/users_snapshot.parquet --snapshot-at binlog.000060:504000000 "
        f"--log {tables}/change_log.parquet --folder ~/topic --checkpoint ~/captured --once"
    )
    run(
        "replicate --folder ~/topic --copy ~/copy --quarantine ~/bad --checkpoint ~/copied --once"
    )
    replica = (
        replica_table(spark, str(tmp_path / "copy"))
        .read()
        .select("id", "name", "email")
    )
    assert_matches_sql(
        replica, with_views("SELECT id, name, email FROM current_users"), tables
    )


def test_captures_and_mirrors_table_with_custom_schema(spark, run, tmp_path):
    schema = "sku string, kg double"
    write_parquet(tmp_path / "parts.parquet", [("bolt", 1.5), ("nut", 2.0)], schema)
    delete = ("shop", "parts", "log.1", 9, 0, "d", '{"sku":"nut"}', None, schema)
    write_parquet(tmp_path / "log.parquet", [delete], ROW_LOG_SCHEMA)
    common_args = "--table shop.parts:sku --folder ~/topic --once --checkpoint"
    run(
        f"capture-tables {common_args} ~/captured --dumps ~ --snapshot-at log.1:5 --log ~/log.parquet"
    )
    run(f"mirror {common_args} ~/mirrored --copies ~/copies --quarantine ~/bad")
    replica = MirroredTable.parse("shop.parts:sku").copy(
        spark, str(tmp_path / "copies")
    )
    assert collect_sorted_rows(replica.read(), "sku", "kg") == [("bolt", 1.5)]


def test_backfill_applies_timing_options(spark, run, tmp_path):
    write_parquet(tmp_path / "in.parquet", [address(-55), user(0)])
    run(
        "backfill --input ~/in.parquet --output ~/out --rejects ~/bad "
        "--timeout-seconds 5 --retention-minutes 1 --quiet-seconds 2"
    )
    output = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(output, "published_at", "address_count") == [
        (at(2), 1),
        (at(7), 0),
    ]


def test_queries_are_listed_and_run_by_name(run, tables, capsys):
    run("list")
    assert "cdc_diff: The inserts, updates and deletes" in capsys.readouterr().out
    run(f"query cdc_diff --tables {tables}")
    assert "before_email" in capsys.readouterr().out
