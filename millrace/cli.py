"""Run event and change-data jobs on Spark."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millrace.cdc.capture import bootstrap_users, capture
from millrace.cdc.log import LOG_ORDER, CapturedTable, LogPosition
from millrace.cdc.mirror import (
    ROW_LOG_SCHEMA,
    MirroredTable,
    capture_tables,
    mirror_tables,
)
from millrace.cdc.replicate import replicate
from millrace.operators.enrichment import Timing
from millrace.plans.backfill import backfill
from millrace.plans.config import ConfigError, bundled_config, load_config
from millrace.plans.job import Job, Mode, Plugins
from millrace.queries.catalog import discover_queries
from millrace.session import build_session
from millrace.sinks import Sink
from millrace.sinks.catalog import ensure_table
from millrace.sinks.folders import folder_sink, topic_folder_sink
from millrace.sinks.kafka import kafka_sink
from millrace.sources.database import read_database_table
from millrace.sources.kafka import read_kafka
from millrace.sources.tables import (
    CHANGE_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    USERS_SCHEMA,
    stream_files,
    table_path,
)
from millrace.sources.topics import stream_topic_folder
from millrace.streaming.runner import CHECKPOINT_INTERVAL, StreamSettings


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.command(options)
    except ConfigError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _run(options: argparse.Namespace) -> None:
    """Run the job that a configuration file describes."""
    read = load_config if Path(options.conf).suffix else bundled_config
    config = read(options.conf, **dict(options.set))
    plugins = Plugins()
    for module in options.plugins:
        importlib.import_module(module).register(plugins)
    spark = build_session(config.name)
    Job(spark, config, plugins).run(Mode(options.mode))
    _await_streams(spark)


def _capture(options: argparse.Namespace) -> None:
    """Publish a users table as JSON events: every row, then every change in its log."""
    spark = build_session("change-capture")
    table = CapturedTable(options.database, options.table)
    name = f"{table.database}.{table.table}"
    if options.jdbc_url:
        snapshot = read_database_table(spark, options.jdbc_url, name)
    elif options.dump:
        # The dump is what goes out, also if the catalog has a table of that name elsewhere.
        snapshot = spark.read.schema(USERS_SCHEMA).parquet(options.dump)
        ensure_table(spark, name, USERS_SCHEMA, options.dump)
    else:
        bootstrap_users(spark, table.database, table.table)
        snapshot = spark.table(name)
    log = stream_files(spark, options.log, CHANGE_LOG_SCHEMA)
    sink = _topic_sink(options)
    capture(snapshot, options.snapshot_at, log, table, sink, _stream_settings(options))
    _await_streams(spark)


def _replicate(options: argparse.Namespace) -> None:
    """Keep a stored copy of a users table current from its change events."""
    spark = build_session("change-replication")
    events = _topic_stream(spark, options)
    replicate(
        events, options.copy, folder_sink(options.quarantine), _stream_settings(options)
    )
    _await_streams(spark)


def _capture_tables(options: argparse.Namespace) -> None:
    """Publish tables of any shape onto one topic: every row, then every change in the log."""
    spark = build_session("table-capture")

    def snapshot(table: MirroredTable) -> DataFrame:
        if options.jdbc_url:
            return read_database_table(
                spark, options.jdbc_url, table.name, table.key[0]
            )
        if options.dumps:
            return spark.read.parquet(
                table_path(options.dumps, table.name.partition(".")[2])
            )
        return spark.table(table.name)

    log = stream_files(spark, options.log, ROW_LOG_SCHEMA)
    sink = _topic_sink(options)
    settings = _stream_settings(options)
    capture_tables(options.table, snapshot, options.snapshot_at, log, sink, settings)
    _await_streams(spark)


def _mirror(options: argparse.Namespace) -> None:
    """Keep a stored copy of each table current from what capture-tables publishes."""
    spark = build_session("table-mirror")
    events = _topic_stream(spark, options)
    quarantine = folder_sink(options.quarantine)
    mirror_tables(
        events, options.table, options.copies, quarantine, _stream_settings(options)
    )
    _await_streams(spark)


def _backfill(options: argparse.Namespace) -> None:
    """Recompute enriched users from archived messages and store them by day."""
    timing = Timing(
        None if options.no_timeout else timedelta(seconds=options.timeout_seconds),
        timedelta(minutes=options.retention_minutes),
        timedelta(seconds=options.quiet_seconds),
        timedelta(seconds=options.block_seconds),
    )
    messages = (
        build_session("backfill").read.schema(MESSAGE_SCHEMA).parquet(options.input)
    )
    backfill(messages, options.output, options.rejects, timing, options.days)


def _query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of tables."""
    result = discover_queries()[options.name](
        build_session(options.name), options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _topic_sink(options: argparse.Namespace) -> Sink:
    if options.brokers:
        return kafka_sink(options.brokers, options.topic, order=LOG_ORDER)
    return topic_folder_sink(options.folder)


def _topic_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.brokers:
        return read_kafka(
            spark, options.brokers, [options.topic], starting_offsets="earliest"
        )
    if options.archive:
        return stream_files(spark, options.archive, MESSAGE_SCHEMA)
    return stream_topic_folder(spark, options.folder)


def _stream_settings(options: argparse.Namespace) -> StreamSettings:
    return StreamSettings(
        options.checkpoint, None if options.once else CHECKPOINT_INTERVAL
    )


def _await_streams(spark: SparkSession) -> None:
    for query in spark.streams.active:
        query.awaitTermination()


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_").replace("_", "-")
        summary = function.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=function)
        return added

    add = command(_run).add_argument
    add(
        "--conf",
        required=True,
        help="a YAML or JSON file, or the name of a bundled job",
    )
    add(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        help="NAME=VALUE for a ${NAME}",
    )
    add("--mode", choices=[mode.value for mode in Mode], default=Mode.CONTINUOUS.value)
    add(
        "--plugins",
        action="append",
        default=[],
        help="a module with a register(plugins) function",
    )

    capturing = _add_topic_options(command(_capture))
    origin = capturing.add_mutually_exclusive_group().add_argument
    origin(
        "--dump",
        help="Parquet files with the table's rows, unless the catalog has them",
    )
    origin("--jdbc-url", help="a database to read the table's rows from")
    add = capturing.add_argument
    add("--database", default=CapturedTable.database)
    add("--table", default=CapturedTable.table)
    add(
        "--snapshot-at",
        type=LogPosition.parse,
        required=True,
        help="FILE:POS of those rows",
    )
    add("--log", required=True, help="Parquet files with the change log")

    add = _add_topic_options(command(_replicate), reads=True).add_argument
    add("--copy", required=True, help="the folder of the stored table")
    add(
        "--quarantine",
        required=True,
        help="the folder for messages that are no changes",
    )

    listed = {"type": MirroredTable.parse, "action": "append", "required": True}
    capturing = _add_topic_options(command(_capture_tables))
    origin = capturing.add_mutually_exclusive_group().add_argument
    origin(
        "--dumps",
        help="a folder with each TABLE.parquet, unless the catalog has the rows",
    )
    origin("--jdbc-url", help="a database to read the rows from")
    add = capturing.add_argument
    add("--table", **listed, help="DATABASE.TABLE:KEY[,KEY...], once per table")
    add(
        "--snapshot-at",
        type=LogPosition.parse,
        required=True,
        help="FILE:POS of those rows",
    )
    add("--log", required=True, help="Parquet files with the log of row images")

    add = _add_topic_options(command(_mirror), reads=True).add_argument
    add("--table", **listed, help="DATABASE.TABLE:KEY[,KEY...], once per table")
    add("--copies", required=True, help="the folder of the stored tables")
    add(
        "--quarantine",
        required=True,
        help="the folder for messages that are no changes",
    )

    add = command(_backfill).add_argument
    add("--input", required=True, help="Parquet files with the messages")
    add("--output", required=True)
    add("--rejects", required=True)
    add(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        help="replace only the first to the last day",
    )
    add("--timeout-seconds", type=float, default=30)
    add("--no-timeout", action="store_true", help="emit on messages only")
    add("--retention-minutes", type=float, default=60)
    add("--quiet-seconds", type=float, default=60)
    add(
        "--block-seconds",
        type=float,
        default=30,
        help="divide busy users into pieces this short",
    )

    add = command(_query).add_argument
    add("name", choices=discover_queries(), metavar="NAME")
    add("--tables", required=True, help="the folder with the tables")
    add(
        "--output",
        help="a new folder for the whole result; by default its start is printed",
    )

    command(_list)
    return parser


def _add_topic_options(
    parser: argparse.ArgumentParser, reads: bool = False
) -> argparse.ArgumentParser:
    place = parser.add_mutually_exclusive_group(required=True).add_argument
    place("--brokers", help="the Kafka servers that hold the topic")
    place("--folder", help="a folder of JSON lines that stands in for the topic")
    if reads:
        place("--archive", help="Parquet files with the topic's messages")
    parser.add_argument("--topic", default="user-changes")
    parser.add_argument(
        "--checkpoint", required=True, help="the folder in which progress is saved"
    )
    parser.add_argument(
        "--once", action="store_true", help="end after the input that is there"
    )
    return parser
