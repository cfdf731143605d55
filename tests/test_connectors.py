"""Tests for external sources and sinks, using fake connectors that record their calls."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from millrace.plans.config import bundled_config, parse_config
from millrace.plans.job import Job
from millrace.sinks.kafka import kafka_sink
from millrace.sources.database import read_database_table
from millrace.sources.kafka import read_kafka
from millrace.streaming.runner import run_stream
from tests.builders import CollectingSink, StreamInputFolder, frame

BROKER_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
SENT_AT = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)


class FakeConnectors:
    """Stub external formats, returning ``source`` on reads and recording options and written rows."""

    FORMATS = ("kafka", "mongodb", "doris")

    def __init__(self, monkeypatch):
        self.source = None
        self.reads = []
        self.writes = []
        self._intercept(monkeypatch, DataStreamReader, "load", self._load)
        self._intercept(monkeypatch, DataFrameWriter, "save", self._save)

    def _load(self, reader):
        self.reads.append(reader.given)
        return self.source

    def _save(self, writer):
        self.writes.append((writer.given, writer._df.collect()))

    def _intercept(self, monkeypatch, builder_cls, action, replacement):
        originals = {
            name: getattr(builder_cls, name) for name in ("format", "options", action)
        }

        def set_format(instance, name):
            vars(instance).setdefault("given", {})["format"] = name
            return originals["format"](instance, name)

        def set_options(instance, **options):
            vars(instance).setdefault("given", {}).update(options)
            return originals["options"](instance, **options)

        def dispatch_action(instance, *args):
            is_external = instance.given["format"] in self.FORMATS
            return (
                replacement(instance)
                if is_external
                else originals[action](instance, *args)
            )

        for name, wrapper in zip(originals, (set_format, set_options, dispatch_action)):
            monkeypatch.setattr(builder_cls, name, wrapper)


@pytest.fixture
def connectors(monkeypatch):
    return FakeConnectors(monkeypatch)


@pytest.fixture
def broker(spark, tmp_path, connectors):
    input_folder = StreamInputFolder(spark, tmp_path / "broker", BROKER_SCHEMA)
    connectors.source = input_folder.stream
    return input_folder


def test_read_kafka_decodes_records_into_messages(spark, settings, broker):
    broker.add(
        (b"k", "é".encode(), "t", 1, 5, SENT_AT), (None, None, "t", 1, 6, SENT_AT)
    )
    sink = CollectingSink()
    run_stream(read_kafka(spark, "broker:9092", ["t"]), sink, settings)
    naive_utc = SENT_AT.replace(tzinfo=None)
    assert sink.rows == [
        ("t", 1, 5, naive_utc, "k", "é"),
        ("t", 1, 6, naive_utc, None, None),
    ]


def test_live_enrichment_job_reads_and_writes_kafka(
    spark, broker, connectors, tmp_path
):
    payloads = [
        b'{"user_id":1,"name":"Ann"}',
        b'{"user_id":1,"street":"Elm"}',
        b"noise",
    ]
    broker.add(
        *(
            (None, payload, "t", 0, offset, SENT_AT)
            for offset, payload in enumerate(payloads)
        )
    )
    Job(
        spark,
        bundled_config("user_enrichment_live", brokers="b:9092", checkpoint=tmp_path),
    ).run()

    assert connectors.reads == [
        {
            "format": "kafka",
            "kafka.bootstrap.servers": "b:9092",
            "subscribe": "user-events,address-events",
            "groupIdPrefix": "user-enrichment-consumer",
            "startingOffsets": "latest",
        }
    ]
    row_by_topic = {options["topic"]: row for options, (row,) in connectors.writes}
    assert row_by_topic["enriched-users"].asDict().keys() == {"value"}
    enriched = json.loads(row_by_topic["enriched-users"].value)
    assert enriched["addresses"] == [{"user_id": "1", "street": "Elm"}]
    assert json.loads(row_by_topic["enrichment-rejects"].value)["message"] == "noise"


def test_kafka_job_parses_timestamps_and_validates_orders(spark, broker, connectors):
    payloads = [b'{"order_id":"o-1","price":1.50}', b'{"order_id":"o-2","price":-1}']
    broker.add(
        *(
            (None, payload, "orders", 0, offset, SENT_AT)
            for offset, payload in enumerate(payloads)
        )
    )
    servers = {"bootstrap_servers": "b:9092"}
    processors = {
        "json_parser": {"fields_to_extract": ["order_id", "price"]},
        "timestamp_enricher": {"timestamp_field": "seen", "format": "EPOCH_MILLIS"},
        "data_validator": {"rules": [{"field": "price", "min_value": 0}]},
    }
    job_config = {
        "source": {
            "type": "kafka",
            "config": {"kafka": {**servers, "topics": ["orders"]}},
        },
        "processors": [
            {"type": name, "enabled": True, "config": config}
            for name, config in processors.items()
        ],
        "sinks": [
            {"type": "kafka", "enabled": True, "config": {**servers, "topic": "valid"}}
        ],
    }
    Job(spark, parse_config(job_config)).run()
    ((_, (row,)),) = connectors.writes
    order = json.loads(row.value)
    assert list(order) == ["source_type", "order_id", "price", "seen", "raw_message"]
    assert order["price"] == "1.50" and order["seen"].isdigit()


def test_keyed_messages_are_sent_in_order(spark, connectors):
    rows = [("k", f"change {seq}", seq) for seq in (3, 1, 2)]
    messages = frame(spark, rows, "msg_key string, msg_value string, place int")
    kafka_sink("b:9092", "changes", order=["place"])(messages, "batch")
    assert connectors.writes[0][1] == [("k", f"change {seq}") for seq in (1, 2, 3)]


def test_job_streams_from_mongodb_to_doris(spark, connectors, tmp_path):
    collection = StreamInputFolder(spark, tmp_path / "collection", "name string")
    collection.add(("Ann",))
    connectors.source = collection.stream
    mongodb_config = {
        "uri": "mongodb://store",
        "database": "crm",
        "collection": "users",
    }
    doris_config = {"fenodes": "warehouse:8030", "table": "crm.users"}
    job_config = {
        "source": {"type": "mongodb", "config": mongodb_config},
        "sinks": [{"type": "doris", "enabled": True, "config": doris_config}],
    }
    Job(spark, parse_config(job_config)).run()
    assert connectors.reads[0].items() >= {
        ("format", "mongodb"),
        ("collection", "users"),
    }
    expected_options = {
        "doris.fenodes": "warehouse:8030",
        "doris.table.identifier": "crm.users",
    }
    assert connectors.writes == [({"format": "doris", **expected_options}, [("Ann",)])]


@pytest.mark.parametrize(
    ("bounds", "expected"), [((5, 90), (5, 90)), ((None, None), (0, 0))]
)
def test_jdbc_read_is_partitioned_by_key_range(spark, monkeypatch, bounds, expected):
    calls = []

    def fake_jdbc(reader, url, table, **options):
        calls.append((table, options))
        return frame(spark, [bounds], "low long, high long")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    read_database_table(spark, "jdbc:example:", "mydb.users", partitions=4)
    table, options = calls[-1]
    assert (table, options["column"], options["numPartitions"]) == (
        "mydb.users",
        "id",
        4,
    )
    assert (options["lowerBound"], options["upperBound"]) == expected
