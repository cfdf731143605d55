"""Test CDC mirroring of arbitrary schemas via one topic, and user profiles from two streams."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

from millrace.cdc.log import CapturedTable, LogPosition
from millrace.cdc.mirror import (
    ROW_LOG_SCHEMA,
    MirroredTable,
    capture_tables,
    mirror_tables,
)
from millrace.cdc.profiles import maintain_profiles
from millrace.operators.addresses import ADDRESS_DETAILS
from millrace.operators.routing import entities
from millrace.sinks.folders import topic_folder_sink
from millrace.sources.tables import CHANGE_LOG_SCHEMA, USERS_SCHEMA
from millrace.sources.topics import stream_topic_folder
from millrace.streaming.runner import StreamSettings
from tests.builders import (
    CollectingSink,
    StreamInputFolder,
    address,
    at,
    change,
    simulate_crash_before_commit,
    frame,
    message,
    collect_sorted_rows,
)
from tests.plans import reads_cache

STOCK = MirroredTable.parse("shop.stock:site,item")
NOTES = MirroredTable.parse("shop.notes:item")
STOCK_SCHEMA = (
    "site string, item int, price decimal(30,10), weight double, seen timestamp_ntz, due date, "
    "photo binary, deleted boolean"
)
STOCK_ROWS = [
    (
        "a",
        1,
        Decimal("12345678901234567890.5"),
        0.1 + 0.2,
        at(1800.000001),
        date.min,
        b"\0",
        True,
    ),
    ('"b"\n', 1, None, float("inf"), None, None, None, None),
]


def logged(table, pos, op, before, after, schema="item int, text string"):
    images = [image and json.dumps(image) for image in (before, after)]
    return ("shop", table, "log.1", pos, 0, op, *images, schema)


def test_replicas_match_source_tables_regardless_of_delivery_order(
    spark, settings, tmp_path
):
    log = StreamInputFolder(spark, tmp_path / "log", ROW_LOG_SCHEMA)
    topic = CollectingSink("msg_key", "msg_value")
    snapshots = {
        STOCK: frame(spark, STOCK_ROWS, STOCK_SCHEMA),
        NOTES: frame(spark, [(1, "gone soon"), (2, "stays")], "item int, text string"),
    }
    evolved_schema = "item int, text string, stars int"
    for rows in (
        [
            logged("notes", 5, "d", {"item": 2}, None),
            logged("notes", 6, "d", {"item": 1}, None),
        ],
        [logged("notes", 7, "c", None, {"item": 3, "stars": 4}, evolved_schema)],
        [logged("unlisted", 8, "c", None, {"item": 9})],
    ):
        log.add(*rows)
        position = LogPosition("log.1", 5)
        capture_tables(
            [STOCK, NOTES], snapshots.pop, position, log.stream, topic, settings
        )
    assert len(topic.rows) == 6 and topic.rows[0][0] == '["shop.notes","1"]'

    inbox = StreamInputFolder(spark, tmp_path / "topic")
    reject_sink = CollectingSink("reject_reason")
    changes_first = sorted(
        (payload for _, payload in topic.rows),
        key=lambda payload: '"op":"r"' in payload,
    )
    no_after_image = json.dumps({**json.loads(changes_first[-1]), "after": None})
    for payloads in (
        changes_first[:2],
        [*changes_first, "noise", '{"op":"c"}', no_after_image],
    ):
        inbox.add(*map(message, payloads))
        mirror_settings = StreamSettings(str(tmp_path / "mirrored"))
        mirror_tables(
            inbox.stream, [STOCK, NOTES], str(tmp_path), reject_sink, mirror_settings
        )

    stock_df, notes_df = (
        table.copy(spark, str(tmp_path)).read() for table in (STOCK, NOTES)
    )
    assert collect_sorted_rows(stock_df.drop("_last_change")) == sorted(STOCK_ROWS)
    assert collect_sorted_rows(
        notes_df, "item", "text", "stars", "_last_change.op"
    ) == [
        (2, "stays", None, "r"),
        (3, None, 4, "c"),
    ]
    assert reject_sink.rows == [("no_key",), ("not_an_object",), ("unlisted_table",)]


def test_compressed_topic_is_mirrored_without_caching_batches(
    spark, settings, tmp_path
):
    log = StreamInputFolder(spark, tmp_path / "log", ROW_LOG_SCHEMA)
    topic_dir = tmp_path / "topic"
    snapshot_df = frame(
        spark, [(1, "gone soon"), (2, "stays")], "item int, text string"
    )
    log.add(logged("notes", 6, "d", {"item": 1}, None))
    sink = topic_folder_sink(str(topic_dir), "gzip")
    capture_settings = StreamSettings(str(tmp_path / "captured"))
    capture_tables(
        [NOTES],
        lambda _: snapshot_df,
        LogPosition("log.0"),
        log.stream,
        sink,
        capture_settings,
    )
    assert {file.suffix for file in topic_dir.rglob("part-*")} == {".gz"}

    cache_usage = []

    def quarantine(rejects_df, batch_id):
        cache_usage.append(reads_cache(rejects_df))

    messages_df = stream_topic_folder(spark, str(topic_dir))
    mirror_tables(messages_df, [NOTES], str(tmp_path), quarantine, settings)
    assert cache_usage == [False]
    assert collect_sorted_rows(
        NOTES.copy(spark, str(tmp_path)).read(), "item", "text"
    ) == [(2, "stays")]
    assert not list(Path(settings.checkpoint).glob("batch-*"))


def test_addresses_are_retained_before_user_insert_and_after_delete(
    spark, settings, tmp_path
):
    log = StreamInputFolder(spark, tmp_path / "log", CHANGE_LOG_SCHEMA)
    inbox = StreamInputFolder(spark, tmp_path / "inbox")
    snapshot_df = frame(spark, [(1, "Ann", None), (2, "Bo", None)], USERS_SCHEMA)

    def update_profiles():
        streams = CapturedTable().changes(log.stream), entities(
            inbox.stream, ADDRESS_DETAILS
        )
        table = maintain_profiles(
            snapshot_df, *streams, str(tmp_path / "profiles"), settings
        )
        return collect_sorted_rows(
            table.read(), "id", "name", "address_count", "addresses"
        )

    inbox.add(
        *(address(9, key, city=f"of {key}") for key in ("1", "2", "3", "01", "guest"))
    )
    log.add(change("d", 2, 20, old=("Bo", None)))
    assert update_profiles() == [(1, "Ann", 1, "||of 1")]
    simulate_crash_before_commit(settings)
    inbox.add(address(0, "1", address_id="earlier"))
    log.add(change("c", 3, 5, new=("Cy", None)), change("c", 2, 30), change("d", 2, 10))
    assert update_profiles() == [
        (1, "Ann", 2, "earlier||;||of 1"),
        (2, None, 1, "||of 2"),
        (3, "Cy", 1, "||of 3"),
    ]
