"""Tests that check queries against hand-computed results on small datasets."""

from datetime import date

import pytest

from millrace.queries.catalog import discover_queries
from millrace.sources.tables import SCHEMAS
from tests.builders import (
    address,
    at,
    change,
    message,
    collect_sorted_rows,
    user,
    write_parquet,
)

DAY = 86_400
NINTH = date(2025, 3, 9)
TENTH = date(2025, 3, 10)
ANN = ("Ann", "ann@a.example")
BO = ("Bo", "bo@b.example")


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes tables as keyword arguments; omitted tables are empty."""

    def run_query(query_name, *columns, **tables):
        for name, schema in SCHEMAS.items():
            write_parquet(tmp_path / f"{name}.parquet", tables.get(name, []), schema)
        return collect_sorted_rows(
            discover_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def order(time=0, **fields):
    return message(fields, time, "input-orders")


def test_order_status_totals(run):
    orders = [
        order(0, order_id="o-1", price=1, quantity=1, status="new"),
        order(DAY, order_id="o-1", price=" 2.5 ", quantity="+4", status="paid"),
        order(2 * DAY, order_id="o-1", price=-1, quantity=9, status="invalid"),
        order(0, order_id="o-2", price=3, quantity="2.0", status="paid"),
        order(0, order_id="o-3", price="NaN"),
        order(DAY, order_id="o-3", price=0),
        order(0, order_id="o4", price=1, quantity=1),
    ]
    assert run("order_status_totals", order_messages=orders) == [
        (NINTH, "paid", 2, 1, 4, 10.0),
        (TENTH, "unknown", 1, 1, 0, 0.0),
    ]


def test_orders_with_customer_profile(run):
    entities = [
        address(0, city="Oslo"),
        user(10, name="Ann", email="e"),
        user(20, name="Bo"),
    ]
    entities.append(address(9 * DAY, street="Elm"))
    orders = [
        order(time, order_id=n, customer_id=1)
        for n, time in enumerate([-1, 9, 10, 9 * DAY])
    ]
    orders += [order(30, order_id=4, customer_id="01"), order(30, order_id=5)]
    columns = ("order_id", "name", "email", "street", "city")
    tables = {"order_messages": orders, "entity_messages": entities}
    assert run("orders_with_customer_profile", *columns, **tables) == [
        ("0", None, None, None, None),
        ("1", None, None, None, "Oslo"),
        ("2", "Ann", "e", None, "Oslo"),
        ("3", "Bo", None, "Elm", None),
        ("4", None, None, None, None),
        ("5", None, None, None, None),
    ]


def test_stream_order_customer_lookup(run):
    orders = [order(customer_id=key) for key in (7, "7", "07", " 7", 8, 9, None)]
    tables = {"order_messages": orders, "users_snapshot": [(7, *ANN), (8, None, None)]}
    assert run(
        "stream_order_customer_lookup", "customer_id", "match_status", "name", **tables
    ) == [
        (None, "no_customer", None),
        (" 7", "unknown", None),
        ("07", "unknown", None),
        ("7", "found", "Ann"),
        ("7", "found", "Ann"),
        ("8", "found", None),
        ("9", "unknown", None),
    ]


def test_stream_route_counts(run):
    inferred = message({"user_id": 1, "street": ""}, 5)
    keyless = message({"name": "Ann"}, 1799)
    messages = [user(1800), user(0), inferred, keyless, message(None)]
    assert run("stream_route_counts", entity_messages=messages) == [
        ("user-events", at(-1800), 1, 1, 2, 1, 0.5),
        ("user-events", at(1800), 1, 0, 0, 0, 0.0),
    ]


def test_debounce_gap_sweep(run):
    periodic_messages = [user(60 * minute) for minute in range(11)]
    messages = [
        *periodic_messages,
        user(0, "2"),
        message({"user_id": 2}, 300),
        message("keyless"),
    ]
    assert run("debounce_gap_sweep", entity_messages=messages) == [
        (1, 3, 10, 11, 260.0, 660.0, 1),
        (2, 3, 10, 11, 320.0, 720.0, 0),
        (5, 2, 11, 11, 750.0, 900.0, 0),
        (15, 2, 11, 11, 1350.0, 1500.0, 0),
        (60, 2, 11, 11, 4050.0, 4200.0, 0),
    ]


def test_lateness_sweep(run):
    messages = [
        *map(user, (DAY, DAY, DAY - 60, DAY - 61, 0)),
        *[message("", partition=1)] * 3,
    ]
    columns = ("lateness_seconds", "too_late_share")
    assert run("lateness_sweep", *columns, entity_messages=messages) == [
        (0, 3 / 8),
        (60, 2 / 8),
        (600, 1 / 8),
        (3600, 1 / 8),
        (DAY, 0.0),
        (7 * DAY, 0.0),
    ]


def test_payload_schema_profile(run):
    payloads = [
        '{"a":1,"A":null}',
        '{"a":"1","a":2.5}',
        '{"a":"1","b":[]}',
        "{}",
        "{broken}",
        None,
    ]
    messages = [message(payload, time) for time, payload in enumerate(payloads)]
    tables = {
        "entity_messages": messages,
        "order_messages": [order(shipping={"a": True})],
    }
    assert run("payload_schema_profile", **tables) == [
        ("input-orders", "shipping", "object", 1, at(0), at(0), 1.0),
        ("user-events", "A", "null", 1, at(0), at(0), 0.25),
        ("user-events", "a", "number", 2, at(0), at(1), 0.5),
        ("user-events", "a", "string", 1, at(2), at(2), 0.25),
        ("user-events", "b", "array", 1, at(2), at(2), 0.25),
    ]


def test_extraction_mode_audit(run):
    payloads = [
        '{"name":"Ann"}',
        '{"name":"Lee, Ann"}',
        '{"name":" Ann"}',
        '{"name":""}',
    ]
    payloads += ['{"name":null}', '{"name":Ann}', '{"device":{"name":"x"}}', None]
    result = run("extraction_mode_audit", entity_messages=[*map(message, payloads)])
    counts = {row[1]: row[2:] for row in result}
    assert counts.pop("name") == (1, 2, 1, 3, 1)
    assert list(counts.values()) == [(0, 0, 0, 0, 8)] * 7


def test_cdc_daily_growth(run):
    key_change = [change("d", 1, 20), change("c", 2, 20, row=1)]
    log = [change("c", 1, 10), change("u", 1, 15), *key_change, *key_change]
    log += [change("d", key, 30 + key, time=DAY) for key in (2, 3)]
    assert run(
        "cdc_daily_growth", change_log=[*log, change("u", 1, 99, table="Users")]
    ) == [
        ("mydb", "Users", NINTH, 0, 1, 0, 1, 1, 0),
        ("mydb", "users", NINTH, 2, 1, 1, 2, 2, 1),
        ("mydb", "users", TENTH, 0, 0, 2, 2, 1, -1),
    ]


def test_cdc_column_changes(run):
    update = change("u", 1, 10, (None, "a"), ("", None))
    log = [
        update,
        update,
        change("u", 1, 20, ("a", None), ("A", None)),
        change("c", 2, 30, new=ANN),
    ]
    columns = ("log_pos", "column_name", "old_value", "new_value", "change_kind")
    assert run("cdc_column_changes", *columns, change_log=log) == [
        (10, "email", "a", None, "cleared"),
        (10, "name", None, "", "set"),
        (20, "name", "a", "A", "changed"),
    ]


def test_cdc_snapshot_check(run):
    before = [
        ("c", 1, None, ANN),
        ("c", 2, None, BO),
        ("d", 3, ANN, None),
        ("u", 1, ANN, BO),
    ]
    after = [
        ("u", 1, BO, ANN),
        ("d", 1, ANN, None),
        ("u", 3, BO, ANN),
        ("c", 4, None, ANN),
    ]
    log = [
        change(op, key, pos, old, new, file=file)
        for file, changes in (("binlog.000059", before), ("binlog.000061", after))
        for pos, (op, key, old, new) in enumerate(changes)
    ]
    tables = {"change_log": log, "users_snapshot": [(1, *BO), (3, *ANN)]}
    assert run("cdc_snapshot_check", "id", "side", "problem", **tables) == [
        (2, "before", "missing"),
        (3, "after", "different"),
        (3, "before", "extra"),
    ]


def test_cdc_filter_tables(run):
    names = "mydb.users mydb.Users mydb.contacts billing.contacts billing.users staging.users"
    log = [
        (*name.split("."), *change("c", 1, pos)[2:])
        for pos, name in enumerate(names.split())
    ]
    assert run(
        "cdc_filter_tables", "source_db", "source_table", "log_pos", change_log=log * 2
    ) == [
        ("billing", "contacts", 3),
        ("mydb", "users", 0),
    ]


def test_union_topics(run):
    tables = {
        "entity_messages": [user(0), message(None, topic="address-events", key="k")],
        "order_messages": [order(), order(), message("", topic="Input-Orders")],
        "change_messages": [message("x", topic="user-changes")],
    }
    assert run("union_topics", "origin", "topic", "msg_key", "msg_value", **tables) == [
        ("change_messages", "user-changes", None, "x"),
        ("entity_messages", "address-events", "k", None),
        *[("order_messages", "input-orders", None, "{}")] * 2,
    ]
