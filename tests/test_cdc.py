"""Tests for change data capture (CDC). The malformed payloads are synthetic."""

import json
import os
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.cdc import audit, history, identity, replicate
from millrace.cdc.capture import bootstrap_users, capture, sequence_by_key
from millrace.cdc.events import (
    decode_events,
    encode_events,
    log_events,
    reject_missing_position,
)
from millrace.cdc.log import CapturedTable, LogPosition
from millrace.cdc.summary import maintain_domain_counts
from millrace.operators.rejects import REJECT_REASON, accepted
from millrace.session import scoped_settings
from millrace.sinks.catalog import ensure_table
from millrace.sources.tables import CHANGE_LOG_SCHEMA, USERS_SCHEMA
from tests.builders import (
    CollectingSink,
    StreamInputFolder,
    at,
    change,
    change_event_message,
    simulate_crash_before_commit,
    frame,
    change_log_frame,
    message,
    collect_sorted_rows,
    user,
)

ANN = ("Ann", "ann@a.example")
BO = ("Bo", "bo@b.example")
BLANK = (None, None)
SNAPSHOT_POSITION = LogPosition("log.2", 100)

VALUES = st.tuples(*[st.sampled_from([None, "", "a", "A"])] * 2)
TABLES = st.dictionaries(st.integers(0, 25), VALUES, max_size=20)
few_examples = hypothesis_settings(max_examples=5, deadline=None, database=None)


def users_frame(spark, users_by_id: dict):
    return frame(
        spark, [(key, *values) for key, values in users_by_id.items()], USERS_SCHEMA
    )


def key_change(old_id, new_id, pos):
    return [change("d", old_id, pos, old=ANN), change("c", new_id, pos, new=ANN, row=1)]


def test_bootstrap_seeds_only_empty_table(spark, tmp_path):
    ensure_table(spark, "filled.users", USERS_SCHEMA)
    users_frame(spark, {2: BLANK}).write.insertInto("filled.users")
    for _ in range(2):
        bootstrap_users(spark, "fresh", "users", str(tmp_path / "it's fresh"))
        bootstrap_users(spark, "filled", "users")
    assert collect_sorted_rows(spark.table("fresh.users")) == [
        (1, "Alice", "alice@test.com")
    ]
    assert collect_sorted_rows(spark.table("filled.users")) == [(2, None, None)]


def test_encode_events_preserves_null_fields(spark):
    log = change_log_frame(spark, [change("c", 2, 7, new=("Bo", None))])
    (row,) = encode_events(log_events(log)).collect()
    payload = json.loads(row.msg_value)
    assert row.msg_key == "2" and payload.pop("ts_ms") > 0
    assert payload == {
        "before": None,
        "after": {"id": 2, "name": "Bo", "email": None},
        "source": dict(
            db="mydb", table="users", file="log.2", pos=7, row=0, ts_ms=1741483800000
        ),
        "op": "c",
    }


def test_capture_publishes_snapshot_first_and_deduplicates_changes(
    spark, settings, tmp_path
):
    log = StreamInputFolder(spark, tmp_path / "log", CHANGE_LOG_SCHEMA)
    published = []

    def run_capture(sink):
        snapshot = users_frame(spark, {1: ANN})
        capture(
            snapshot, SNAPSHOT_POSITION, log.stream, CapturedTable(), sink, settings
        )

    def publish(messages, batch_id):
        published.extend(
            collect_sorted_rows(decode_events(messages), "op", "id", "log_pos")
        )

    update = change("u", 1, 300, ANN, BO)
    log.add(
        change("c", 1, 100, new=ANN), update, update, change("c", 5, 400, table="Users")
    )
    with pytest.raises(ConnectionError):
        run_capture(CollectingSink(failures=1))
    run_capture(publish)
    log.add(
        update,
        change("c", 2, 101, time=-999_999),
        change("d", 1, 4, old=BO, file="log.3"),
    )
    run_capture(publish)
    assert published == [("r", 1, 0), ("u", 1, 300), ("c", 2, 101), ("d", 1, 4)]


def test_invalid_events_have_reject_reasons(spark):
    source = '"source":{"file":"f","pos":1,"row":0}'
    expected_reasons = {
        None: "no_payload",
        '{"op":"c","after":{"id":1}': "not_an_object",
        '{"ts_ms":5}': "no_op",
        '{"op":"m","after":{"id":1}}': "unknown_op",
        '{"op":"d","after":{"id":1}}': "no_id",
        '{"op":"c","after":{"id":1.5}}': "no_id",
        '{"op":"c","after":[1]}': "no_id",
        '{"op":"c","after":{"id":1},"source":"elsewhere"}': "no_position",
        '{"before":[{"id":2}],"op":"u","after":{"id":1,"more":{}},'
        + source
        + "}": None,
    }
    decoded = reject_missing_position(
        decode_events(frame(spark, [message(payload) for payload in expected_reasons]))
    )
    assert (
        dict(decoded.select("msg_value", REJECT_REASON).collect()) == expected_reasons
    )


def test_stale_change_does_not_overwrite_or_restore_replica_row(
    spark, settings, tmp_path
):
    topic = StreamInputFolder(spark, tmp_path / "topic")
    quarantine = CollectingSink("msg_value")
    batches = [
        [
            change_event_message("u", 1, 20, "new"),
            change_event_message("d", 2, 21),
            change_event_message("d", 3, 22),
            message("ping"),
        ],
        [
            change_event_message("c", 1, 10, "old"),
            change_event_message("u", 2, 11, "ghost"),
            change_event_message("c", 3, 30, "again"),
        ],
        [
            change_event_message("u", 1, None, "unplaced"),
            change_event_message("r", 4, 0, "read", file=""),
        ],
    ]
    for batch in batches:
        topic.add(*batch)
        replica = replicate.replicate(
            topic.stream, str(tmp_path / "copy"), quarantine, settings
        )
    assert collect_sorted_rows(replica.read(), "id", "name") == [
        (1, "new"),
        (3, "again"),
        (4, "read"),
    ]
    assert quarantine.rows == [("ping",)]


def test_deliveries_are_audited_and_resequenced(spark):
    deliveries = [
        change_event_message("u", 1, 90_000_000, "second", time=0),
        change_event_message("c", 1, 10, "first", time=900, partition=1),
        change_event_message("u", 1, 90_000_000, "second again", time=1800),
        change_event_message("c", 1, 10, "first again", time=2700),
        change_event_message("c", 2, 11, "other"),
    ]
    changes = accepted(decode_events(frame(spark, deliveries)))
    assert collect_sorted_rows(audit.audit_deliveries(changes)) == [
        (1, 4, 2, 2, 2, True),
        (2, 1, 0, 0, 1, False),
    ]
    payloads = [delivery[-1] for delivery in deliveries]
    expected = [("1", 1, payloads[1]), ("1", 2, payloads[0]), ("2", 1, payloads[4])]
    assert collect_sorted_rows(sequence_by_key(changes)) == expected


def test_only_hot_keys_are_split_across_partitions(spark):
    event_counts = {key: 100 if key == 0 else 10 for key in range(30)}
    deliveries = [
        change_event_message("u", key, pos)
        for key, count in event_counts.items()
        for pos in range(count)
    ]
    changes = accepted(decode_events(frame(spark, deliveries[::-1])))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sequenced = sequence_by_key(changes, segment_size=10)
        rows = sequenced.select(
            F.spark_partition_id(), "msg_key", "sequence_no"
        ).collect()
    assert rows == sorted(rows)
    partitions_per_key = Counter(key for _, key in {row[:2] for row in rows})
    assert partitions_per_key.pop("0") > 1 and set(partitions_per_key.values()) == {1}


def test_capture_checkpoints_incrementally_and_reads_old_files(
    spark, settings, tmp_path
):
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        log = StreamInputFolder(spark, tmp_path / "log", CHANGE_LOG_SCHEMA)
        sink = CollectingSink("log_pos")

    def run_capture():
        snapshot = users_frame(spark, {})
        return capture(
            snapshot, SNAPSHOT_POSITION, log.stream, CapturedTable(), sink, settings
        )

    for pos in (201, 202, 202):
        log.add(change("c", pos, pos))
    assert len(run_capture().recentProgress) == 3
    log.add(change("c", 1, 203))
    os.utime(log.path / "3.parquet", (86_400, 86_400))
    assert [
        state.numRowsTotal for state in run_capture().lastProgress.stateOperators
    ] == [3]
    assert sink.rows == [(201,), (202,), (203,)]


def test_domain_counts_apply_changes_exactly_once_across_restarts(
    spark, settings, tmp_path
):
    log = StreamInputFolder(spark, tmp_path / "log", CHANGE_LOG_SCHEMA)
    snapshot = users_frame(spark, {1: ANN})
    domain_change = change("u", 1, 1, ANN, BO)

    def update_counts():
        return maintain_domain_counts(
            snapshot, log.stream, str(tmp_path / "counts"), settings
        )

    log.add(domain_change, domain_change)
    update_counts()
    simulate_crash_before_commit(settings)
    log.add(domain_change, change("d", 9, 2, old=BLANK))
    assert collect_sorted_rows(
        update_counts().read(), "email_domain", "user_count"
    ) == [("", -1), ("b.example", 1)]


def test_domain_counts_combine_snapshot_with_state_store_deltas(
    spark, settings, tmp_path
):
    log = StreamInputFolder(spark, tmp_path / "log", CHANGE_LOG_SCHEMA)

    def update_and_collect_counts(users):
        snapshot = users_frame(spark, users)
        table = maintain_domain_counts(
            snapshot, log.stream, str(tmp_path / "counts"), settings
        )
        return collect_sorted_rows(table.read(), "email_domain", "user_count")

    assert update_and_collect_counts({1: ANN, 2: BO}) == [
        ("a.example", 1),
        ("b.example", 1),
    ]
    log.add(change("d", 1, 1, old=ANN))
    assert update_and_collect_counts({}) == [("b.example", 1)]
    simulate_crash_before_commit(settings)
    log.add(change("c", 3, 2, new=ANN), change("c", 4, 3, new=ANN))
    assert update_and_collect_counts({}) == [("a.example", 2), ("b.example", 1)]

    state = spark.read.format("statestore").load(str(settings.folder(spark, "stream")))
    assert collect_sorted_rows(state, "key.*", "value.*") == [("a.example", 1)]


@few_examples
@given(TABLES, TABLES)
def test_applying_diff_reproduces_new_table(spark, old, new):
    patched = dict(old)
    for row in history.diff(users_frame(spark, old), users_frame(spark, new)).collect():
        assert patched.pop(row.id, None) == row.before != row.after
        assert row.op == ("c" if row.id not in old else "u" if row.id in new else "d")
        if row.op != "d":
            patched[row.id] = tuple(row.after)
    assert patched == new


@few_examples
@given(TABLES, st.lists(st.tuples(st.integers(0, 25), VALUES), max_size=30))
def test_repaired_replica_matches_expected_table(spark, table, replica_rows):
    expected = users_frame(spark, table)
    replica = frame(
        spark, [(key, *values) for key, values in replica_rows], USERS_SCHEMA
    )
    mismatches = replicate.find_replica_mismatches(expected, replica)
    assert collect_sorted_rows(
        replicate.repair_replica(replica, mismatches)
    ) == collect_sorted_rows(expected)


def test_daily_net_changes_omit_changes_that_cancel_out(spark):
    changes = [
        *(change("c", 1, 1, new=ANN), change("d", 1, 2, old=ANN)),
        *(change("d", 2, 3, old=BLANK), change("c", 2, 4, new=BLANK)),
        *(
            change("c", 3, 5, new=BO, time=9),
            *[change("u", 3, 6, BO, BLANK, time=1)] * 2,
        ),
    ]
    net_changes = history.daily_net_changes(change_log_frame(spark, changes))
    assert collect_sorted_rows(
        net_changes, "id", "op", "before", "after", "change_count"
    ) == [(3, "c", None, BLANK, 2)]


def test_history_is_reconstructed_before_and_after_snapshot(spark):
    snapshot = users_frame(spark, {1: BO, 2: BLANK})
    log = change_log_frame(
        spark,
        [
            change("u", 1, 5, ANN, BO, file="log.1"),
            change("c", 2, 100, new=BLANK),
            *[change("d", 1, 101, old=BO, time=50)] * 2,
            change("c", 1, 0, new=BLANK, file="log.3", time=40),
        ],
    )
    positions = {file: LogPosition(file) for file in ("log.1", "log.3", "log.4")}
    restored = history.table_as_of(snapshot, SNAPSHOT_POSITION, log, positions)
    assert collect_sorted_rows(restored, "as_of", "id", "name") == [
        ("log.1", 1, "Ann"),
        ("log.3", 2, None),
        ("log.4", 1, None),
        ("log.4", 2, None),
    ]
    post_snapshot_changes = CapturedTable().changes(log, after=SNAPSHOT_POSITION)
    assert collect_sorted_rows(
        history.version_history(snapshot, post_snapshot_changes).drop("email")
    ) == [
        (1, 1, "Bo", None, at(50), "d", False),
        (1, 2, None, at(40), None, None, True),
        (2, 1, None, None, None, None, True),
    ]
    lookups = [("01", at(0)), ("1", at(39)), ("1", at(40)), ("1", at(60))]
    records = frame(spark, lookups, "user_id string, msg_ts timestamp_ntz")
    joined_rows = collect_sorted_rows(
        history.join_point_in_time(records, snapshot, post_snapshot_changes)
    )
    assert [row[2] for row in joined_rows] == [
        "unknown",
        "snapshot",
        "changed",
        "changed",
    ]


def test_continuity_check_detects_missed_inserts_updates_and_deletes(spark):
    changes = [
        change("u", 1, 1, BO, ANN, file="log.1"),
        *[change("u", 1, 2, BO, BLANK)] * 2,
        change("c", 1, 3, new=BLANK),
        change("d", 1, 4, old=BLANK),
        change("d", 1, 5, old=BLANK),
        change("c", 1, 6, new=ANN),
        change("c", 1, 7, new=ANN, table="Users"),
    ]
    errors = audit.find_continuity_errors(change_log_frame(spark, changes))
    assert collect_sorted_rows(errors, "log_pos", "problem", "previous_file") == [
        (2, "missed_update", "log.1"),
        (3, "missed_delete", "log.2"),
        (5, "missed_insert", "log.2"),
    ]


def test_reused_id_starts_new_key_lineage(spark):
    changes = [
        *key_change(1, 2, pos=10) * 2,
        change("u", 2, 15, ANN, ANN),
        *key_change(2, 1, pos=20),
        *key_change(1, 3, pos=30),
        change("c", 3, 35, new=BO),
        *key_change(3, 4, pos=40),
        *(change("d", 4, 50, old=BO), change("c", 5, 50, new=BO, row=2)),
    ]
    lineage = identity.key_lineage(change_log_frame(spark, changes))
    assert collect_sorted_rows(
        lineage, "log_pos", "new_id", "previous_id", "first_id", "hop_count"
    ) == [
        (10, 2, 1, 1, 1),
        (20, 1, 2, 1, 2),
        (30, 3, 1, 1, 3),
        (40, 4, 3, 3, 1),
    ]


def test_excludes_messages_only_for_currently_deleted_users(spark):
    changes = [
        change("d", 1, 1),
        change("d", 2, 2),
        change("c", 2, 3),
        *key_change(3, 4, pos=4),
    ]
    excluded = [user(0, 1), message("text", key="1")]
    retained = [user(0, "01"), user(0, "2"), user(0, "3"), message(None)]
    deleted_ids = identity.deleted_ids(change_log_frame(spark, changes))
    assert (
        collect_sorted_rows(
            identity.exclude_users(frame(spark, excluded + retained), deleted_ids)
        )
        == retained
    )


def test_accounts_are_clustered_by_valid_current_or_historical_email(spark):
    emails = {
        1: " X@a.example",
        3: "y@a.example",
        4: "none@unknown.example",
        6: "n/a",
        8: None,
    }
    emails.update({5: emails[4], 7: emails[6]})
    snapshot = users_frame(spark, {key: (None, email) for key, email in emails.items()})
    changes = change_log_frame(
        spark, [change("u", 9, 1, (None, "x@a.example"), (None, "Y@A.example"))]
    )
    singletons = [(key, key, 1) for key in range(4, 9)]
    clusters = identity.duplicate_clusters(snapshot, changes)
    assert collect_sorted_rows(clusters) == [
        (1, 1, 3),
        (3, 1, 3),
        *singletons,
        (9, 1, 3),
    ]
