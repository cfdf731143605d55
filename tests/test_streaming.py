"""Tests that streaming output matches batch output across micro-batches, restarts and failures."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions import clock
from millrace.operators.enrichment import Timing
from millrace.operators.records import MESSAGE_ORDER, extract_fields
from millrace.operators.routing import entities
from millrace.plans.backfill import JOB_TIMING
from millrace.sinks.fan_out import split_rejects
from millrace.streaming.clocks import RecordClock, WallClock
from millrace.streaming.counters import upsert_streaming_aggregate, user_activity
from millrace.streaming.debounce import (
    debounce_on_record_clock,
    debounce_on_wall_clock,
    stop_when_drained,
)
from millrace.streaming.dedup import deduplicate_messages
from millrace.streaming.enrichment import (
    enrichment_stream,
    order_address_stream,
    union_orders_and_addresses,
)
from millrace.streaming.runner import run_stream
from tests import models
from tests.builders import (
    CollectingSink,
    StreamInputFolder,
    address,
    at,
    simulate_crash_before_commit,
    sort_rows,
    message,
    collect_sorted_rows,
    seconds,
    user,
)
from tests.plans import reads_cache, shuffle_sizes

MINUTE = timedelta(minutes=1)
ZERO_DELAY_CLOCK = RecordClock(timedelta(0))
REVISING_CLOCK = RecordClock(timedelta(0), revise=True)
SECONDS_PER_DAY = 86_400


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


def parse_entities(messages_df):
    return entities(messages_df, ["name", "address_id"])


def create_fixed_clock(now_seconds):
    return WallClock(lambda: clock.instant(str(at(now_seconds))))


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_wall_clock_enrichment_with_debounce_matches_reference_model(
    spark, settings, inbox
):
    arrivals = {
        0: [address(0, "a", address_id="old"), user(0, "idle")],
        900: [user(900, "b", name="first"), user(900, "a")],
        990: [address(990, "b", address_id="just in time")],
        991: [
            address(991, "a", address_id="too slow"),
            address(991, "idle", address_id="wakes"),
        ],
    }
    sink = CollectingSink(
        "user_id", "msg_ts", "cause", "user.name", "addresses.address_id"
    )
    for now_seconds, messages in arrivals.items():
        inbox.add(*messages)
        consumer = enrichment_stream(
            spark, sink, settings, create_fixed_clock(now_seconds), JOB_TIMING
        )
        consumer.run(parse_entities(inbox.stream), final=now_seconds == 991)
    assert sink.rows == sort_rows(
        models.emissions(sum(arrivals.values(), []), JOB_TIMING)
    )


def test_batch_is_replayed_unchanged_after_sink_failure(spark, settings, inbox):
    sink = CollectingSink("msg_ts", "address_count", failures=1)
    inbox.add(user(0), address(10), address(100), address(SECONDS_PER_DAY))
    with pytest.raises(StreamingQueryException):
        enrichment_stream(spark, sink, settings, ZERO_DELAY_CLOCK).run(
            parse_entities(inbox.stream)
        )
    first_attempt = dict(sink.batches)

    inbox.add(user(SECONDS_PER_DAY + 5))
    for _ in range(2):
        enrichment_stream(spark, sink, settings, ZERO_DELAY_CLOCK).run(
            parse_entities(inbox.stream), final=True
        )
    assert first_attempt.items() <= sink.batches.items()
    expected_counts = {
        0: 0,
        10: 1,
        30: 1,
        100: 2,
        SECONDS_PER_DAY + 5: 1,
        SECONDS_PER_DAY + 35: 1,
    }
    assert sink.rows == [(at(time), count) for time, count in expected_counts.items()]


def test_failed_final_flush_completes_before_new_input(spark, settings, inbox):
    sink = CollectingSink("msg_ts", "cause", failures=1)
    inbox.add(user(0))
    with pytest.raises(StreamingQueryException):
        enrichment_stream(spark, sink, settings, REVISING_CLOCK).run(
            parse_entities(inbox.stream), final=True
        )
    inbox.add(address(100))
    enrichment_stream(spark, sink, settings, REVISING_CLOCK).run(
        parse_entities(inbox.stream), final=True
    )
    assert sink.rows == [(at(0), "user"), (at(30), "timer"), (at(100), "address")]


def test_message_behind_watermark_is_rejected_with_original_timestamp(
    spark, settings, inbox
):
    sink = CollectingSink("msg_ts", "user_id", "address_count")
    consumer = enrichment_stream(
        spark, sink, settings, RecordClock(MINUTE), Timing(timeout=None)
    )
    inbox.add(user(0), address(SECONDS_PER_DAY, "other"))
    consumer.run(parse_entities(inbox.stream))
    inbox.add(address(5))
    consumer.run(parse_entities(inbox.stream), final=True)
    assert sink.rows == [(at(0), "1", 0)]
    late_df = spark.read.parquet(f"{settings.checkpoint}/too_late")
    assert collect_sorted_rows(late_df, "msg_ts", "reject_reason") == [
        (at(5), "too_late")
    ]


def test_future_timestamp_does_not_advance_watermark_past_current_time(
    spark, settings, inbox
):
    sink = CollectingSink("msg_ts")
    now = int(seconds(spark.range(1).select(clock.now()).first()[0]))
    consumer = enrichment_stream(
        spark, sink, settings, RecordClock(60 * MINUTE), Timing(None)
    )
    inbox.add(user(now + 365 * SECONDS_PER_DAY))
    consumer.run(parse_entities(inbox.stream))
    inbox.add(user(now))
    consumer.run(parse_entities(inbox.stream), final=True)
    assert sink.rows == [(at(now),), (at(now + 365 * SECONDS_PER_DAY),)]


def test_advancing_watermark_emits_results_and_evicts_state(spark, settings, inbox):
    sink = CollectingSink("cause")
    consumer = enrichment_stream(
        spark, sink, settings, ZERO_DELAY_CLOCK, Timing(timeout=None)
    )
    inbox.add(
        *(
            message({"user_id": 1, "name": ""}, partition=partition)
            for partition in range(50)
        )
    )
    assert count_state_rows(consumer.run(parse_entities(inbox.stream))) >= 50
    inbox.add(address(SECONDS_PER_DAY))
    assert count_state_rows(consumer.run(parse_entities(inbox.stream))) <= 2
    assert len(sink.rows) == 50


def test_wall_clock_ignores_event_time_and_advances_without_input(
    spark, settings, inbox
):
    sink = CollectingSink("msg_ts", "cause", "addresses.address_id")

    def run_at(now_seconds):
        consumer = enrichment_stream(
            spark, sink, settings, create_fixed_clock(now_seconds)
        )
        return consumer.run(parse_entities(inbox.stream))

    inbox.add(user(99_999), address(-99_999, address_id="a"))
    run_at(0)
    run_at(29)
    assert sink.rows == [(at(0), "address", ["a"]), (at(0), "user", [])]
    run_at(33)
    assert sink.rows[2:] == [(at(30), "timer", ["a"])]

    inbox.add(address(0, address_id="b"), user(0))
    run_at(3600)
    assert count_state_rows(run_at(9000)) == 0
    assert sink.rows[3:] == [(at(3600), "user", ["b"]), (at(3630), "timer", ["b"])]


def test_step_records_are_shuffled_once_and_not_retained(spark, settings, inbox):
    plan_stats = []

    def capture_plan_stats(df, batch_label):
        plan_stats.append((reads_cache(df), len(shuffle_sizes(df))))

    inbox.add(user(0), address(10), address(20))
    enrichment_stream(spark, capture_plan_stats, settings, ZERO_DELAY_CLOCK).run(
        parse_entities(inbox.stream), final=True
    )
    assert plan_stats == [(False, 1)]
    assert not list(Path(settings.checkpoint).glob("batch-*"))


def test_wall_clock_buffers_many_records_in_few_state_rows(spark, settings, inbox):
    sink = CollectingSink("cause", "user_id")
    keys = [str(user_id) for user_id in range(2000)]
    consumer = enrichment_stream(spark, sink, settings, create_fixed_clock(0))
    inbox.add(*(user(0, key) for key in keys))
    assert count_state_rows(consumer.run(parse_entities(inbox.stream))) < 20
    consumer.run(parse_entities(inbox.stream), final=True)
    assert sink.rows == sort_rows(
        (cause, key) for cause in ("user", "timer") for key in keys
    )


def test_orders_are_buffered_while_address_stream_lags(
    spark, settings, inbox, tmp_path
):
    orders = StreamInputFolder(spark, tmp_path / "orders")
    orders_df = extract_fields(orders.stream, ["customer_id"]).select(
        *MESSAGE_ORDER, "customer_id"
    )
    combined_df = union_orders_and_addresses(orders_df, parse_entities(inbox.stream))
    sink = CollectingSink("msg_ts", "live_addresses", "last_address.address_id")
    consumer = order_address_stream(spark, sink, settings, timedelta(0))

    orders.add(
        *(message({"customer_id": 1}, time) for time in (-1, 10, 3600, 9000)),
        message("{}"),
    )
    consumer.run(combined_df)
    assert sink.rows == []
    inbox.add(address(0, address_id="a"), address(10, address_id="b"))
    consumer.run(combined_df, final=True)
    assert sink.rows == [
        (at(-1), 0, None),
        (at(10), 2, "b"),
        (at(3600), 1, "b"),
        (at(9000), 0, None),
    ]


def test_late_record_merges_two_open_bursts(spark, settings, inbox):
    output_sink = CollectingSink("published_at", "name", "burst_size")
    reject_sink = CollectingSink("reject_reason")
    records_df = extract_fields(inbox.stream, ["user_id", "name"])

    def run_debounce(final):
        sink = split_rejects(output_sink, reject_sink)
        debounce_on_record_clock(
            records_df, "user_id", MINUTE, 10 * MINUTE, sink, settings, final
        )

    inbox.add(user(-5000, name="early"), user(0, name="a"), user(120, name="c"))
    inbox.add(message("keyless"), message("keyless"))
    run_debounce(final=False)
    assert output_sink.rows == [(at(-4940), "early", 1)]
    inbox.add(user(60, name="b"), user(181, name="d"), user(-3000, name="too late"))
    run_debounce(final=True)
    assert output_sink.rows[1:] == [(at(180), "c", 3), (at(241), "d", 1)]
    assert reject_sink.rows == [("no_user_id",), ("no_user_id",), ("too_late",)]
    with pytest.raises(ValueError, match="complete"):
        run_debounce(final=False)


def test_late_records_revise_emitted_and_open_bursts(spark, settings, inbox):
    output_sink = CollectingSink("published_at", "name", "burst_size")
    reject_sink = CollectingSink("reject_reason")
    records_df = extract_fields(inbox.stream, ["user_id", "name"])

    def run_debounce(final):
        sink = split_rejects(output_sink, reject_sink)
        debounce_on_record_clock(
            records_df,
            "user_id",
            MINUTE,
            timedelta(0),
            sink,
            settings,
            final,
            revise=True,
        )

    inbox.add(
        user(0, name="a"), user(120, name="c"), user(240, name="e"), message("keyless")
    )
    inbox.add(user(180, "2", name="ends on the watermark"))
    run_debounce(final=False)
    assert [burst_size for *_, burst_size in output_sink.rows] == [1, 1, 1]
    inbox.add(user(60, name="b"), user(180, name="d"), user(-3000, name="alone"))
    inbox.add(user(240, "2", name="continues it"))
    run_debounce(final=False)
    simulate_crash_before_commit(settings)
    run_debounce(final=True)
    assert output_sink.rows == [
        (at(-2940), "alone", 1),
        (at(300), "continues it", 2),
        (at(300), "e", 5),
    ]
    assert reject_sink.rows == [("no_user_id",)]


def test_wall_clock_debounce_emits_burst_without_further_input(spark, settings, inbox):
    inbox.add(
        user(50, name="first"),
        user(0, name="last to arrive"),
        user(0, "2", name="alone"),
    )
    sink = CollectingSink("user_id", "name", "burst_size")
    live_settings = replace(settings, interval=timedelta(seconds=1))
    gap = timedelta(seconds=2)
    stop_when_drained(
        debounce_on_wall_clock(
            parse_entities(inbox.stream), "user_id", gap, sink, live_settings
        )
    )
    assert sink.rows == [("1", "last to arrive", 2), ("2", "alone", 1)]


def test_resent_messages_are_deduplicated_after_restart(spark, settings, inbox):
    sink = CollectingSink("msg_ts", "msg_key", "msg_value")
    inbox.add(message("a"), message("a", partition=1), message(None), message(""))
    run_stream(deduplicate_messages(inbox.stream), sink, settings)
    simulate_crash_before_commit(settings)
    inbox.add(
        message("a"), message(None), message(None, key="a"), message("a", time=0.000001)
    )
    inbox.add(message("late", time=-400 * SECONDS_PER_DAY))
    assert (
        count_state_rows(run_stream(deduplicate_messages(inbox.stream), sink, settings))
        == 6
    )
    assert sink.rows == [
        (at(-400 * SECONDS_PER_DAY), None, "late"),
        (at(0), None, None),
        (at(0), None, ""),
        (at(0), None, "a"),
        (at(0), "a", None),
        (at(0.000001), None, "a"),
    ]


def test_restart_reads_only_new_messages_and_preserves_counts(
    spark, settings, inbox, tmp_path
):
    def run_aggregation():
        activity_df = user_activity(parse_entities(inbox.stream))
        table = upsert_streaming_aggregate(
            activity_df, ["user_id"], str(tmp_path / "activity"), settings
        )
        return collect_sorted_rows(table.read(), *activity_df.columns)

    assert run_aggregation() == []
    inbox.add(user(10, name="Ann"), address(20), address(0, "2"))
    run_aggregation()
    (inbox.path / "0.parquet").unlink()
    inbox.add(user(5, name="older"))
    run_aggregation()
    simulate_crash_before_commit(settings)
    assert (
        run_aggregation()
        == run_aggregation()
        == [("1", 2, 1, at(20), "Ann"), ("2", 0, 1, at(0), None)]
    )
