"""Tests that timed streams avoid redundant reads. All messages are synthetic test data."""

from datetime import datetime, timedelta

import pytest

from millrace.functions import clock
from millrace.operators.routing import entities
from millrace.plans.config import bundled_config
from millrace.plans.job import Job, Mode
from millrace.streaming.clocks import Reach, RecordClock, WallClock
from millrace.streaming.enrichment import enrichment_stream
from millrace.streaming.timed import TimedStream
from tests.builders import (
    CollectingSink,
    StreamInputFolder,
    address,
    at,
    read_json_lines,
    message,
    collect_sorted_rows,
    user,
)
from tests.plans import executed_plan

STATE_TTL_SCOPE = Reach(timedelta(hours=1), key="user_id")
REVISING_CLOCK = RecordClock(timedelta(0), revise=True)
SECONDS_PER_DAY = 86_400


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


def parse_entities(input_folder):
    return entities(input_folder.stream, ["name", "address_id"])


def create_fixed_clock(now_seconds):
    return WallClock(lambda: clock.instant(str(at(now_seconds))))


def count_jobs(spark, query):
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))


def test_wall_clock_computes_steps_without_rereading_source(spark, settings, inbox):
    inbox.add(*(user(0, str(user_id)) for user_id in range(10)))
    query = enrichment_stream(
        spark, CollectingSink(), settings, create_fixed_clock(0)
    ).run(parse_entities(inbox))
    sources = [
        source for progress in query.recentProgress for source in progress.sources
    ]
    # Records are read twice: once to buffer them in state and once for bookkeeping.
    assert (
        sum(
            source.numInputRows
            for source in sources
            if str(inbox.path) in source.description
        )
        == 20
    )


def test_empty_batch_runs_single_job(spark, settings, inbox):
    query = enrichment_stream(
        spark, CollectingSink(), settings, create_fixed_clock(0)
    ).run(parse_entities(inbox))
    assert count_jobs(spark, query) == len(query.recentProgress) > 0


def test_records_for_due_keys_are_emitted_with_single_scan(spark, settings, inbox):
    captured = []

    def capture_batch(df, label, due):
        num_scans = executed_plan(df).count("FileScan")
        captured.append((num_scans, collect_sorted_rows(df, "msg_ts", "user_id")))

    inbox.add(user(0, "busy"), user(0, "idle"))
    TimedStream(
        spark, capture_batch, STATE_TTL_SCOPE, create_fixed_clock(0), settings
    ).run(parse_entities(inbox))
    inbox.add(address(0, "busy"))
    for now_seconds in (10, 20):
        TimedStream(
            spark,
            capture_batch,
            STATE_TTL_SCOPE,
            create_fixed_clock(now_seconds),
            settings,
        ).run(parse_entities(inbox))
    assert captured == [
        (1, [(at(0), "busy"), (at(0), "idle")]),
        (1, [(at(0), "busy"), (at(10), "busy")]),
    ]


def test_wall_clock_deduplicates_and_skips_invalid_messages(spark, settings, inbox):
    sink = CollectingSink(
        "msg_ts", "cause", "user_id", "user.name", "addresses.address_id"
    )
    inbox.add(*[user(0, "", name=None)] * 2, message(None), message(""), user(0, None))
    enrichment_stream(spark, sink, settings, create_fixed_clock(0)).run(
        parse_entities(inbox)
    )
    inbox.add()
    inbox.add(*[address(0, "", address_id="a")] * 2, address(0, "", address_id="a"))
    enrichment_stream(spark, sink, settings, create_fixed_clock(40)).run(
        parse_entities(inbox), final=True
    )
    assert sink.rows == [
        (at(0), "user", "", None, []),
        (at(30), "timer", "", None, []),
        (at(40), "address", "", None, ["a"]),
        (at(40), "address", "", None, ["a", "a"]),
    ]


def test_records_are_rejected_as_late_when_wall_clock_moves_backwards(
    spark, settings, inbox
):
    enrichment_stream(spark, CollectingSink(), settings, create_fixed_clock(100)).run(
        parse_entities(inbox)
    )
    inbox.add(message(None), user(0), address(0, "2"))
    enrichment_stream(spark, CollectingSink(), settings, create_fixed_clock(0)).run(
        parse_entities(inbox)
    )
    late_df = spark.read.parquet(f"{settings.checkpoint}/too_late")
    assert collect_sorted_rows(late_df, "user_id", "reject_reason") == [
        ("1", "too_late"),
        ("2", "too_late"),
    ]


def test_on_time_batch_is_archived_without_scanning_for_late_records(
    spark, settings, inbox
):
    inbox.add(user(0), address(10))
    query = enrichment_stream(spark, CollectingSink(), settings, REVISING_CLOCK).run(
        parse_entities(inbox)
    )
    # One job stores each batch, and one writes the archive.
    assert count_jobs(spark, query) == len(query.recentProgress) + 1


def test_late_records_revise_results_when_mixed_with_on_time_and_invalid(
    spark, settings, inbox
):
    sink = CollectingSink("msg_ts", "user_id", "address_count")
    consumer = enrichment_stream(spark, sink, settings, REVISING_CLOCK)
    inbox.add(user(0, ""), address(SECONDS_PER_DAY))
    consumer.run(parse_entities(inbox))
    inbox.add(message(None), message(""), user(5, None))
    consumer.run(parse_entities(inbox))
    assert sink.rows == [(at(0), "", 0), (at(30), "", 0)]
    inbox.add(address(SECONDS_PER_DAY + 1), *[address(10, "")] * 2, message(None))
    consumer.run(parse_entities(inbox))
    assert sink.rows == [
        (at(0), "", 0),
        (at(10), "", 1),
        (at(10), "", 2),
        (at(30), "", 2),
    ]


def test_record_shared_by_two_batch_steps_is_stored_once(spark, settings, inbox):
    row_counts = []

    def capture_counts(df, label, due):
        row_counts.append((df.count(), spark.read.parquet(*df.inputFiles()).count()))

    inbox.add(*(user(hour * 3600) for hour in range(8)))
    one_day_delay_clock = RecordClock(timedelta(days=1))
    TimedStream(
        spark, capture_counts, STATE_TTL_SCOPE, one_day_delay_clock, settings
    ).run(parse_entities(inbox), final=True)
    assert row_counts == [(8, 8)]


def test_bursts_span_steps_and_batches_despite_invalid_messages(spark, inbox, tmp_path):
    burst_starts = range(0, 480, 30)
    inbox.add(
        *(
            user(start + delay, str(start), name=str(delay))
            for start in burst_starts
            for delay in (0, 60)
        ),
        *[user(0, "twice")] * 2,
        *[message(None), message(""), message({"name": "keyless"})] * 2,
        # The job's watermark delay is one week, so this message ends a batch mid-burst.
        user(7 * SECONDS_PER_DAY + 300, "last"),
    )
    config = bundled_config(
        "latest_records", input=inbox.path, output=tmp_path, parallelism=2
    )
    Job(spark, config).run(Mode.FINAL)
    actual = [
        (
            record["user_id"],
            datetime.fromisoformat(record["msg_ts"]),
            record.get("name"),
        )
        for record in read_json_lines(tmp_path / "latest")
    ]
    expected = [(str(start), at(start + 120), "60") for start in burst_starts]
    expected += [("twice", at(60), None), ("last", at(7 * SECONDS_PER_DAY + 360), None)]
    assert sorted(actual) == sorted(expected)
    assert len(read_json_lines(tmp_path / "rejects")) == 6
