"""Tests for batch enrichment and debouncing."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.operators import addresses, enrichment
from millrace.operators.debounce import debounce, suppress_unchanged
from millrace.operators.enrichment import Timing, enrich, missing_address_alerts
from millrace.operators.routing import entities, users
from millrace.plans.backfill import JOB_TIMING, backfill
from tests import models
from tests.builders import (
    address,
    at,
    frame,
    sort_rows,
    message,
    random_messages,
    collect_sorted_rows,
    seconds,
    user,
)

MINUTE = timedelta(minutes=1)
EMISSION_COLUMNS = ("user_id", "msg_ts", "cause", "user.name", "addresses.address_id")

# Each case is (user event times, address event times, expected emissions, expected debounced output).
# Times are in seconds, and expected values are formatted as time:address_count.
TIMELINES = {
    "lone user": ([0], [], "0:0 30:0", "90:0"),
    "user, then addresses": ([0], [10, 20], "0:0 10:1 20:2 30:2", "90:2"),
    "address first": ([10], [0], "10:1 40:1", "100:1"),
    "no user": ([], [0], "", ""),
    "both timers fire": ([0, 10], [], "0:0 10:0 30:0 40:0", "100:0"),
    "two bursts": ([0], [100, 110], "0:0 30:0 100:1 110:2", "90:0 170:2"),
    "user expires on the limit": (
        [0, 3700],
        [3600],
        "0:0 30:0 3700:1 3730:1",
        "90:0 3790:1",
    ),
    "addresses expire one by one": ([3590], [0, 1800], "3590:2 3620:1", "3680:1"),
    "equal timers merge": ([0, 0], [], "0:0 0:0 30:0", "90:0"),
    "message on the deadline": ([0], [90], "0:0 30:0 90:1", "150:1"),
}


def routed_frame(spark, rows):
    return entities(
        frame(spark, rows), ["name", "email", "address_id", "street", "city"]
    )


@pytest.mark.parametrize(("timing", "column"), [(Timing(), 2), (JOB_TIMING, 3)])
def test_enrich_matches_expected_timelines(spark, timing, column):
    rows = [user(time, key) for key, case in TIMELINES.items() for time in case[0]]
    rows += [address(time, key) for key, case in TIMELINES.items() for time in case[1]]
    actual = collect_sorted_rows(
        enrich(routed_frame(spark, rows), timing), "user_id", "msg_ts", "address_count"
    )
    for name, case in TIMELINES.items():
        timeline = [
            f"{seconds(time):.0f}:{count}" for key, time, count in actual if key == name
        ]
        assert " ".join(timeline) == case[column], name


@pytest.fixture
def division(request, monkeypatch):
    """Treat the key ``hot`` as skewed despite its low row count, unless the parameter is ``none``."""
    if request.param != "none":
        is_hot = F.col("user_id") == "hot"
        monkeypatch.setattr(
            enrichment, "if_busy", lambda *args: F.when(is_hot, args[-1])
        )
    return request.param


@pytest.mark.parametrize(
    ("timing", "division"),
    [
        (Timing(), "none"),
        (Timing(), "by offset"),
        (JOB_TIMING, "none"),
        (JOB_TIMING, "by offset"),
        (JOB_TIMING, "by time"),
        (Timing(timeout=None, retention=2 * MINUTE, quiet=5 * MINUTE), "none"),
        (Timing(timeout=10 * MINUTE, retention=MINUTE, quiet=MINUTE / 2), "by time"),
        (Timing(timeout=timedelta(0), retention=MINUTE, quiet=timedelta(0)), "none"),
    ],
    indirect=["division"],
)
def test_enrich_matches_reference_model_on_random_messages(spark, timing, division):
    rows = random_messages(seed=3, size=500)
    emissions = enrich(
        routed_frame(spark, rows), timing, crowded=division == "by offset"
    )
    assert collect_sorted_rows(emissions, *EMISSION_COLUMNS) == sort_rows(
        models.emissions(rows, timing)
    )


@pytest.mark.parametrize("division", ["none", "by time"], indirect=True)
def test_summary_columns_match_addresses_array(spark, division):
    for row in enrich(
        routed_frame(spark, random_messages(seed=4, size=300)), with_ages=True
    ).collect():
        assert row.address_count == len(row.addresses) >= row.new_addresses
        assert row.first_address == [*row.addresses, None][0]
        assert row.last_address == [None, *row.addresses][-1]


def test_invalid_timing_raises_value_error():
    for kwargs in (
        {"retention": timedelta(0)},
        {"timeout": -MINUTE},
        {"quiet": -MINUTE},
    ):
        with pytest.raises(ValueError):
            Timing(**kwargs)


def test_alerts_when_address_is_missing_or_expired_at_deadline(spark):
    rows = [user(0, key) for key in ("none", "none", "just", "late", "old", "expired")]
    rows += [address(30, "just"), address(31, "late")]
    rows += [address(-3569, "old"), address(-3570, "expired")]
    assert collect_sorted_rows(missing_address_alerts(routed_frame(spark, rows))) == [
        ("expired", at(30), 1),
        ("late", at(30), 1),
        ("none", at(30), 2),
    ]


@pytest.mark.parametrize("quiet", [timedelta(0), MINUTE, 10 * MINUTE])
def test_debounce_keeps_latest_record_per_burst(spark, quiet):
    rows = random_messages(seed=5, size=400)
    expected = [
        (
            key,
            burst[0]["time"],
            burst[-1]["time"] + quiet,
            len(burst),
            burst[-1]["position"][2],
        )
        for key, records in models.route_by_key(rows).items()
        for burst in models.split_into_bursts(records, quiet)
    ]
    debounced = debounce(routed_frame(spark, rows), "user_id", quiet)
    columns = ("user_id", "started_at", "published_at", "burst_size", "msg_offset")
    assert collect_sorted_rows(debounced, *columns) == sort_rows(expected)


def test_suppress_unchanged_drops_consecutive_duplicates(spark):
    names = [None, None, "", "Ann", "Ann", "ann", "Ann", "Ann"]
    rows = [user(200 * i, name=name) for i, name in enumerate(names)]
    versions = suppress_unchanged(
        users(routed_frame(spark, rows)), "user_id", ["name", "email"]
    )
    expected_names = [None, "", "Ann", "ann", "Ann"]
    assert collect_sorted_rows(versions, "version_no", "name") == list(
        enumerate(expected_names, 1)
    )


def test_collect_addresses_joins_ordered_addresses_to_latest_user(spark):
    rows = [
        address(9000, address_id="b", city="Oslo"),
        user(10, name="Ann", email="ann@mail.example"),
        address(0, address_id="a"),
        user(5000, name="Bo"),
        address(0),
        user(0, "single"),
        address(0, "nobody"),
    ]
    assert collect_sorted_rows(
        addresses.collect_addresses(routed_frame(spark, rows))
    ) == [
        ("1", "Bo", None, 3, "a||;||;b||Oslo"),
        ("single", None, None, 0, ""),
    ]


def test_address_book_keeps_latest_version_even_without_matching_user(spark):
    rows = [
        address(0, address_id="", street="old", city="Oslo"),
        address(5, address_id="", street="new"),
        address(6, street="unidentified"),
        user(9),
        address(1, "nobody", address_id="a"),
    ]
    assert collect_sorted_rows(addresses.address_book(routed_frame(spark, rows))) == [
        ("1", "", "new", None, at(5), 2, True, None, None),
        ("nobody", "a", None, None, at(1), 1, False, None, None),
    ]


def test_address_is_orphaned_without_user_in_retention_window(spark):
    rows = [user(0), user(20_000), address(0, "nobody")]
    rows += [address(time) for time in (-3600, -3599, 0, 3599, 3600, 16_400, 16_401)]
    assert collect_sorted_rows(
        addresses.orphans(routed_frame(spark, rows), 60 * MINUTE), "msg_ts", "reason"
    ) == [
        (at(-3600), "user_too_late"),
        (at(0), "no_user"),
        (at(3600), "user_expired"),
        (at(16_400), "user_expired"),
    ]


def test_reconfigured_or_partial_backfill_does_not_duplicate_or_drop_rows(
    spark, tmp_path
):
    midnight = 81_000
    output_paths = (str(tmp_path / "users"), str(tmp_path / "rejects"))
    messages = frame(spark, [user(midnight - 100), user(midnight + 500, "2")])

    def run_backfill(*args):
        return collect_sorted_rows(backfill(*args), "user_id", "published_at")

    assert run_backfill(messages, *output_paths)[0] == ("1", at(midnight - 10))
    longer_debounce = Timing(quiet=2 * MINUTE)
    expected = [("1", at(midnight + 50)), ("2", at(midnight + 650))]
    assert run_backfill(messages, *output_paths, longer_debounce) == expected
    for day, input_messages in (
        (date(2025, 3, 9), messages.limit(1)),
        (date(2025, 3, 10), messages),
    ):
        assert (
            run_backfill(input_messages, *output_paths, longer_debounce, (day, day))
            == expected
        )


def test_backfill_is_idempotent(spark, tmp_path):
    messages = frame(
        spark, [user(0), address(5, city="Oslo"), user(86_400), message("noise")]
    )
    for _ in range(2):
        output = backfill(messages, str(tmp_path / "users"), str(tmp_path / "rejects"))
    published = collect_sorted_rows(output, "published_at", "addresses.city")
    assert published == [(at(90), ["Oslo"]), (at(86_490), [])]
    partitions = sorted(path.name for path in (tmp_path / "users").glob("published*"))
    assert partitions == ["published_day=2025-03-09", "published_day=2025-03-10"]
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted_rows(rejects, "msg_value", "reject_reason") == [
        ("noise", "not_an_object")
    ]
