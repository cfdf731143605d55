"""Test approximations against exact results, and trained models against held-out messages."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from millrace.functions import clock
from millrace.insights import learning, traffic, tuning
from millrace.operators.records import extract_fields
from millrace.operators.routing import entities
from millrace.queries.catalog import discover_queries
from millrace.queries.expected import with_views
from tests.builders import address, at, frame, message, collect_sorted_rows, user
from tests.compare import run_sql

MINUTE = timedelta(minutes=1)


@pytest.fixture
def run(spark, tables):
    return lambda name: discover_queries()[name](spark, tables)


@pytest.fixture
def exact(tables):
    return lambda statement: run_sql(with_views(statement), tables)[1]


def assert_is_quantile(estimate, quantile, values):
    assert min(values) <= estimate <= max(values)
    assert np.mean(np.array(values) < estimate) <= quantile + 0.005
    assert np.mean(np.array(values) <= estimate) >= quantile - 0.005


def test_active_users_are_within_five_percent(run, exact):
    users_by_day = dict(
        exact("SELECT msg_ts::DATE, list(user_id) FROM keyed_messages GROUP BY 1")
    )
    estimates = run("approx_active_users").collect()
    assert {row.msg_day: row.message_count for row in estimates} == {
        d: len(users_by_day[d]) for d in users_by_day
    }
    for row in estimates:
        weekly_users = {
            key
            for days_ago in range(7)
            for key in users_by_day.get(row.msg_day - timedelta(days_ago), [])
        }
        assert row.day_users == pytest.approx(
            len(set(users_by_day[row.msg_day])), rel=0.05, abs=2
        )
        assert row.week_users == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_active_users_counts_empty_id_and_uses_seven_day_window(spark):
    rows = [
        user(0, ""),
        user(0, ""),
        user(6 * 86_400, "a"),
        user(7 * 86_400, "b"),
        message("{}"),
    ]
    estimates_df = traffic.active_users(extract_fields(frame(spark, rows), ["user_id"]))
    assert [row[1:] for row in collect_sorted_rows(estimates_df)] == [
        (2, 1, 1),
        (1, 1, 2),
        (1, 1, 2),
    ]


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    records_df = spark.range(400_000).selectExpr(
        "'t' AS topic", f"{key_expr} AS user_id"
    )
    ((_, hot_key, estimate, total),) = traffic.hot_keys(records_df).collect()
    assert (hot_key, total) == ("hot", 400_000) and estimate == pytest.approx(
        4000, abs=2000
    )


def test_archive_hot_keys_are_within_error_bounds(run, exact):
    hot_keys = {
        (row.topic, row.user_id): row for row in run("approx_hot_keys").collect()
    }
    for topic, key, count, total in exact("FROM key_counts"):
        if row := hot_keys.pop((topic, key), None):
            assert count >= 0.005 * total >= abs(row.estimated_count - count)
            assert row.topic_count == total
        else:
            assert count < 0.01 * total
    assert not hot_keys


def test_address_wait_percentiles(run, exact):
    waits_by_channel = dict(
        exact("SELECT channel, list(seconds) FROM address_waits GROUP BY 1")
    )
    for channel, user_count, wait_count, *estimates in run(
        "approx_address_wait"
    ).collect():
        non_null_waits = [
            wait for wait in waits_by_channel[channel] if wait is not None
        ]
        assert (user_count, wait_count) == (
            len(waits_by_channel.pop(channel)),
            len(non_null_waits),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_is_quantile(estimate, quantile, non_null_waits)
    assert not waits_by_channel


def test_capture_lag_percentiles(run, exact):
    lags_by_day = dict(
        exact("SELECT msg_day, list(lag_ms) FROM capture_lags GROUP BY 1")
    )
    for day, count, max_lag, *estimates in run("approx_capture_lag").collect():
        values = lags_by_day.pop(day)
        assert (count, max_lag) == (len(values), max(values))
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert_is_quantile(estimate, quantile, values)
    assert not lags_by_day


def test_learned_quiet_period_minimises_loss(run, exact):
    def compute_loss(values, cutoff):
        groups = values[values <= cutoff], values[values > cutoff]
        return sum(np.log(group).var() * len(group) for group in groups)

    gaps_by_topic = dict(exact("SELECT topic, list(seconds) FROM pauses GROUP BY 1"))
    for topic, count, threshold, short_count in run("learn_debounce_gap").collect():
        values = np.array(gaps_by_topic.pop(topic))
        assert (count, short_count) == (len(values), sum(values <= threshold))
        min_loss = min(
            compute_loss(values, cutoff) for cutoff in np.unique(values)[:-1]
        )
        assert compute_loss(values, threshold) == pytest.approx(min_loss)
    assert not gaps_by_topic


def test_threshold_requires_two_distinct_gaps_per_topic(spark):
    times = {"steady": (0, 10, 10, 20), "close": (0, 1000, 2000.000001)}
    rows = [
        message({"user_id": 1}, time, topic) for topic in times for time in times[topic]
    ]
    thresholds_df = learning.learn_quiet_period(
        extract_fields(frame(spark, rows), ["user_id"])
    )
    ((topic, count, threshold, short_count),) = thresholds_df.collect()
    assert (topic, count, short_count) == (
        "close",
        2,
        1,
    ) and 1000 < threshold < 1000.000001


def test_learned_router_outperforms_fixed_rule_on_held_out_messages(run, exact):
    predictions = {row[:3]: row for row in run("learn_entity_router").collect()}
    expected = exact("FROM field_sets")
    assert len(predictions) == len(expected)
    types_by_fields = defaultdict(set)
    model_errors = 0
    rule_errors = 0
    for *position, known_type, in_training, field_names in expected:
        row = predictions[tuple(position)]
        assert (row.known_type, row.in_training) == (known_type, in_training)
        types_by_fields[tuple(field_names)].add(row.predicted_type)
        if known_type and not in_training:
            model_errors += row.predicted_type != known_type
            rule_errors += (
                "user" if {"email", "name"} & set(field_names) else "address"
            ) != known_type
    assert all(types in ({"user"}, {"address"}) for types in types_by_fields.values())
    assert model_errors < rule_errors


def test_router_generalises_and_ignores_labels_after_cutoff(spark):
    rows = [user(0, fullName="n", mail="m") for _ in range(5)]
    rows += [address(0, line1="l", town="t") for _ in range(5)]
    rows += [address(100, fullName="n", novel=1) for _ in range(50)]
    rows += [message({"town": "t", "mail": None}, 100), message({"gone": None})]
    routed_df = learning.learn_router(frame(spark, rows), clock.instant(str(at(50))))
    held_out = collect_sorted_rows(
        routed_df.filter("NOT in_training"), "known_type", "predicted_type"
    )
    assert set(held_out) == {(None, "address"), ("address", "user")}


def test_arrival_model_is_no_worse_than_channel_rate_baseline(run, exact):
    predictions = {row[:3]: row for row in run("learn_address_arrival").collect()}
    examples = exact("FROM arrival_outcomes")
    training_labels = defaultdict(list)
    for *_, channel, label, in_training in examples:
        if in_training:
            training_labels[channel].append(label)
    errors = []
    for *position, channel, label, in_training in examples:
        if not in_training:
            row = predictions.pop(tuple(position))
            assert row.address_followed == label and 0 <= row.probability <= 1
            errors.append(
                [
                    row.probability - label,
                    np.mean(training_labels[channel] or 0.5) - label,
                ]
            )
    model_mse, baseline_mse = np.mean(np.square(errors), axis=0)
    assert not predictions and model_mse <= baseline_mse + 0.005


def test_arrival_model_does_not_leak_future_data(spark):
    rows = [
        user(0, "a", channel="web"),
        address(30, "a"),
        user(0, "b"),
        address(0, "b"),
    ]
    rows += [user(999, "c"), user(1000, "c"), user(2000, "d", channel="web")]
    rows += [user(2000, "e", channel="new")]

    def predict(messages):
        routed_df = entities(frame(spark, messages), ["channel"])
        predictions_df = learning.learn_address_arrival(
            routed_df, MINUTE / 2, clock.instant(str(at(1000)))
        )
        return collect_sorted_rows(predictions_df, "user_id", "probability")

    with_future_rows = rows + [address(1010, "c"), address(2010, "d")]
    assert (
        predict(rows)
        == predict(with_future_rows)
        == [("c", 0.0), ("d", 1.0), ("e", 0.5)]
    )


def test_state_is_counted_from_arrival_until_just_before_expiry(spark):
    routed_df = entities(frame(spark, [user(0), address(1), address(1)]))
    assert collect_sorted_rows(
        tuning.state_size(routed_df, 20 * MINUTE, 10 * MINUTE)
    ) == [
        (at(0), 1, 0, 0, 0),
        (at(600), 1, 2, 0, 2),
        (at(1200), 0, 2, 2, 2),
    ]
    assert collect_sorted_rows(tuning.state_size(routed_df, MINUTE, 10 * MINUTE)) == [
        (at(0), 1, 0, 0, 0)
    ]


def test_retention_sweep_share_is_null_without_addresses(spark):
    assert collect_sorted_rows(
        tuning.retention_sweep(entities(frame(spark, [user(0)])), [5])
    ) == [(5, 0, 0, 0, None)]


def test_lateness_is_measured_across_offset_blocks(spark):
    rows = [
        message("", time, offset=offset)
        for offset, time in [(3, 50), (4, 50), (900_000, 20)]
    ]
    assert collect_sorted_rows(traffic.partition_health(frame(spark, rows))) == [
        ("user-events", 0, 3, 3, 900_000, 899_995, 1, 30_000_000)
    ]
