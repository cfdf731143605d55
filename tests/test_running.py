"""Tests for block-based running aggregates and skew-resistant joins."""

import random

import pytest
from pyspark.sql import functions as F

from millrace.operators import running as folds
from millrace.operators.joins import as_of_join, broadcast_if_small, lookup_join
from millrace.operators.latest import latest_per_key
from millrace.session import scoped_settings
from tests.builders import at, frame, collect_sorted_rows
from tests.plans import executed_plan, shuffle_sizes


@pytest.mark.parametrize("block_size", [None, 1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), n, rng.choice([None, None, n * 37 % 50])) for n in range(90)
    ]
    value = F.col("value")
    result = folds.with_running_aggregates(
        frame(spark, rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        F.floor(F.col("place") / block_size) if block_size else None,
        total=folds.total(value),
        rest=folds.sum_following(value, inclusive=False),
        highest=folds.highest(value, inclusive=False),
        lowest=folds.min_following(value),
        latest=folds.latest(value),
        following=folds.next_non_null(value, inclusive=False),
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        non_null = [
            (n, value) for key, n, value in rows if key == row.key and value is not None
        ]
        before = [value for n, value in non_null if n < row.place]
        current = [value for n, value in non_null if n == row.place]
        after = [value for n, value in non_null if n > row.place]
        assert (row.total, row.rest) == (sum(before + current), sum(after))
        assert row.highest == max(before, default=None)
        assert row.lowest == min(current + after, default=None)
        assert (row.latest, row.following) == (
            [None, *before, *current][-1],
            [*after, None][0],
        )


def test_only_hot_keys_are_aggregated_by_block(spark):
    row_id = F.col("id")
    num_rows = 4 * folds.HOT_KEY_ROW_THRESHOLD
    df = spark.range(num_rows).withColumn(
        "key", F.when(row_id % 2 == 0, 0).otherwise(row_id)
    )
    block = F.floor(row_id / 5000)
    assert folds.if_busy(df.filter("key > 0"), ["key"], ["id"], block) is None

    hot_key_block = folds.if_busy(df, ["key"], ["id"], block)
    counts_df = folds.with_running_aggregates(
        df, ["key"], ["id"], hot_key_block, n=folds.running_count_if(F.lit(True))
    )
    last_row_df = counts_df.filter(F.col("n") >= num_rows // 2)
    assert collect_sorted_rows(last_row_df, "id", "n") == [
        (num_rows - 2, num_rows // 2)
    ]
    *summary_shuffle_sizes, row_shuffle_size = sorted(
        map(sum, shuffle_sizes(last_row_df))
    )
    assert sum(summary_shuffle_sizes) < row_shuffle_size / 100


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, None, "keyless"),
    ]
    versions_df = frame(spark, rows, "key string, version int, name string")
    assert collect_sorted_rows(
        latest_per_key(versions_df, ["key"], ["version"], size=F.count("*"))
    ) == [
        (None, None, "keyless", 1),
        ("a", 2, None, 3),
    ]


def test_as_of_join_matches_equal_timestamps_and_keeps_unmatched_rows(spark):
    updates = [("a", at(0), 1), ("a", at(9000), 2), ("", at(0), 3), (None, at(0), 4)]
    expected = {("a", -1): None, ("a", 0): 1, ("a", 8999): 1, ("a", 9000): 2}
    expected |= {("", 5): 3, (None, 5): None}
    joined_df = as_of_join(
        frame(
            spark,
            [(key, at(time)) for key, time in expected],
            "key string, msg_ts timestamp_ntz",
        ),
        frame(spark, updates, "key string, msg_ts timestamp_ntz, version int"),
        "key",
        seen=folds.highest(F.col("version")),
    )
    assert set(joined_df.collect()) == {
        (key, at(time), version) for (key, time), version in expected.items()
    }


def test_lookup_join_does_not_match_null_keys(spark):
    df = frame(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = frame(spark, [(None, 1), ("", 2)], "key string, value int")
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("", 2),
        ("a", None),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left_anti")) == [
        (None,),
        ("a",),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_uses_aqe_skew_join_with_aggregated_lookup(spark, how):
    row_id = F.col("id")
    skewed_df = spark.range(60_000).withColumn(
        "key", F.when(row_id % 2 == 0, 7).otherwise(row_id)
    )
    lookup_df = spark.range(500).groupBy(row_id.alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with scoped_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            lookup_join(skewed_df, lookup_df, ["key"], how)
        )


def test_broadcast_if_small_respects_row_limit(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for num_rows, expected in [(10, True), (11, False)]:
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(num_rows), limit=10), "id"
            )
            assert ("Broadcast" in executed_plan(joined_df)) == expected
