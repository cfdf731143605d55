"""Tests for data skew: rows that all share one hot key must still be distributed across tasks."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millrace.cdc.audit import find_continuity_errors
from millrace.functions import clock
from millrace.operators.addresses import orphans
from millrace.operators.debounce import debounce, suppress_unchanged
from millrace.operators.enrichment import (
    enrich,
    look_up_addresses,
    missing_address_alerts,
)
from millrace.operators.routing import ROUTE
from millrace.plans.backfill import JOB_TIMING
from tests.plans import largest_shuffle_share

NUM_ROWS = 400_000
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def create_single_user_events(spark, interval):
    row_id = F.col("id")
    return spark.range(NUM_ROWS).select(
        clock.from_epoch_micros(row_id * clock.micros(interval)).alias("msg_ts"),
        F.lit("events").alias("topic"),
        (row_id % 12).cast("int").alias("msg_partition"),
        row_id.alias("msg_offset"),
        F.when(row_id % 25 == 24, "address").otherwise("user").alias(ROUTE),
        F.lit("busy").alias("user_id"),
        F.md5(row_id.cast("string")).alias("name"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda df: enrich(df, JOB_TIMING), id="enrich"),
        pytest.param(missing_address_alerts, id="alerts"),
        pytest.param(lambda df: orphans(df, MINUTE), id="orphans"),
        pytest.param(
            lambda df: suppress_unchanged(df, "user_id", ["topic"]), id="unchanged"
        ),
    ],
)
def test_continuously_active_key_is_partitioned_by_time(spark, operator):
    max_share, _ = largest_shuffle_share(
        operator(create_single_user_events(spark, timedelta(seconds=6)))
    )
    assert max_share < 0.25


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda df: enrich(df, JOB_TIMING, with_ages=True), id="enrich"),
        pytest.param(
            lambda df: look_up_addresses(df, HOUR).filter("name < '001'"), id="lookup"
        ),
    ],
)
def test_hot_key_within_one_time_bucket_is_split_by_default(spark, operator):
    max_share, _ = largest_shuffle_share(
        operator(create_single_user_events(spark, timedelta(milliseconds=5)))
    )
    assert max_share < 0.25


def test_hot_key_with_identical_timestamps_is_partitioned_by_offset(spark):
    enriched_df = enrich(
        create_single_user_events(spark, timedelta(0)), JOB_TIMING, crowded=True
    )
    max_share, _ = largest_shuffle_share(enriched_df)
    assert max_share < 0.25
    assert [len(row.addresses) for row in enriched_df.collect()] == [NUM_ROWS // 25]


def test_debounce_aggregates_burst_before_shuffle(spark):
    _, shuffle_size = largest_shuffle_share(
        debounce(create_single_user_events(spark, timedelta(0)), "user_id", MINUTE)
    )
    assert shuffle_size < NUM_ROWS / 10


def test_cdc_hot_key_is_partitioned_by_log_position(spark):
    change_log_df = spark.range(NUM_ROWS).selectExpr(
        "'db' AS source_db",
        "'t' AS source_table",
        "format_string('log.%06d', id div 10000) AS log_file",
        "id % 10000 * 100000 AS log_pos",
        "0 AS log_row",
        "'u' AS op",
        "7 AS id",
        *(
            f"'' AS {prefix}_{column}"
            for prefix in ("old", "new")
            for column in ("name", "email")
        ),
    )
    max_share, _ = largest_shuffle_share(find_continuity_errors(change_log_df))
    assert max_share < 0.25
