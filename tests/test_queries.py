"""Test every query on the sample tables using reference SQL, a round trip or invariants."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from importlib import resources
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from millrace.cdc.events import decode_events
from millrace.cdc.log import LOG_ORDER, TABLE, flatten_row_images
from millrace.operators.enrichment import Timing
from millrace.queries.catalog import discover_queries
from millrace.queries.changes.feeds import cdc_to_json
from millrace.queries.enrichment.streams import (
    debounce_wall_clock,
    enrich_wall_clock,
    user_enrichment_wall_clock_job,
)
from millrace.queries.expected import load_expected_sql, with_views
from millrace.queries.messages.parsing import records_to_json
from millrace.session import SHUFFLE_PARTITIONS
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

# Shuffle partition count for each sample dataset. The "odd" dataset has nulls and duplicates.
SAMPLES = {"sf0.01": 8, "odd": 2}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits on query planning."""

    def compare(name, folder):
        session = spark.newSession()
        session.conf.set(SHUFFLE_PARTITIONS, SAMPLES[folder])
        tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        if not os.path.isdir(tables_dir):
            pytest.skip(f"There are no tables in {tables_dir}")
        assert_matches_sql(
            discover_queries()[name](session, tables_dir),
            load_expected_sql()[name],
            tables_dir,
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        cases = [
            itemgetter("name", "folder")(item.callspec.params) for item in selected
        ]
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SAMPLES)
@pytest.mark.parametrize("name", load_expected_sql())
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_change_events_round_trip_through_json(spark, tables):
    decoded_df = decode_events(cdc_to_json(spark, tables))
    changes_df = decoded_df.select(
        *TABLE, *LOG_ORDER, "op", "id", *flatten_row_images(), "source_ts_ms"
    )
    assert_matches_sql(changes_df, with_views("FROM logged_events"), tables)


def test_wall_clock_enrichment_emits_on_arrival_and_once_per_user_on_timeout(
    spark, tables
):
    timeout = timedelta(seconds=3)
    emissions_df = enrich_wall_clock(spark, tables, Timing(timeout))
    counts_df = emissions_df.select("user_id", "cause", "address_count")
    assert_matches_sql(counts_df, with_views("FROM arrival_emissions"), tables)
    emitted_at = dict(emissions_df.select("cause", "emitted_at").distinct().collect())
    assert emitted_at["timer"] - timeout == emitted_at["user"] == emitted_at["address"]


def test_bundled_job_publishes_on_wall_clock_timers(spark, tables, tmp_path):
    config_file = (
        resources.files("millrace.plans") / "jobs" / "user_enrichment_wall_clock.yaml"
    )
    short_timeout_yaml = (
        config_file.read_text()
        .replace("seconds: 30", "seconds: 2")
        .replace("5000", "1000")
    )
    (tmp_path / "job.yaml").write_text(
        short_timeout_yaml.replace("timeout_minutes: 1", "timeout_minutes: 0")
    )
    published = user_enrichment_wall_clock_job(
        spark, tables, str(tmp_path / "job.yaml")
    ).collect()

    _, expected = run_sql(with_views("FROM last_arrival_publications"), tables)
    assert_same_rows([row[:5] for row in published], expected)
    for row in published:
        assert (
            row.user_arrived_at + timedelta(seconds=2)
            == row.enriched_at
            <= row.published_at
        )


def test_wall_clock_debounce_emits_last_arrival_per_user(spark, tables):
    debounced_df = debounce_wall_clock(spark, tables, timedelta(milliseconds=100))
    assert debounced_df.filter(F.col("published_at").isNull()).isEmpty()
    assert_matches_sql(
        debounced_df.drop("published_at"), with_views("FROM last_arrivals"), tables
    )
