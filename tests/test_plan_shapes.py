"""Test physical plan properties that affect performance on large inputs."""

import re

import pytest

from millrace.queries.catalog import discover_queries
from millrace.session import scoped_settings
from tests.plans import executed_plan


def get_query_plan(spark, tables, name):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with scoped_settings(spark, settings):
        return executed_plan(discover_queries()[name](spark, tables))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("extract_fields", 1, 0),
        ("enrich", 1, 1),
        ("enrich_without_timers", 1, 1),
        ("timeout_reemit", 1, 1),
        ("debounce_latest", 1, 2),
        ("orphan_addresses", 1, 3),
        ("current_address_book", 1, 5),
        ("orders_with_customer_profile", 2, 3),
        ("cdc_table_as_of", 2, 1),
        ("payload_schema_profile", 2, 5),
    ],
)
def test_each_table_is_scanned_and_parsed_once(spark, tables, name, scans, shuffles):
    plan = get_query_plan(spark, tables, name)
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert not re.search("Filter .*from_json|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name", ["timeout_reemit", "enrich_without_timers", "annotate_enriched"]
)
def test_unused_address_list_aggregation_is_pruned(spark, tables, name):
    assert "collect_list" not in get_query_plan(spark, tables, name)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tables):
    assert "EqualTo(source_table,users)" in get_query_plan(
        spark, tables, "cdc_net_changes"
    )
    assert "In(topic" in get_query_plan(spark, tables, "union_topics")
    assert "msg_value" not in get_query_plan(spark, tables, "topic_partition_health")
    assert "msg_value" not in get_query_plan(spark, tables, "consumer_backlog")
