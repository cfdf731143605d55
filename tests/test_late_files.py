"""Test that event-time queries read source files directly and handle very late data correctly."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from millrace.queries.catalog import discover_queries
from millrace.queries.expected import load_expected_sql
from millrace.session import scoped_settings
from tests.builders import StreamInputFolder, random_messages
from tests.compare import assert_matches_sql

ONE_FILE_PER_BATCH = {
    "spark.sql.files.maxPartitionBytes": 2048,
    "spark.sql.shuffle.partitions": 2,
}


def to_order_message(row):
    key = json.loads(row[5])["user_id"]
    return (
        *row[:5],
        json.dumps({"order_id": key, "customer_id": key, "status": f"s{row[2]}"}),
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_enrich",
        "stream_missing_address_alerts",
        "stream_orders_with_address",
        "stream_debounce_orders",
    ],
)
def test_out_of_order_files_produce_complete_result(spark, tmp_path, name):
    entities = random_messages(seed=3, size=210, span=60_000)
    orders = [
        to_order_message(row) for row in random_messages(seed=4, size=210, span=60_000)
    ]
    for table, rows in [("entity_messages", entities), ("order_messages", orders)]:
        inbox = StreamInputFolder(spark, tmp_path / f"{table}.parquet")
        for file_index in range(3):
            inbox.add(*rows[file_index::3])
    StreamInputFolder(spark, tmp_path / "change_messages.parquet").add()

    with scoped_settings(spark, ONE_FILE_PER_BATCH):
        result_df = discover_queries()[name](spark, str(tmp_path))
    assert_matches_sql(result_df, load_expected_sql()[name], str(tmp_path))

    workspace = Path(urlparse(result_df.inputFiles()[0]).path).parents[2]
    batch_logs = workspace.glob("checkpoint/stream/sources/*/[0-9]*")
    assert sum(str(tmp_path) in batch_log.read_text() for batch_log in batch_logs) >= 3
