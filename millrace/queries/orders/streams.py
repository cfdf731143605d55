"""Streaming jobs that process orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.orders import filter_referenced_customers, with_customer
from millrace.operators.records import (
    MESSAGE_ORDER,
    ORDER_FIELDS,
    POSITION_COLUMNS,
    extract_fields,
)
from millrace.operators.routing import entities
from millrace.queries.workspace import POSITION_SCHEMA, Workspace, texts
from millrace.sinks.fan_out import cached, split_rejects
from millrace.sinks.folders import folder_sink
from millrace.sources.feeds import FeedFactory, table_feed, zip_feeds
from millrace.sources.tables import read_table, stream_table, table_path
from millrace.streaming.clocks import LATENESS
from millrace.streaming.debounce import debounce_on_record_clock
from millrace.streaming.enrichment import (
    order_address_stream,
    union_orders_and_addresses,
)
from millrace.streaming.runner import run_stream


def order_processing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ``order_processing`` job and return the orders that it published."""
    workspace = Workspace(spark, "order-processing")
    workspace.run_job("order_processing", table_path(tables_dir, "order_messages"))
    schema = f"{POSITION_SCHEMA}, {texts(*ORDER_FIELDS, 'processed_time')}"
    return workspace.results(schema, "processed-orders", "json")


def stream_debounce_orders(
    spark: SparkSession,
    tables_dir: str,
    key: str = "order_id",
    quiet_period: timedelta = timedelta(minutes=5),
    lateness: timedelta = LATENESS,
    feed_factory: FeedFactory = table_feed,
) -> DataFrame:
    """Stream orders and emit the latest message per ``key`` after ``quiet_period`` of inactivity.

    Output already written is revised if a message exceeds the allowed ``lateness``.
    """
    workspace = Workspace(spark, "settled-orders")
    feed = feed_factory(spark, tables_dir, "order_messages")
    detail_columns = [name for name in ("status", "quantity", "price") if name != key]
    orders_df = _parse_orders(feed.stream, key, *detail_columns)
    sink = split_rejects(workspace.sink, folder_sink(workspace / "rejects"))
    for is_last in feed.deliveries():
        debounce_on_record_clock(
            orders_df,
            key,
            quiet_period,
            lateness,
            sink,
            workspace.settings,
            is_last,
            revise=True,
        )
    return workspace.results(
        f"{texts(key)}, published_at timestamp_ntz, {texts(*detail_columns)}, burst_size bigint"
    )


def stream_order_customer_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join streamed orders to the users table and flag orders with no matching customer."""
    workspace = Workspace(spark, "customer-orders")
    users_df = read_table(spark, tables_dir, "users_snapshot")
    orders_df = _parse_orders(
        stream_table(spark, tables_dir, "order_messages"), "order_id", "customer_id"
    )

    def enrich_and_write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            workspace.sink(
                with_customer(
                    batch_df, filter_referenced_customers(batch_df, users_df)
                ),
                batch_label,
            )

    run_stream(orders_df, enrich_and_write_batch, workspace.settings)
    return workspace.results(with_customer(orders_df, users_df).schema).drop("msg_ts")


def stream_orders_with_address(
    spark: SparkSession,
    tables_dir: str,
    lateness: timedelta = LATENESS,
    feed_factory: FeedFactory = table_feed,
) -> DataFrame:
    """Stream both topics and join each order to its customer's addresses from the preceding hour.

    Orders already written are revised if a message exceeds the allowed ``lateness``.
    """
    workspace = Workspace(spark, "addressed-orders")
    order_feed = feed_factory(spark, tables_dir, "order_messages")
    customer_feed = feed_factory(spark, tables_dir, "entity_messages")
    combined_df = union_orders_and_addresses(
        _parse_orders(order_feed.stream, "order_id", "customer_id"),
        entities(customer_feed.stream, ["address_id", "city"]),
    )
    address_columns = ("last_address.address_id", "last_address.city")
    sink = workspace.selecting(
        *POSITION_COLUMNS, "order_id", "customer_id", "live_addresses", *address_columns
    )
    consumer = order_address_stream(
        spark, sink, workspace.settings, lateness, revise=True
    )
    for is_last in zip_feeds(order_feed, customer_feed):
        consumer.run(combined_df, final=is_last)
    return workspace.results(
        f"{POSITION_SCHEMA}, {texts('order_id', 'customer_id')}, "
        f"live_addresses bigint, {texts('address_id', 'city')}"
    )


def _parse_orders(messages_df: DataFrame, *fields: str) -> DataFrame:
    return extract_fields(messages_df, fields).select(*MESSAGE_ORDER, *fields)
