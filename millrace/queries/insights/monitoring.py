"""Payload profiling and traffic monitoring queries for topics."""

from pyspark.sql import DataFrame, SparkSession

from millrace.cdc.events import decode_events
from millrace.insights import payloads, traffic
from millrace.operators.records import POSITION_COLUMNS, extract_fields
from millrace.sources.tables import read_table


def payload_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile payload fields, their JSON types and first-seen times to detect schema drift."""
    messages_df = read_table(spark, tables_dir, "entity_messages").unionByName(
        read_table(spark, tables_dir, "order_messages")
    )
    return payloads.schema_profile(messages_df)


def extraction_mode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values of each field that differ between lenient extraction and JSON parsing."""
    return payloads.compare_extraction(read_table(spark, tables_dir, "entity_messages"))


def payload_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each payload's event time in UTC and its lag relative to the message timestamp."""
    parsed_df = extract_fields(
        read_table(spark, tables_dir, "entity_messages"), ["timestamp"]
    )
    event_time_df = payloads.with_event_time(parsed_df)
    return event_time_df.select(
        *POSITION_COLUMNS, "time_format", "event_ts", "lag_micros"
    )


def topic_partition_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sizes, offset gaps and late messages per partition, for tuning allowed lateness."""
    return traffic.partition_health(read_table(spark, tables_dir, "entity_messages"))


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct users per day and trailing week, for sizing keyed state."""
    parsed_df = extract_fields(
        read_table(spark, tables_dir, "entity_messages"), ["user_id"]
    )
    return traffic.active_users(parsed_df)


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find user IDs that account for roughly 1% or more of a topic's messages."""
    parsed_df = extract_fields(
        read_table(spark, tables_dir, "entity_messages"), ["user_id"]
    )
    return traffic.hot_keys(parsed_df)


def approx_capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily percentiles of CDC lag, the delay between a change and its publication."""
    return traffic.capture_lag(
        decode_events(read_table(spark, tables_dir, "change_messages"), ())
    )
