"""Batch reports over the full order archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.insights.payloads import typed_readings
from millrace.operators.addresses import ADDRESS_DETAILS, USER_DETAILS, with_profile
from millrace.operators.orders import ORDER_RULES, aggregate_status_totals
from millrace.operators.records import (
    MESSAGE_ORDER,
    ORDER_FIELDS,
    POSITION_COLUMNS,
    extract_fields,
    with_formatted_timestamp,
)
from millrace.operators.rejects import REJECT_REASON, accepted
from millrace.operators.routing import entities
from millrace.operators.validation import ValidationRule, validate, find_violations
from millrace.sinks.folders import write_partitioned
from millrace.sources.tables import read_table
from millrace.storage import work_folder


def json_parser(
    spark: SparkSession, tables_dir: str, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Extract the given fields from each order message as strings."""
    return _read_orders(spark, tables_dir, *fields)


def timestamp_enricher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a processing timestamp to each order, using the message time to simulate a live job."""
    return with_formatted_timestamp(
        _read_orders(spark, tables_dir, "order_id"), time=F.col("msg_ts")
    ).drop("msg_ts")


def cast_fields(
    spark: SparkSession, tables_dir: str, fields: Sequence[str] = ("quantity", "price")
) -> DataFrame:
    """Cast each order's loosely typed fields to string, integer and double."""
    typed_df = typed_readings(_read_orders(spark, tables_dir, *fields), fields)
    return typed_df.select(
        *POSITION_COLUMNS, "field_name", "as_text", "as_int", "as_double"
    )


def data_validator(
    spark: SparkSession, tables_dir: str, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Write valid and invalid orders to separate partitions and return the rule violations."""
    fields = dict.fromkeys([*ORDER_FIELDS, *(rule.field for rule in rules)])
    validation_status = F.when(F.col(REJECT_REASON).isNull(), "valid").otherwise(
        "invalid"
    )
    validated_df = validate(_read_orders(spark, tables_dir, *fields), rules).withColumn(
        "verdict", validation_status
    )
    written_df = write_partitioned(
        validated_df, work_folder(spark, "checked-orders"), "verdict"
    )
    violations_df = find_violations(
        written_df.filter(F.col("verdict") == "invalid"), rules
    )
    return violations_df.select(
        *POSITION_COLUMNS, "field_name", "rule_name", "field_value"
    )


def order_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate orders, units and amounts by day and status from each order's last valid message."""
    orders_df = _read_orders(
        spark, tables_dir, "order_id", "quantity", "price", "status"
    )
    return aggregate_status_totals(accepted(validate(orders_df, ORDER_RULES)))


def orders_with_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each order message to its customer's name and address as of the message time."""
    routed_df = entities(
        read_table(spark, tables_dir, "entity_messages"), USER_DETAILS + ADDRESS_DETAILS
    )
    orders_df = _read_orders(spark, tables_dir, "order_id", "customer_id")
    return with_profile(orders_df, routed_df, "customer_id").drop("msg_ts")


def _read_orders(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    parsed_df = extract_fields(read_table(spark, tables_dir, "order_messages"), fields)
    return parsed_df.select(*MESSAGE_ORDER, *fields)
