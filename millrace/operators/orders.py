"""Transformations for parsed order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.casts import cast_decimal, cast_int, cast_long
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.latest import latest_per_key
from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.validation import ValidationRule

# Validation rules an order must pass to continue downstream.
ORDER_RULES = (
    ValidationRule("order_id", required=True, min_length=3),
    ValidationRule("price", required=True, min_value=0),
)


def aggregate_status_totals(valid_orders: DataFrame) -> DataFrame:
    """Aggregate orders by day and status.

    Each order is counted once, on the day it was first seen, using its latest values.
    """
    typed_orders = valid_orders.select(
        *MESSAGE_ORDER,
        "order_id",
        F.coalesce("status", F.lit("unknown")).alias("status"),
        cast_int(F.col("quantity")).alias("quantity"),
        cast_decimal(F.col("price")).alias("price"),
    )
    return (
        latest_per_key(typed_orders, ["order_id"], order_day=F.to_date(F.min("msg_ts")))
        .groupBy("order_day", "status")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("quantity").isNull()).alias("bad_quantities"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            F.zeroifnull(F.sum(F.col("quantity") * F.col("price"))).alias("amount"),
        )
    )


def filter_referenced_customers(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the users that ``orders`` may reference, so a small batch need not shuffle all users."""
    customer_ids = orders.select(cast_long(F.col("customer_id")).alias("id")).distinct()
    return users.join(broadcast_if_small(customer_ids), "id", "left_semi")


def with_customer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``match_status`` and user details, joining ``customer_id`` to the user id as a string."""
    customers = users.select(
        F.col("id").cast("string").alias("customer_id"),
        F.struct("name", "email").alias("_user"),
    )
    match_status = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("_user").isNull(), "unknown")
        .otherwise("found")
    )
    joined = lookup_join(orders, customers, ["customer_id"])
    return joined.select(*orders.columns, match_status.alias("match_status"), "_user.*")
