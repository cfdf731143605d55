"""Join users and addresses with unbounded retention, and find addresses orphaned by expiry."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import as_of_join, lookup_join
from millrace.operators.latest import latest_per_key
from millrace.operators.records import MESSAGE_ORDER
from millrace.operators.reuse import repartition_for_reuse
from millrace.operators.routing import ROUTE, is_address, is_user
from millrace.operators.running import (
    highest,
    min_following,
    with_running_aggregates,
    time_block,
)

USER_DETAILS = ("name", "email")
ADDRESS_DETAILS = ("address_id", "street", "city")


def address_text(address: Column) -> Column:
    """Format an address as ``address_id|street|city``, with nulls as empty strings."""
    return F.array_join(F.array(*(address[name] for name in ADDRESS_DETAILS)), "|", "")


def address_list_text(addresses: Column) -> Column:
    """Format an array of addresses as semicolon-delimited ``address_text`` values."""
    return F.array_join(F.transform(addresses, address_text), ";")


def collect_addresses(routed: DataFrame) -> DataFrame:
    """Return each user's latest details, address count and full address history as text.

    Addresses are sorted and concatenated per time block first, so the final per-user aggregation
    only has to combine pre-aggregated parts of its output row.
    """
    sortable_address = F.struct(
        *MESSAGE_ORDER, address_text(F.struct(*ADDRESS_DETAILS)).alias("text")
    )
    sorted_addresses = F.sort_array(
        F.collect_list(F.when(is_address(), sortable_address))
    )
    block_aggregates = routed.groupBy("user_id", time_block().alias("block")).agg(
        F.max(F.when(is_user(), F.struct(*MESSAGE_ORDER, *USER_DETAILS))).alias("user"),
        F.count_if(is_address()).alias("size"),
        F.array_join(sorted_addresses["text"], ";").alias("text"),
    )
    block_text = F.when(F.col("size") > 0, F.struct("block", "text"))
    return (
        block_aggregates.withColumn(
            "user_blocks", F.count("user").over(Window.partitionBy("user_id"))
        )
        .filter(F.col("user_blocks") > 0)
        .groupBy("user_id")
        .agg(
            *(F.max("user")[name].alias(name) for name in USER_DETAILS),
            F.sum("size").cast("int").alias("address_count"),
            F.array_join(F.sort_array(F.collect_list(block_text))["text"], ";").alias(
                "addresses"
            ),
        )
    )


def address_book(routed: DataFrame) -> DataFrame:
    """Return the latest version of each address that has an id, joined to its user's latest details."""
    dedup_key = F.when(is_user(), "").otherwise(F.col("address_id"))
    versions = routed.withColumn("entry", dedup_key).filter(F.col("entry").isNotNull())
    latest_versions = latest_per_key(
        versions, ["user_id", "entry", ROUTE], message_count=F.count("*")
    )
    latest_versions = repartition_for_reuse(latest_versions, ["user_id", "entry"])
    owners = latest_versions.filter(is_user()).select(
        "user_id", F.struct(*USER_DETAILS).alias("owner")
    )
    return lookup_join(
        latest_versions.filter(is_address()), owners, ["user_id"]
    ).select(
        "user_id",
        *ADDRESS_DETAILS,
        F.col("msg_ts").alias("updated_at"),
        "message_count",
        F.col("owner").isNotNull().alias("has_user"),
        "owner.*",
    )


def with_nearest_users(routed: DataFrame) -> DataFrame:
    """Return address records with the timestamps of the nearest user messages for the same key.

    ``user_before`` is the latest user timestamp at or before the address's ``msg_ts``, and
    ``user_after`` is the earliest one after it.
    """
    user_ts = F.when(is_user(), F.col("msg_ts"))
    with_user_ts = with_running_aggregates(
        routed.withColumn("_is_address", is_address()),
        ["user_id"],
        ["msg_ts", "_is_address"],
        time_block(),
        user_before=highest(user_ts),
        user_after=min_following(user_ts),
    )
    return with_user_ts.filter("_is_address").drop("_is_address", ROUTE)


def attachment_status(retention: timedelta) -> Column:
    """Classify an address from ``with_nearest_users`` by join outcome: ``at_once``, ``later`` or ``lost``."""
    return (
        F.when(F.col("msg_ts") - F.col("user_before") < retention, "at_once")
        .when(F.col("user_after") - F.col("msg_ts") < retention, "later")
        .otherwise("lost")
    )


def orphans(routed: DataFrame, retention: timedelta) -> DataFrame:
    """Return addresses with no matching user within the retention period, each with a ``reason``."""
    reason = (
        F.when(F.col("user_before").isNotNull(), "user_expired")
        .when(F.col("user_after").isNotNull(), "user_too_late")
        .otherwise("no_user")
    )
    unmatched = with_nearest_users(routed).filter(
        attachment_status(retention) == "lost"
    )
    return unmatched.withColumn("reason", reason).drop("user_before", "user_after")


def with_profile(df: DataFrame, routed: DataFrame, key: str) -> DataFrame:
    """Join each row to the latest user and address for its ``key`` as of its ``msg_ts``."""
    updates = routed.select(
        F.col("user_id").alias(key),
        "msg_ts",
        F.when(is_user(), F.struct(*MESSAGE_ORDER, *USER_DETAILS)).alias("_user"),
        F.when(is_address(), F.struct(*MESSAGE_ORDER, *ADDRESS_DETAILS)).alias(
            "_address"
        ),
    )
    joined = as_of_join(
        df,
        updates,
        key,
        _owner=highest(F.col("_user")),
        _home=highest(F.col("_address")),
    )
    return joined.select(
        *df.columns,
        *(F.col("_owner")[name].alias(name) for name in USER_DETAILS),
        *(F.col("_home")[name].alias(name) for name in ADDRESS_DETAILS),
    )
