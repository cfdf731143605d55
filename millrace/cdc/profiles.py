"""Maintain a user profile table from a user change stream and an address stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.cdc.log import LOG_ORDER, USER_COLUMNS, new_values
from millrace.functions.casts import cast_long
from millrace.operators.addresses import ADDRESS_DETAILS, address_text
from millrace.operators.joins import broadcast_if_small
from millrace.operators.records import MESSAGE_ORDER
from millrace.sinks.fan_out import cached
from millrace.sinks.keyed_table import DELETED, KeyedTable
from millrace.streaming.runner import StreamSettings, run_batches

VERSION_COLUMN = "as_of_batch"


def maintain_profiles(
    snapshot: DataFrame,
    later_changes: DataFrame,
    addresses: DataFrame,
    path: str,
    settings: StreamSettings,
) -> KeyedTable:
    """Load the snapshot once, then upsert the ids affected by each micro-batch of either stream.

    Streaming state holds the latest change in log order and all addresses for every id seen.
    Addresses can therefore arrive before their user and survive its deletion, and delivery order
    does not matter. An id with no change keeps its stored name and email.
    """
    table = KeyedTable(snapshot.sparkSession, path, ["id"], [VERSION_COLUMN], DELETED)
    snapshot_marker = settings.folder(snapshot.sparkSession, "snapshot-loaded")
    if not snapshot_marker.exists():
        empty_addresses = F.array().cast("array<string>").alias("addresses")
        users = snapshot.select(
            "id", F.struct(*USER_COLUMNS).alias("user"), empty_addresses
        )
        table.upsert(_build_profiles(users, -1))
        snapshot_marker.write_text(path)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            unchanged_ids = broadcast_if_small(
                batch.filter(F.col("change").isNull()).select("id")
            )
            existing = table.read(among=unchanged_ids).select(
                "id", F.struct(*USER_COLUMNS).alias("user")
            )
            joined = batch.join(existing, "id", "left")
            users = joined.withColumn("user", F.coalesce("change.user", "user"))
            table.upsert(_build_profiles(users, batch_id))

    run_batches(
        _aggregate_user_state(later_changes, addresses),
        upsert_batch,
        settings,
        "update",
    )
    return table


def _aggregate_user_state(changes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each id's latest ``change`` (``user`` is null for a delete) and its ``addresses``."""
    user_id = cast_long(F.col("user_id"))
    text = address_text(F.struct(*ADDRESS_DETAILS)).alias("text")
    user_addresses = addresses.filter(user_id.cast("string") == F.col("user_id"))
    user_addresses = user_addresses.select(
        user_id.alias("id"), F.struct(*MESSAGE_ORDER, text).alias("address")
    )
    user_changes = changes.select(
        "id", F.struct(*LOG_ORDER, new_values().alias("user")).alias("change")
    )
    sorted_addresses = F.sort_array(F.collect_list("address"))["text"]
    by_id = user_changes.unionByName(user_addresses, allowMissingColumns=True).groupBy(
        "id"
    )
    return by_id.agg(
        F.max("change").alias("change"), sorted_addresses.alias("addresses")
    )


def _build_profiles(users: DataFrame, version: int) -> DataFrame:
    is_absent = F.col("user").isNull()
    return users.select(
        "id",
        "user.*",
        F.size("addresses").alias("address_count"),
        F.when(~is_absent, F.array_join("addresses", ";")).alias("addresses"),
        F.lit(version).cast("long").alias(VERSION_COLUMN),
        is_absent.alias(DELETED),
    )
