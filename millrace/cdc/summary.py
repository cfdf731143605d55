"""Incrementally maintain an aggregate from CDC changes without rescanning the source table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.cdc.log import CREATE, DELETE, LOG_ORDER
from millrace.functions.emails import email_domain
from millrace.sinks.fan_out import cached
from millrace.sinks.keyed_table import DELETED, KeyedTable
from millrace.streaming.runner import StreamSettings, run_batches


def domain_count_deltas(changes: DataFrame) -> DataFrame:
    """Return count deltas for each change: -1 for the old email domain and +1 for the new one."""
    deltas = [
        F.struct(
            email_domain(F.col(email_col)).alias("email_domain"),
            F.when(F.col("op") != excluded_op, delta).cast("long").alias("user_count"),
        )
        for email_col, excluded_op, delta in [
            ("old_email", CREATE, -1),
            ("new_email", DELETE, 1),
        ]
    ]
    return changes.select(F.inline(F.array(*deltas))).dropna(subset="user_count")


def maintain_domain_counts(
    snapshot: DataFrame, changes: DataFrame, path: str, settings: StreamSettings
) -> KeyedTable:
    """Store ``user_count`` per email domain and update it from a stream of post-snapshot changes.

    The streaming state holds the sum of the deduplicated changes. Each stored count is that sum
    plus the domain's ``snapshot_count``, so replaying a batch is idempotent. Domains with a zero
    count are tombstoned and hidden from the returned table.
    """
    table_args = snapshot.sparkSession, path, ["email_domain"], ["as_of_batch"]
    domains = snapshot.groupBy(email_domain(F.col("email")).alias("email_domain"))
    initial = _build_count_rows(
        domains.agg(F.count("*").alias("snapshot_count"), F.lit(0).alias("net")), -1
    )
    table = KeyedTable(*table_args).create(initial.schema)
    if table.read().isEmpty():
        table.upsert(initial)

    def upsert_counts(totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            existing = table.read(among=totals).select("email_domain", "snapshot_count")
            table.upsert(
                _build_count_rows(
                    totals.join(existing, "email_domain", "left"), batch_id
                )
            )

    email_changes = changes.select(*LOG_ORDER, "op", "old_email", "new_email")
    deltas = domain_count_deltas(email_changes.dropDuplicates(list(LOG_ORDER)))
    totals = deltas.groupBy("email_domain").agg(F.sum("user_count").alias("net"))
    run_batches(totals, upsert_counts, settings, "update")
    return KeyedTable(*table_args, tombstone=DELETED)


def _build_count_rows(domains: DataFrame, batch_id: int) -> DataFrame:
    """Build rows to upsert from each domain's ``snapshot_count`` and subsequent ``net`` change."""
    user_count = F.coalesce("snapshot_count", F.lit(0)) + F.col("net")
    return domains.select(
        "email_domain",
        user_count.alias("user_count"),
        "snapshot_count",
        F.lit(batch_id).cast("long").alias("as_of_batch"),
        (user_count == 0).alias(DELETED),
    )
