"""Batch enrichment and debouncing over the full archive, using message timestamps as event time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators import addresses, debounce, enrichment, latest, routing
from millrace.operators.addresses import ADDRESS_DETAILS, USER_DETAILS
from millrace.operators.enrichment import Timing
from millrace.operators.records import MESSAGE_ORDER, POSITION_COLUMNS
from millrace.plans.backfill import backfill
from millrace.queries.workspace import Workspace
from millrace.sources.tables import read_table

FIVE_MINUTES = timedelta(minutes=5)


def enrich(
    spark: SparkSession, tables_dir: str, timing: Timing = Timing()
) -> DataFrame:
    """Emit each user on every message and timeout, with the addresses known at that time."""
    routed_df = _read_entities(spark, tables_dir, *USER_DETAILS, "address_id")
    return enrichment.enrich(routed_df, timing).select(
        "user_id",
        clock.iso_text(F.col("emitted_at")).alias("enriched_at"),
        "cause",
        "user.name",
        "user.email",
        "address_count",
        F.array_join("addresses.address_id", ",", "").alias("address_ids"),
        F.lit(enrichment.ENRICHMENT_TYPE).alias("enrichment_type"),
    )


def annotate_enriched(
    spark: SparkSession, tables_dir: str, timing: Timing = Timing()
) -> DataFrame:
    """Return every emission with its consumer-facing metadata, excluding the address list."""
    emissions_df = enrichment.enrich(
        _read_entities(spark, tables_dir, *USER_DETAILS), timing
    )
    return enrichment.to_enriched_records(emissions_df).drop(
        *MESSAGE_ORDER, "addresses"
    )


def enrich_without_timers(
    spark: SparkSession, tables_dir: str, quiet_period: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Enrich users with timeouts disabled and return the last record of each burst."""
    routed_df = _read_entities(spark, tables_dir, *USER_DETAILS, "address_id")
    return enrichment.enrich(
        routed_df, Timing(timeout=None, quiet=quiet_period), with_ages=True
    ).select(
        "user_id",
        F.col("msg_ts").alias("published_at"),
        "user.name",
        "user.email",
        "address_count",
        F.col("first_address.address_id").alias("first_address_id"),
        F.col("last_address.address_id").alias("last_address_id"),
    )


def timeout_reemit(
    spark: SparkSession, tables_dir: str, timing: Timing = Timing()
) -> DataFrame:
    """Return each timeout emission, counting its addresses that arrived while the timer ran."""
    emissions_df = enrichment.enrich(
        _read_entities(spark, tables_dir, *USER_DETAILS), timing, with_ages=True
    )
    return emissions_df.filter(F.col("cause") == enrichment.TIMER).select(
        "user_id",
        F.col("emitted_at").alias("fired_at"),
        "user.name",
        "user.email",
        "address_count",
        "new_addresses",
    )


def user_enrichment_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the enrichment job's output with full JSON parsing, partitioned by day."""
    workspace = Workspace(spark, "backfill")
    messages_df = read_table(spark, tables_dir, "entity_messages")
    backfilled_df = backfill(
        messages_df, workspace / "enriched-users", workspace / "rejects"
    )
    return summarize_published_records(backfilled_df)


def summarize_published_records(published_df: DataFrame) -> DataFrame:
    """Select the summary columns of enriched records, formatting each address list as a string."""
    addresses_col = addresses.address_list_text(F.col("addresses")).alias("addresses")
    return published_df.select(
        "user_id", "published_at", *USER_DETAILS, "address_count", addresses_col
    )


def collect_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's latest details with their full, ordered address history."""
    return addresses.collect_addresses(
        _read_entities(spark, tables_dir, *USER_DETAILS, *ADDRESS_DETAILS)
    )


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest message for each user, without merging fields from earlier messages."""
    users_df = routing.users(_read_entities(spark, tables_dir, *USER_DETAILS))
    return latest.latest_per_key(users_df, ["user_id"])


def current_address_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version of each address with its user's latest name and email."""
    return addresses.address_book(
        _read_entities(spark, tables_dir, *USER_DETAILS, *ADDRESS_DETAILS)
    )


def orphan_addresses(
    spark: SparkSession, tables_dir: str, retention: timedelta = Timing.retention
) -> DataFrame:
    """Return addresses that enrichment drops because their user is missing, expired or too late."""
    orphans_df = addresses.orphans(
        _read_entities(spark, tables_dir, "address_id"), retention
    )
    return orphans_df.select(
        *POSITION_COLUMNS, "user_id", "address_id", "msg_ts", "reason"
    )


def debounce_latest(
    spark: SparkSession, tables_dir: str, quiet_period: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Debounce user updates, returning each burst's last message, start time and size."""
    users_df = routing.users(_read_entities(spark, tables_dir, *USER_DETAILS))
    debounced_df = debounce.debounce(users_df, "user_id", quiet_period)
    return debounced_df.select(
        "user_id", "published_at", "started_at", "burst_size", *USER_DETAILS
    )


def suppress_unchanged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return user messages that change the name or email, with a per-user version number."""
    users_df = routing.users(_read_entities(spark, tables_dir, *USER_DETAILS))
    versions_df = debounce.suppress_unchanged(users_df, "user_id", USER_DETAILS)
    return versions_df.select("user_id", "version_no", "msg_ts", *USER_DETAILS)


def _read_entities(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return routing.entities(read_table(spark, tables_dir, "entity_messages"), fields)
