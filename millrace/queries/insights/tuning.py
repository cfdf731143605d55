"""Reports for tuning the timeout, retention, quiet period and routing rule."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import clock
from millrace.insights import learning, tuning
from millrace.operators.enrichment import Timing
from millrace.operators.records import extract_fields
from millrace.operators.routing import entities
from millrace.sources.tables import read_table

TRAIN_BEFORE = "2025-03-24"


def state_ttl(
    spark: SparkSession, tables_dir: str, retention: timedelta = Timing.retention
) -> DataFrame:
    """Count the users and addresses in enrichment state at ten-minute intervals."""
    return tuning.state_size(
        entities(_read_messages(spark, tables_dir)), retention, timedelta(minutes=10)
    )


def debounce_gap_sweep(
    spark: SparkSession, tables_dir: str, gap_minutes: Sequence[int] = (1, 2, 5, 15, 60)
) -> DataFrame:
    """Compare quiet periods by records suppressed, added latency and users that are rarely idle."""
    return tuning.gap_sweep(
        extract_fields(_read_messages(spark, tables_dir), ["user_id"]), gap_minutes
    )


def retention_sweep(
    spark: SparkSession,
    tables_dir: str,
    retention_minutes: Sequence[int] = (5, 15, 60, 240, 1440),
) -> DataFrame:
    """Compare retention periods by the fraction of addresses that would be joined to their user."""
    return tuning.retention_sweep(
        entities(_read_messages(spark, tables_dir)), retention_minutes
    )


def lateness_sweep(
    spark: SparkSession,
    tables_dir: str,
    lateness_seconds: Sequence[int] = (0, 60, 600, 3600, 86_400, 604_800),
) -> DataFrame:
    """Count the messages that would exceed each candidate value of a job's ``lateness_seconds``."""
    return tuning.lateness_sweep(_read_messages(spark, tables_dir), lateness_seconds)


def approx_address_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate per-channel percentiles of the time until a user's next address arrives."""
    return tuning.address_waits(
        entities(_read_messages(spark, tables_dir), ["channel"]), Timing.retention
    )


def learn_debounce_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate a debounce quiet period for each topic from its traffic."""
    return learning.learn_quiet_period(
        extract_fields(_read_messages(spark, tables_dir), ["user_id"])
    )


def learn_entity_router(
    spark: SparkSession, tables_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict each message's entity type, training on field names of messages that declare one."""
    return learning.learn_router(
        _read_messages(spark, tables_dir), clock.instant(train_before)
    )


def learn_address_arrival(
    spark: SparkSession, tables_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Score post-training user messages by the probability of an address within the timeout."""
    routed_df = entities(_read_messages(spark, tables_dir), ["channel"])
    return learning.learn_address_arrival(
        routed_df, Timing.timeout, clock.instant(train_before)
    )


def _read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entity_messages")
