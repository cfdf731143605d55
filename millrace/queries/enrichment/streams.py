"""Streaming enrichment and debouncing queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import routing
from millrace.operators.addresses import USER_DETAILS, address_list_text
from millrace.operators.enrichment import Timing
from millrace.operators.latest import latest_per_key
from millrace.plans.backfill import JOB_TIMING
from millrace.plans.config import bundled_config, load_config
from millrace.plans.job import Job, Mode
from millrace.queries.enrichment.batch import summarize_published_records
from millrace.queries.workspace import Workspace, texts
from millrace.sinks import Sink
from millrace.sources.feeds import FeedFactory, table_feed
from millrace.sources.tables import stream_table, table_path
from millrace.streaming.clocks import LATENESS, RecordClock, WallClock
from millrace.streaming.debounce import debounce_on_wall_clock, stop_when_drained
from millrace.streaming.enrichment import alert_stream, enrichment_stream
from millrace.streaming.timed import stop_when_idle

EMISSION_SCHEMA = (
    "user_id string, emitted_at timestamp_ntz, cause string, name string, email string, "
    "address_count int, last_address_id string"
)
PUBLISHED_SCHEMA = (
    "user_id string, name string, email string, address_count int, enriched_at string, "
    "addresses array<struct<address_id: string, street: string, city: string>>"
)

_TICK = timedelta(seconds=1)


def user_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ``user_enrichment`` job and summarise the JSON records that it published."""
    workspace = Workspace(spark, "user-enrichment")
    workspace.run_job("user_enrichment", table_path(tables_dir, "entity_messages"))
    published_df = workspace.results(PUBLISHED_SCHEMA, "enriched-users", "json")
    published_at = F.col("enriched_at").cast("timestamp_ntz") + JOB_TIMING.quiet
    return summarize_published_records(
        published_df.withColumn("published_at", published_at)
    )


def user_enrichment_wall_clock_job(
    spark: SparkSession, tables_dir: str, config_file: str | None = None
) -> DataFrame:
    """Run the enrichment job in processing time until idle and return each user's latest record.

    The timeout, retention and quiet period come from ``config_file``, by default the bundled
    ``user_enrichment_wall_clock``. Blocks until at least the timeout and quiet period have elapsed.
    """
    workspace = Workspace(spark, "live-enrichment")
    paths = {
        "input": table_path(tables_dir, "entity_messages"),
        "output": workspace.folder,
    }
    if config_file:
        config = load_config(config_file, **paths)
    else:
        config = bundled_config("user_enrichment_wall_clock", **paths)
    stop_when_idle(Job(spark, config).run(Mode.CONTINUOUS))

    timestamp_columns = ["user_arrived_at", "enriched_at", "published_at"]
    schema = f"{PUBLISHED_SCHEMA}, {texts('user_arrived_at', 'published_at')}"
    summaries_df = workspace.results(schema, "enriched-users", "json").select(
        "user_id",
        *USER_DETAILS,
        "address_count",
        address_list_text(F.col("addresses")).alias("addresses"),
        *(F.col(name).cast("timestamp_ntz") for name in timestamp_columns),
    )
    return latest_per_key(summaries_df, ["user_id"], ["enriched_at"])


def stream_enrich(
    spark: SparkSession,
    tables_dir: str,
    lateness: timedelta = LATENESS,
    feed_factory: FeedFactory = table_feed,
) -> DataFrame:
    """Enrich the message stream, emitting on every message and timeout.

    Output is append-only unless a message exceeds the allowed ``lateness``, in which case the
    affected output batches are overwritten.
    """
    workspace = Workspace(spark, "emissions")
    feed = feed_factory(spark, tables_dir, "entity_messages")
    routed_df = routing.entities(feed.stream, [*USER_DETAILS, "address_id"])
    consumer = enrichment_stream(
        spark,
        _emission_sink(workspace),
        workspace.settings,
        RecordClock(lateness, revise=True),
    )
    for is_last in feed.deliveries():
        consumer.run(routed_df, final=is_last)
    return workspace.results(EMISSION_SCHEMA)


def stream_missing_address_alerts(
    spark: SparkSession,
    tables_dir: str,
    lateness: timedelta = LATENESS,
    feed_factory: FeedFactory = table_feed,
) -> DataFrame:
    """Stream the messages and emit an alert when a user's timeout fires with no unexpired address.

    Alerts already written are revised if a message exceeds the allowed ``lateness``.
    """
    workspace = Workspace(spark, "alerts")
    feed = feed_factory(spark, tables_dir, "entity_messages")
    routed_df = routing.entities(feed.stream)
    sink = workspace.selecting(
        "user_id", F.col("msg_ts").alias("alert_at"), "user_count"
    )
    consumer = alert_stream(spark, sink, workspace.settings, lateness, revise=True)
    for is_last in feed.deliveries():
        consumer.run(routed_df, final=is_last)
    return workspace.results(
        "user_id string, alert_at timestamp_ntz, user_count bigint"
    )


def enrich_wall_clock(
    spark: SparkSession, tables_dir: str, timing: Timing = Timing()
) -> DataFrame:
    """Enrich the message stream in processing time until the last timeout has fired.

    This takes at least as long as the timeout.
    """
    workspace = Workspace(spark, "live-emissions")
    messages_df = stream_table(spark, tables_dir, "entity_messages")
    routed_df = routing.entities(messages_df, [*USER_DETAILS, "address_id"])
    sink = _emission_sink(workspace)
    consumer = enrichment_stream(
        spark, sink, workspace.every(_TICK), WallClock(), timing
    )
    stop_when_idle(consumer.run(routed_df))
    return workspace.results(EMISSION_SCHEMA)


def debounce_wall_clock(
    spark: SparkSession, tables_dir: str, quiet_period: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Emit each user's last received message after ``quiet_period`` elapses in processing time."""
    workspace = Workspace(spark, "live-bursts")
    messages_df = stream_table(spark, tables_dir, "entity_messages")
    users_df = routing.users(routing.entities(messages_df, USER_DETAILS))
    query = debounce_on_wall_clock(
        users_df, "user_id", quiet_period, workspace.sink, workspace.every(_TICK)
    )
    stop_when_drained(query)
    return workspace.results(
        "user_id string, published_at timestamp_ntz, burst_size bigint, name string, email string"
    )


def _emission_sink(workspace: Workspace) -> Sink:
    last_address_id = F.col("last_address.address_id").alias("last_address_id")
    detail_columns = ("user.name", "user.email", "address_count", last_address_id)
    return workspace.selecting("user_id", "emitted_at", "cause", *detail_columns)
