"""Run the enrichment job as a batch backfill over archived messages."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.enrichment import Timing, enrich, to_enriched_records
from millrace.operators.records import ENTITY_FIELDS, MESSAGE_ORDER, POSITION_COLUMNS
from millrace.operators.rejects import REJECT_REASON, accepted, rejected
from millrace.operators.routing import ROUTE, route_messages
from millrace.sinks.folders import overwrite_date_partitions
from millrace.storage import Scratch

# Matches the streaming job's timing configuration.
JOB_TIMING = Timing(quiet=timedelta(minutes=1))


def backfill(
    messages: DataFrame,
    output_path: str,
    rejects_path: str,
    timing: Timing = JOB_TIMING,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Write enriched users and rejected messages, and return the enriched users.

    Users are partitioned by publication date and rejects by message date. A rerun overwrites the
    entire output. Given an inclusive ``date_range``, it overwrites exactly those partitions and
    reads only the messages that can affect them.
    """
    if date_range:
        first_day, last_day = (clock.instant(str(day)) for day in date_range)
        msg_ts = F.col("msg_ts")
        messages = messages.filter(
            (msg_ts >= first_day - timing.memory) & (msg_ts < last_day + timedelta(1))
        )
    # Read and parse the messages once. After that, only rejects need the raw payload.
    reject_payload = F.when(F.col(REJECT_REASON).isNotNull(), F.col("msg_value"))
    parsed = route_messages(messages, ENTITY_FIELDS).withColumn(
        "msg_value", reject_payload
    )
    with Scratch(messages.sparkSession, "parsed") as scratch:
        flagged = scratch.store(parsed)
        day = F.to_date("msg_ts")
        rejects = rejected(flagged).select(
            *messages.columns, REJECT_REASON, day.alias("msg_day")
        )
        overwrite_date_partitions(rejects, rejects_path, "msg_day", date_range)

        routed = accepted(flagged).select(*MESSAGE_ORDER, ROUTE, *ENTITY_FIELDS)
        enriched = (
            to_enriched_records(enrich(routed, timing))
            .withColumn("published_day", day)
            .withColumnRenamed("msg_ts", "published_at")
            .drop(*POSITION_COLUMNS)
        )
        return overwrite_date_partitions(
            enriched, output_path, "published_day", date_range
        )
