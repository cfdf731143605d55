"""Streaming enrichment, missing-address alerts and order address lookups."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.enrichment import (
    Timing,
    enrich,
    look_up_addresses,
    missing_address_alerts,
)
from millrace.operators.routing import is_address
from millrace.sinks import Sink
from millrace.streaming.clocks import INPUT, Reach, RecordClock, WallClock
from millrace.streaming.runner import StreamSettings
from millrace.streaming.timed import TimedStream, make_release_handler


def enrichment_stream(
    spark: SparkSession,
    sink: Sink,
    settings: StreamSettings,
    stream_clock: RecordClock | WallClock,
    timing: Timing = Timing(),
) -> TimedStream:
    """Build a consumer that applies ``enrich`` to routed records and writes to the sink."""
    transform = partial(
        enrich, timing=timing, crowded=isinstance(stream_clock, WallClock)
    )
    return TimedStream(
        spark,
        make_release_handler(transform, sink),
        _reach(timing),
        stream_clock,
        settings,
    )


def alert_stream(
    spark: SparkSession,
    sink: Sink,
    settings: StreamSettings,
    lateness: timedelta,
    timing: Timing = Timing(),
    revise: bool = False,
) -> TimedStream:
    """Build a consumer that writes ``missing_address_alerts`` for routed records to the sink."""
    release_handler = make_release_handler(
        partial(missing_address_alerts, timing=timing), sink
    )
    stream_clock = RecordClock(lateness, revise=revise)
    return TimedStream(spark, release_handler, _reach(timing), stream_clock, settings)


def union_orders_and_addresses(orders: DataFrame, routed: DataFrame) -> DataFrame:
    """Union orders and addresses, keyed by ``customer_id``, for ``order_address_stream``."""
    tagged_orders = orders.dropna(subset="customer_id").withColumn(
        INPUT, F.lit("orders")
    )
    tagged_addresses = routed.filter(is_address()).withColumn(INPUT, F.lit("addresses"))
    tagged_addresses = tagged_addresses.withColumnRenamed("user_id", "customer_id")
    return tagged_orders.unionByName(tagged_addresses, allowMissingColumns=True)


def order_address_stream(
    spark: SparkSession,
    sink: Sink,
    settings: StreamSettings,
    lateness: timedelta,
    retention: timedelta = Timing.retention,
    revise: bool = False,
) -> TimedStream:
    """Build a consumer that joins orders to active customer addresses via ``look_up_addresses``.

    An order is buffered until both streams have passed its event time, even if one of them lags.
    """

    def join_addresses(records: DataFrame) -> DataFrame:
        return look_up_addresses(records.drop(INPUT), retention, "customer_id")

    stream_clock = RecordClock(lateness, inputs=("orders", "addresses"), revise=revise)
    reach = Reach(memory=retention, key="customer_id")
    return TimedStream(
        spark, make_release_handler(join_addresses, sink), reach, stream_clock, settings
    )


def _reach(timing: Timing) -> Reach:
    return Reach(timing.memory, timing.delays, "user_id")
