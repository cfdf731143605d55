"""Point-in-time enrichment of users with their addresses.

State is bounded by the retention period, so each key's timeline can be partitioned into time
buckets (*slabs*) that are processed independently, each with a copy of the preceding lookback
period. This takes one shuffle. Slabs of hot keys are split further into blocks to handle skew.

Addresses expire in FIFO order, so running counts of arrivals and expiries identify the live
addresses without a range join between emissions and addresses.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.functions.clock import micros
from millrace.operators.joins import lookup_join
from millrace.operators.records import MESSAGE_ORDER, POSITION_COLUMNS, field_names
from millrace.operators.reuse import quoted, repartition_for_reuse
from millrace.operators.routing import ADDRESS, ROUTE, is_address, is_user
from millrace.operators.running import (
    RunningAggregate,
    running_count_if,
    if_busy,
    latest,
    with_running_aggregates,
    next_non_null,
)

TIMER = "timer"
_EXPIRY = "expiry"
_SETTLING = "settling"
_LOOKUP = "lookup"

# Metadata values that downstream consumers use to identify enriched records.
SOURCE_TYPE = "enriched"
ENRICHMENT_TYPE = "user_with_addresses"
PROCESSED_BY = "user_address_enrichment"

# Tie-break order for equal timestamps: address expiries, then messages, then timers and lookups.
_EXPIRES, _ARRIVES, _LOOKS = range(3)
_TIMELINE_ORDER = ("_at", "_phase", *POSITION_COLUMNS)

_OFFSETS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class Timing:
    """Emission timing and state retention settings for users and addresses.

    ``timeout`` is the delay before each user message is re-emitted; ``None`` disables timers.
    ``quiet`` is the debounce period: an emission is delayed by that long and dropped if its key
    emits again in the meantime.

    ``block`` is the duration of the blocks that hot keys are split into. It does not affect results.
    """

    timeout: timedelta | None = timedelta(seconds=30)
    retention: timedelta = timedelta(minutes=60)
    quiet: timedelta | None = None
    block: timedelta = timedelta(seconds=30)

    def __post_init__(self):
        delays = [delay for delay in (self.timeout, self.quiet) if delay is not None]
        min_duration = min(self.retention, self.block)
        if min_duration <= timedelta(0) or any(
            delay < timedelta(0) for delay in delays
        ):
            raise ValueError(
                f"Retention and block must be positive and no wait negative: {self}"
            )

    @property
    def hold(self) -> timedelta:
        """The debounce delay before an emission is published."""
        return self.quiet or timedelta(0)

    @property
    def delays(self) -> frozenset[timedelta]:
        """The possible delays between a message and the output it triggers."""
        return frozenset({self.hold, (self.timeout or timedelta(0)) + self.hold})

    @property
    def memory(self) -> timedelta:
        """The maximum time for which a message can affect the output."""
        return max(*self.delays, self.retention + self.hold)

    @property
    def slab(self) -> timedelta:
        """The slab duration: twice the lookback period, so half of the messages are replicated."""
        return 2 * (self.retention + self.hold)


def enrich(
    routed: DataFrame,
    timing: Timing = Timing(),
    key: str = "user_id",
    crowded: bool = False,
    with_ages: bool = False,
) -> DataFrame:
    """Emit the live user and its live addresses on every user message, address message and timeout.

    A key's latest user and each of its addresses are live until their retention period elapses.
    Nothing is emitted without a live user, and timers are deduplicated by key and timestamp. Set
    ``crowded`` if a very large number of records share a timestamp, for example when whole batches
    get the same ingestion time. Hot keys are then split by offset instead of by time.

    Each emission contains ``key``, the position of the triggering message, and:

    - ``emitted_at``, and ``msg_ts``, the publish time after the quiet period;
    - ``cause``: ``user``, ``address`` or ``timer``;
    - ``user``, ``last_address`` and the ``addresses`` array: structs of the fields of ``routed``;
    - ``address_count``;
    - if ``with_ages`` is set, ``first_address`` (the oldest live address) and ``new_addresses``
      (the number of live addresses younger than the timeout).

    Address lists are collected only if ``addresses`` is selected, and only for slabs that publish
    at least one address.
    """
    slab_keys = [key, "_slab"]
    timeline = _build_timeline(routed, key, timing, with_ages)
    block = _block(timeline, slab_keys, timing, crowded)
    if block is None:
        timeline = repartition_for_reuse(timeline, slab_keys)

    aggregates = (
        _user_aggregates()
        | _address_aggregates()
        | (_address_age_aggregates() if with_ages else {})
    )
    state = with_running_aggregates(
        timeline, slab_keys, _TIMELINE_ORDER, block, **aggregates
    )
    age_columns = _address_age_columns() if with_ages else {}
    emissions = state.withColumns(age_columns).filter(_should_emit(timing))

    publish_time = F.col("_at") + micros(timing.hold)
    if timing.quiet is not None:
        next_emit_time = next_non_null(F.col("_at"), inclusive=False)
        emissions = with_running_aggregates(
            emissions, slab_keys, _TIMELINE_ORDER, block, _next=next_emit_time
        )
        emissions = emissions.filter(
            F.col("_next").isNull() | (F.col("_next") > publish_time)
        )

    emissions = emissions.filter(
        F.col("_slab") == clock.period_index_from_micros(publish_time, timing.slab)
    )
    address_lists = _collect_address_lists(state, emissions, slab_keys, timing)
    # Unsplit slabs are co-partitioned with their address lists. Split slabs need a skew-tolerant join.
    join = DataFrame.join if block is None else lookup_join
    live_count = _live_address_count().cast("int")
    live_addresses = F.slice(
        "_addresses",
        (F.col("_expired") - F.col("_skipped") + 1).cast("int"),
        live_count,
    )
    return join(emissions, address_lists, slab_keys, "left").select(
        key,
        clock.from_epoch_micros(publish_time).alias("msg_ts"),
        *POSITION_COLUMNS,
        clock.from_epoch_micros(F.col("_at")).alias("emitted_at"),
        F.col(ROUTE).alias("cause"),
        F.col("_user._record").alias("user"),
        F.when(live_count > 0, F.col("_last_address")).alias("last_address"),
        F.when(live_count > 0, live_addresses).otherwise(F.array()).alias("addresses"),
        live_count.alias("address_count"),
        *age_columns,
    )


def to_enriched_records(emissions: DataFrame, key: str = "user_id") -> DataFrame:
    """Convert emissions to output records with user fields, addresses and enrichment metadata."""
    return emissions.select(
        *MESSAGE_ORDER,
        F.lit(SOURCE_TYPE).alias("source_type"),
        "user.*",
        "addresses",
        "address_count",
        clock.iso_text(F.col("emitted_at")).alias("enriched_at"),
        F.lit(ENRICHMENT_TYPE).alias("enrichment_type"),
        F.lit(PROCESSED_BY).alias("processed_by"),
        F.col(key).alias("original_user_id"),
    )


def look_up_addresses(
    records: DataFrame, retention: timedelta, key: str = "user_id"
) -> DataFrame:
    """Look up the live addresses for each non-address record as of its timestamp.

    Returns those records with a ``live_addresses`` count and a ``last_address`` struct.
    """
    timing = Timing(timeout=None, retention=retention)
    slab_keys = [key, "_slab"]
    rerouted = records.withColumn(
        ROUTE, F.when(is_address(), ADDRESS).otherwise(_LOOKUP)
    )
    timeline = _build_timeline(rerouted, key, timing)
    block = _block(timeline, slab_keys, timing, crowded=False)
    return (
        with_running_aggregates(
            timeline, slab_keys, _TIMELINE_ORDER, block, **_address_aggregates()
        )
        .filter(F.col(ROUTE) == _LOOKUP)
        .select(
            clock.from_epoch_micros(F.col("_at")).alias("msg_ts"),
            *POSITION_COLUMNS,
            "_record.*",
            _live_address_count().alias("live_addresses"),
            F.when(_live_address_count() > 0, F.col("_last_address")).alias(
                "last_address"
            ),
        )
    )


def missing_address_alerts(
    routed: DataFrame, timing: Timing = Timing(), key: str = "user_id"
) -> DataFrame:
    """Return one alert per key and timeout deadline (``msg_ts``) at which no address is live.

    ``user_count`` is the number of user messages that share the deadline.
    """
    deadline = F.when(is_user(), F.col("msg_ts") + timing.timeout).otherwise(
        F.col("msg_ts")
    )
    with_deadlines = routed.select(
        deadline.alias("msg_ts"), *POSITION_COLUMNS, ROUTE, key
    )
    return (
        look_up_addresses(with_deadlines, timing.retention, key)
        .filter(F.col("live_addresses") == 0)
        .groupBy(key, "msg_ts")
        .agg(F.count("*").alias("user_count"))
    )


def _build_timeline(
    routed: DataFrame, key: str, timing: Timing, with_ages: bool = False
) -> DataFrame:
    """Explode records into message, timer and expiry events, replicated to each slab that needs them.

    If ``with_ages`` is set, each address also gets a *settling* event after the timeout, when it
    stops counting as new, and its expiry event carries its payload. Both events are replicated to
    every slab that contains the address.
    """
    record = F.struct(*(quoted(name) for name in field_names(routed) if name != ROUTE))
    is_lookup = F.col(ROUTE) == _LOOKUP

    def build_event(
        event_type: Column, delay: timedelta, phase: Column | int, payload: Column
    ) -> Column:
        return F.struct(
            event_type.alias(ROUTE),
            (F.col("_sent") + micros(delay)).alias("_at"),
            F.lit(phase).alias("_phase"),
            payload.alias("_record"),
        )

    expiry_payload = F.when(F.lit(with_ages), record)
    events = [
        build_event(
            F.col(ROUTE),
            timedelta(0),
            F.when(is_lookup, _LOOKS).otherwise(_ARRIVES),
            record,
        ),
        build_event(
            F.when(is_address(), _EXPIRY), timing.retention, _EXPIRES, expiry_payload
        ),
    ]
    if timing.timeout is not None:
        events.append(
            build_event(F.when(is_user(), TIMER), timing.timeout, _LOOKS, F.lit(None))
        )
    if with_ages:
        settling_delay = timing.timeout or timedelta(0)
        events.append(
            build_event(
                F.when(is_address(), _SETTLING), settling_delay, _EXPIRES, F.lit(None)
            )
        )

    spans_retention = F.col("_phase").isin(
        [_ARRIVES, _EXPIRES] if with_ages else [_ARRIVES]
    )
    start_time = F.when(spans_retention, F.col("_sent")).otherwise(F.col("_at"))
    end_time = (
        start_time
        + F.when(spans_retention, micros(timing.retention)).otherwise(0)
        + micros(timing.hold)
    )
    slab_ids = F.sequence(
        *(
            clock.period_index_from_micros(bound, timing.slab)
            for bound in (start_time, end_time)
        )
    )
    return (
        routed.withColumn("_sent", clock.epoch_micros(F.col("msg_ts")))
        .select(key, *POSITION_COLUMNS, "_sent", F.inline(F.array(*events)))
        .filter(F.col(ROUTE).isNotNull())
        .withColumn("_slab", F.explode(slab_ids))
        .drop("_sent")
    )


def _block(
    timeline: DataFrame, slab_keys: list[str], timing: Timing, crowded: bool
) -> Column | None:
    block = clock.period_index_from_micros(F.col("_at"), timing.block)
    if crowded:
        offset_bucket = F.floor(F.col("msg_offset") / _OFFSETS_PER_BLOCK).alias(
            "offsets"
        )
        block = F.struct(*_TIMELINE_ORDER[:-1], offset_bucket)
    return if_busy(timeline, slab_keys, POSITION_COLUMNS, block)


def _user_aggregates() -> dict[str, RunningAggregate]:
    return {
        "_user": latest(F.when(is_user(), F.struct("_at", "_record"))),
        "_previous_timer": latest(
            F.when(F.col(ROUTE) == TIMER, F.col("_at")), inclusive=False
        ),
    }


def _should_emit(timing: Timing) -> Column:
    """Return a predicate matching messages and the first timer per timestamp, if the user is live."""
    is_duplicate_timer = (F.col(ROUTE) == TIMER) & F.col("_at").eqNullSafe(
        F.col("_previous_timer")
    )
    has_live_user = F.col("_at") - F.col("_user._at") < micros(timing.retention)
    return ~F.col(ROUTE).isin(_EXPIRY, _SETTLING) & ~is_duplicate_timer & has_live_user


def _address_aggregates() -> dict[str, RunningAggregate]:
    return {
        "_arrived": running_count_if(is_address()),
        "_expired": running_count_if(F.col(ROUTE) == _EXPIRY),
        "_last_address": latest(F.when(is_address(), F.col("_record"))),
    }


def _live_address_count() -> Column:
    return F.col("_arrived") - F.col("_expired")


def _address_age_aggregates() -> dict[str, RunningAggregate]:
    return {
        "_settled": running_count_if(F.col(ROUTE) == _SETTLING),
        "_next_to_expire": next_non_null(
            F.when(F.col(ROUTE) == _EXPIRY, F.col("_record"))
        ),
    }


def _address_age_columns() -> dict[str, Column]:
    new_count = F.greatest(
        F.col("_arrived") - F.greatest("_settled", "_expired"), F.lit(0)
    )
    oldest_address = F.when(_live_address_count() > 0, F.col("_next_to_expire"))
    return {"new_addresses": new_count.cast("int"), "first_address": oldest_address}


def _collect_address_lists(
    timeline: DataFrame, emissions: DataFrame, slab_keys: list[str], timing: Timing
) -> DataFrame:
    """Collect a sorted address list per slab, limited to the range its emissions reference.

    ``_skipped`` is the number of addresses in the slab that precede that range.
    """
    time_ranges = emissions.filter(_live_address_count() > 0).groupBy(*slab_keys)
    time_ranges = time_ranges.agg(
        (F.min("_at") - micros(timing.retention) + 1).alias("_oldest"),
        F.max("_at").alias("_newest"),
        F.min("_expired").alias("_skipped"),
    )
    sorted_addresses = F.sort_array(
        F.collect_list(F.struct(*_TIMELINE_ORDER, "_record"))
    )
    return (
        timeline.filter(is_address())
        .join(time_ranges, slab_keys)
        .filter(F.col("_at").between(F.col("_oldest"), F.col("_newest")))
        .groupBy(*slab_keys, "_skipped")
        .agg(sorted_addresses["_record"].alias("_addresses"))
    )
