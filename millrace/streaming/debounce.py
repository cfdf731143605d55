"""Debounce a stream with session windows. The state holds one record per open session."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions import clock
from millrace.operators.debounce import debounce
from millrace.operators.records import MESSAGE_ORDER, POSITION_COLUMNS
from millrace.operators.rejects import REJECT_REASON, mark_rejects, require_field
from millrace.operators.reuse import quoted
from millrace.sinks import Sink
from millrace.streaming.revision import BatchHistory, TimeRange
from millrace.streaming.runner import StreamSettings, heartbeat, run_stream, stop_when
from millrace.streaming.watermarks import (
    END_OF_TIME,
    TOO_LATE,
    EndOfInputTicks,
    batch_watermarks,
    with_tick_watermark,
)


def debounce_stream(
    records: DataFrame,
    ticks: DataFrame,
    key: str,
    quiet: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Emit the last record of each closed session, with ``published_at`` and ``burst_size``.

    A session closes when a record or a tick is ``lateness`` past its quiet period. ``ticks`` is a
    stream containing only ``msg_ts`` that advances the watermark while the input is idle. Records
    with a null key are emitted individually and marked as rejects.
    """
    if quiet <= timedelta(0):
        raise ValueError("The quiet period must be positive")
    record = F.col("_record")
    null_key_id = F.when(
        record[key].isNull(),
        F.concat_ws("/", *(record[name] for name in POSITION_COLUMNS)),
    )
    sort_key = F.struct(*(record[name] for name in MESSAGE_ORDER))
    sessions = (
        with_tick_watermark(records, ticks, lateness)
        .withColumns({"_key": record[key], "_loner": null_key_id})
        .groupBy("_key", "_loner", F.session_window("_time", clock.duration(quiet)))
        .agg(
            F.max_by("_record", sort_key).alias("_last"),
            F.count("*").alias("burst_size"),
        )
        .select(
            "_last.*",
            (F.col("_last.msg_ts") + quiet).alias("published_at"),
            "burst_size",
        )
    )
    return require_field(sessions, key)


def debounce_on_record_clock(
    records: DataFrame,
    key: str,
    quiet: timedelta,
    lateness: timedelta,
    sink: Sink,
    settings: StreamSettings,
    final: bool = False,
    revise: bool = False,
) -> StreamingQuery:
    """Debounce by event time, with a watermark delay of ``lateness``.

    A record whose quiet period has already expired is emitted immediately, marked as too late.
    With ``revise`` it is processed like any other record, and the affected batches are rewritten.
    ``final`` marks the input as complete and flushes all open sessions.
    """
    spark = records.sparkSession
    end_of_input = EndOfInputTicks(spark, settings)
    if end_of_input.last_tick and not final:
        raise ValueError(
            f"The stream saved in {settings.checkpoint} has been declared complete"
        )

    # The stateful operator silently drops late records, so a copy of every record bypasses it.
    passthrough = records.withColumn("published_at", F.col("msg_ts") + quiet)
    passthrough = mark_rejects(passthrough, F.lit(TOO_LATE))
    debounced = debounce_stream(records, end_of_input.ticks, key, quiet, lateness)

    def write_batch(batch: DataFrame, number: int) -> None:
        watermark, _ = batch_watermarks(spark, settings, number)
        is_buffered = clock.epoch_micros(F.col("published_at")) > watermark
        is_passthrough = F.col(REJECT_REASON).eqNullSafe(TOO_LATE)
        sink(
            batch.filter(~(is_passthrough & is_buffered)), settings.label(spark, number)
        )

    combined = debounced.unionByName(passthrough, allowMissingColumns=True)
    handler = (
        partial(_deliver_revised_bursts, key, quiet, sink, settings)
        if revise
        else write_batch
    )
    return end_of_input.run(combined, handler, (lambda: END_OF_TIME) if final else None)


def _deliver_revised_bursts(
    key: str,
    quiet: timedelta,
    sink: Sink,
    settings: StreamSettings,
    batch: DataFrame,
    number: int,
) -> None:
    """Write a batch's sessions and rewrite earlier batches affected by its late records.

    The state lacks either the late record or the session it extends, and session length is
    unbounded. Any key that has had a late record is therefore recomputed from its full history.
    """
    spark = batch.sparkSession
    event_time = clock.epoch_micros(F.col("msg_ts"))
    gap_micros = clock.micros(quiet)
    label = settings.label(spark, number)
    history = BatchHistory(settings.folder(spark, "history"), quiet)
    previous_watermark, watermark = batch_watermarks(spark, settings, number)
    # A session that ends exactly at the watermark is also closed.
    history.note(
        label,
        TimeRange(previous_watermark - gap_micros + 1, watermark - gap_micros + 1),
    )
    is_passthrough = F.col(REJECT_REASON).eqNullSafe(TOO_LATE)
    is_valid = F.col(key).isNotNull() & event_time.isNotNull()
    flagged = batch.withColumns(
        {
            "_late": is_passthrough & is_valid & (event_time <= previous_watermark),
            "_number": F.lit(number).cast("long"),
        }
    )
    history.add(flagged, label)

    archive = history.records(flagged.schema)
    columns = [*map(quoted, batch.columns)]
    late_keys = archive.filter("_late").select(key).distinct()
    input_records = archive.filter(is_passthrough).drop(
        "published_at", "burst_size", REJECT_REASON
    )
    recomputed = debounce(input_records.join(late_keys, key, "left_semi"), key, quiet)
    on_time = archive.filter(~is_passthrough).join(late_keys, key, "left_anti")
    sessions = on_time.unionByName(recomputed, allowMissingColumns=True).filter(
        is_valid
    )

    current_batch = archive.filter(F.col("_number") == number)
    sink(
        current_batch.filter(~is_passthrough & ~is_valid).select(columns),
        f"{label}-aside",
    )
    min_late_time = current_batch.filter("_late").agg(F.min(event_time)).first()[0]
    for batch_label, time_range in history.spans():
        if batch_label == label or (
            min_late_time is not None and min_late_time - gap_micros < time_range.end
        ):
            sink(sessions.filter(time_range.holds()).select(columns), batch_label)


def debounce_on_wall_clock(
    records: DataFrame, key: str, quiet: timedelta, sink: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Debounce by processing time, closing sessions even if no further records arrive."""
    timestamped = records.withColumn("msg_ts", clock.now())
    debounced = debounce_stream(
        timestamped, heartbeat(records.sparkSession), key, quiet, timedelta(0)
    )
    return run_stream(debounced, sink, settings)


def stop_when_drained(query: StreamingQuery) -> None:
    """Stop a ``debounce_on_wall_clock`` query as soon as its state is empty."""
    stop_when(query, lambda batch: batch.stateOperators[0].numRowsTotal == 0)
