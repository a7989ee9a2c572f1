"""Stateful alerts that span more than one window. Input must arrive in event-time order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.operators import lifecycle
from fleetgauge.sources.logs import read_log_stream
from fleetgauge.sources.segments import Segments, read_file_stream
from fleetgauge.sources.stored import StoredTable
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    append_to_table,
    for_each_batch,
    is_new_batch,
)
from fleetgauge.streaming.watermarks import restore_event_time, with_shifted_watermark


def run_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    silence_s: int = 300,
) -> Run:
    """Alert when a host that was reporting has sent nothing for more than ``silence_s``.

    Each period of activity is a session window. Other hosts' records advance the watermark past
    its end, so the alert doesn't wait for the host to resume. Watermarks have millisecond
    precision, so a silence is reported once it extends into the next millisecond.
    """
    silences_df = (
        # Delay by one watermark tick so that a gap of exactly silence_s doesn't trigger an alert.
        with_shifted_watermark(
            read_log_stream(spark, source, pace.files_per_batch), "1 millisecond"
        )
        .groupBy("host_id", F.session_window("event_ts", f"{silence_s} seconds"))
        .agg(restore_event_time(F.max("event_ts")).alias("last_seen"))
        .select(
            "host_id",
            "last_seen",
            restore_event_time("session_window.end").alias("alert_ts"),
        )
    )
    return append_to_table(silences_df, output, state, pace)


def run_alert_lifecycle(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Append an event whenever a host's RAM or disk alert starts firing or is resolved.

    Samples with the same timestamp may arrive in any order and in different batches, and their
    order determines the events. Samples at the latest timestamp are therefore buffered until event
    time advances. Until then, the result includes their provisional events after the committed ones.
    """
    event_store = Segments(spark, output)
    pending_store = Segments(spark, f"{state}/waiting")
    state_table = StoredTable(spark, f"{state}/gauges")
    state_table.create(
        lifecycle.compute_gauge_states(
            event_store.read(lifecycle.TRANSITIONS_SCHEMA)
        ).schema
    )
    samples_df = read_file_stream(spark, source, schemas.SAMPLES, pace.files_per_batch)
    outside_deadband_df = lifecycle.filter_outside_deadband(samples_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(state_table, batch_id):
            return
        batch_df = batch_df.unionByName(
            pending_store.read(outside_deadband_df.schema, batch_id - 1)
        )
        event_us = F.unix_micros("event_ts")
        is_latest = event_us == F.lit(batch_df.agg(F.max(event_us)).first()[0])
        pending_store.append(batch_df.filter(is_latest), batch_id)
        event_store.append(
            lifecycle.detect_transitions(
                batch_df.filter(~is_latest), state_table.read()
            ),
            batch_id,
        )
        changed_states_df = lifecycle.compute_gauge_states(
            event_store.read(lifecycle.TRANSITIONS_SCHEMA, batch_id)
        )
        state_table.upsert(
            changed_states_df, lifecycle.merge_states, progress={"batch": batch_id}
        )

    def read_result() -> DataFrame:
        pending_df = pending_store.read(
            outside_deadband_df.schema, event_store.last() or 0
        )
        committed_df = event_store.read(lifecycle.TRANSITIONS_SCHEMA)
        return committed_df.unionByName(
            lifecycle.detect_transitions(
                pending_df, lifecycle.compute_gauge_states(committed_df)
            )
        )

    return Run(
        for_each_batch(outside_deadband_df, process_batch, output, state, pace),
        read_result,
    )
