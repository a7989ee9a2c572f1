"""Streaming window aggregations that append each window once, when event time closes it.

Late samples for an already written window are dropped. Reaching the end of the input does not
close any windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.functions.components import CPU_TOTAL
from fleetgauge.functions.times import (
    MIN_TIME_SENTINEL,
    MINUTE_S,
    SHORT_WINDOW,
    TumblingWindow,
    is_window_closed,
)
from fleetgauge.operators.inventory import with_host_labels
from fleetgauge.operators.rules import CPU_OVERLOAD
from fleetgauge.operators.windows import (
    STATISTIC_COLUMNS,
    keyed_samples,
    merged_statistics,
    sample_statistics,
    statistics,
)
from fleetgauge.schemas import SERIES
from fleetgauge.sources.logs import read_log_stream
from fleetgauge.sources.segments import Segments, read_file_stream
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.workspace import materialize
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    append_to_table,
    for_each_batch,
    is_new_batch,
)
from fleetgauge.streaming.watermarks import restore_event_time, with_shifted_watermark

_EVIDENCE_SCHEMA = (
    "host_id bigint, key string, window_start timestamp, n_alerts bigint, n_samples bigint, "
    "min_value double, max_value double, avg_value double"
)


def run_window_stats(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    window: TumblingWindow = SHORT_WINDOW,
) -> Run:
    """Compute final window statistics per series. A sample from any series can close a window."""
    boundary_cols = [_window_boundary(name, window.size_s) for name in ("start", "end")]
    stats_df = (
        _with_grace_watermark(_read_sample_stream(spark, source, pace), window)
        .groupBy(*SERIES, _tumbling_window(window.size_s))
        .agg(*statistics())
        .select(*SERIES, *boundary_cols, *STATISTIC_COLUMNS)
    )
    return append_to_table(stats_df, output, state, pace)


def run_site_load(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    inventory: DataFrame,
    minutes: int = 5,
) -> Run:
    """Compute each site's total-CPU load over a window of ``minutes`` that slides every minute.

    Samples are pre-aggregated to one row per host and minute, so the inventory join has no hot
    key and only the aggregated rows are replicated across overlapping windows.
    """
    minute_window = TumblingWindow(MINUTE_S, SHORT_WINDOW.grace_s)
    host_stats_df = (
        _with_grace_watermark(
            _read_sample_stream(spark, source, pace, CPU_TOTAL), minute_window
        )
        .groupBy("host_id", _tumbling_window(MINUTE_S))
        .agg(
            *statistics(),
            F.count_if(F.col("value") > CPU_OVERLOAD.threshold).alias("n_high"),
        )
    )
    site_load_df = (
        with_host_labels(host_stats_df, inventory, "site")
        .groupBy("site", F.window("window", f"{minutes} minutes", "1 minute"))
        .agg(*merged_statistics(), F.sum("n_high").alias("n_high"))
        .select(
            "site",
            _window_boundary("start", MINUTE_S),
            "n",
            "avg_value",
            "max_value",
            "n_high",
        )
    )
    return append_to_table(site_load_df, output, state, pace, chained=True)


def run_alert_evidence(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    alert_log: str,
    window: TumblingWindow = SHORT_WINDOW,
) -> Run:
    """Compute sample statistics for each window in which the same series raised an alert.

    The two streams are unioned and aggregated rather than joined, so the state is one row per open
    window. The maximum event time is tracked per stream, and the earlier one determines when a
    window closes. Both are persisted with the open windows, because Spark would checkpoint only
    the minimum of two watermarks.
    """
    evidence_store = Segments(spark, output)
    state_table = StoredTable(spark, f"{state}/open_windows")
    is_alert = F.col("value").isNull()
    event_us = F.unix_micros("event_ts")
    time_cols = {
        "alerts_us": F.when(is_alert, event_us),
        "samples_us": F.when(~is_alert, event_us),
    }

    def is_closed(max_times: dict[str, int]) -> Column:
        return is_window_closed(window.size_s, window.grace_s, min(max_times.values()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(state_table, batch_id):
            return
        prev_max_times = {
            name: state_table.progress().get(name, MIN_TIME_SENTINEL)
            for name in time_cols
        }
        partial_stats_df = batch_df.select("*", *sample_statistics()).withColumns(
            {
                "window_start": window.start(),
                "n_alerts": is_alert.cast("int"),
                **time_cols,
            }
        )
        if state_table.exists():
            partial_stats_df = partial_stats_df.unionByName(
                state_table.read(), allowMissingColumns=True
            )
        windows_df = materialize(
            partial_stats_df.groupBy(*SERIES, "window_start").agg(
                F.sum("n_alerts").alias("n_alerts"),
                *merged_statistics(),
                *(F.max(name).alias(name) for name in time_cols),
            )
        )
        max_time_cols = (
            F.greatest(F.max(name), F.lit(prev_max_times[name])).alias(name)
            for name in time_cols
        )
        max_times = windows_df.agg(*max_time_cols).first().asDict()
        matched_df = (
            windows_df.filter(is_closed(max_times) & ~is_closed(prev_max_times))
            .withColumnRenamed("n", "n_samples")
            .filter((F.col("n_alerts") > 0) & (F.col("n_samples") > 0))
        )
        evidence_store.append(
            matched_df.select(*StructType.fromDDL(_EVIDENCE_SCHEMA).names), batch_id
        )
        state_table.replace(
            windows_df.filter(~is_closed(max_times)), {"batch": batch_id, **max_times}
        )

    alerts_df = read_log_stream(spark, alert_log, pace.files_per_batch).filter(
        F.col("key").isNotNull()
    )
    events_df = _read_sample_stream(spark, source, pace).unionByName(
        alerts_df.select(*SERIES, "event_ts"), allowMissingColumns=True
    )
    return Run(
        for_each_batch(events_df, process_batch, output, state, pace),
        lambda: evidence_store.read(_EVIDENCE_SCHEMA),
    )


def _read_sample_stream(
    spark: SparkSession, source: str, pace: Pace, *keys: str
) -> DataFrame:
    samples_df = read_file_stream(spark, source, schemas.SAMPLES, pace.files_per_batch)
    return keyed_samples(samples_df, *keys).select(*SERIES, "event_ts", "value")


def _with_grace_watermark(df: DataFrame, window: TumblingWindow) -> DataFrame:
    return with_shifted_watermark(df, f"{window.grace_s} seconds", window.size_s)


def _tumbling_window(size_s: int) -> Column:
    return F.window("event_ts", f"{size_s} seconds")


def _window_boundary(name: str, size_s: int) -> Column:
    return restore_event_time(f"window.{name}", size_s).alias(f"window_{name}")
