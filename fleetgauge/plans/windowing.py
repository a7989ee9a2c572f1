"""Windowed aggregations in batch, replay and streaming modes."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.times import HOUR_WINDOW
from fleetgauge.operators import replay, windows
from fleetgauge.operators.records import RECORD_COLUMNS
from fleetgauge.plans.locations import stream_locations
from fleetgauge.sources.tables import read_table, table_path
from fleetgauge.streaming import windows as live


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and statistics of each series, grouped by host and record key.

    These are the series that the window rules evaluate. Readings with a null key are
    excluded.
    """
    return windows.series_stats(read_table(spark, data_dir, "metric_samples"))


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, minimum, maximum and mean of each series in 40-second windows.

    The CPU rules evaluate these aggregates. Windows are aligned to the epoch and include late and
    duplicate readings.
    """
    return windows.window_stats(read_table(spark, data_dir, "metric_samples"))


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of each series per clock hour.

    The memory rule evaluates these aggregates; this plan computes them for all keys.
    """
    return windows.hourly_mean(read_table(spark, data_dir, "metric_samples"))


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that arrived before their 40-second window closed.

    This reproduces the input a streaming engine accepted. A window closes once the maximum event
    time in its partition reaches 15 seconds past the window end.
    """
    samples = read_table(spark, data_dir, "metric_samples").select(
        *RECORD_COLUMNS, "value"
    )
    return windows.finite_samples(replay.drop_late(samples))


def closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40-second statistics a streaming engine would have emitted, with drop counts.

    ``n_dropped`` counts the readings that arrived after their window closed. Windows that never
    closed or accepted no readings are omitted.
    """
    return replay.closed_windows(read_table(spark, data_dir, "metric_samples"))


def grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each candidate grace period would drop as late.

    A longer grace period drops fewer readings but delays every alert. This quantifies the
    trade-off per partition and window length.
    """
    return replay.grace_sweep(read_table(spark, data_dir, "metric_samples"))


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each 40-second window once, after its 15-second grace period.

    Emitted results are final. Any series can advance the watermark, and reaching the end of the
    input does not flush open windows.
    """
    locations = stream_locations(spark, data_dir, "metric_samples")
    return live.run_window_stats(spark, *locations).result()


def stream_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each series' hourly mean once, a second after the hour ends.

    The short grace period keeps hourly reports timely, but drops readings that arrive later.
    """
    locations = stream_locations(spark, data_dir, "metric_samples")
    hourly_stats = live.run_window_stats(spark, *locations, window=HOUR_WINDOW).result()
    return hourly_stats.drop("min_value", "max_value")


def stream_site_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each site's CPU load over a five-minute window that slides every minute.

    This reveals rising site-wide load before individual hosts alert. ``n_high`` counts the
    readings above 85%.
    """
    locations = stream_locations(spark, data_dir, "metric_samples")
    inventory = read_table(spark, data_dir, "host_inventory")
    return live.run_site_load(spark, *locations, inventory=inventory).result()


def stream_alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a series' statistics for each window in which it alerted.

    This gives the on-call engineer the metrics behind the alert. A window is emitted once both
    streams have advanced past its grace period.
    """
    locations = stream_locations(spark, data_dir, "metric_samples")
    alert_log = table_path(data_dir, "alert_log")
    return live.run_alert_evidence(spark, *locations, alert_log=alert_log).result()
