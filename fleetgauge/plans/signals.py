"""Time series plans: resampling and smoothing for charts, and pattern detection."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import series, snapshots, trends
from fleetgauge.sources.tables import read_table


def trailing_cpu_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each total-CPU reading with its host's five-minute rolling mean and maximum.

    Unlike a tumbling window, a rolling window does not split a busy period at a fixed boundary.
    """
    return series.trailing_mean(read_table(spark, data_dir, "metric_samples"))


def resample_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample CPU, RAM and disk to a ten-second grid, forward-filling for less than a minute.

    Hosts report at different times, so a common grid makes them comparable. Longer gaps are left
    unfilled, and values are not interpolated.
    """
    return series.resample(read_table(spark, data_dir, "metric_samples"))


def time_weighted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted mean usage and the time spent above 95%.

    An unweighted mean is biased towards periods in which a host reports often. Each reading is
    valid until the next one, for at most a minute.
    """
    return series.time_weighted_usage(read_table(spark, data_dir, "metric_samples"))


def smoothed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) of each host's CPU load.

    Smoothing keeps short spikes from counting as overload. It is applied to 40-second means with a
    smoothing factor of 0.2. Windows without readings are skipped.
    """
    return series.smoothed_load(read_table(spark, data_dir, "metric_samples"))


def memory_leak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a host's memory usage grows steadily.

    A high mean alone can't distinguish a leak from a large cache, so this requires a good linear
    fit with a slope above two percentage points per hour.
    """
    return trends.memory_leak_trend(read_table(spark, data_dir, "metric_samples"))


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of days until each disk with growing usage reaches 95%.

    Gives time to act before the instant alert rule fires. The forecast is a linear regression on
    the host's hourly means.
    """
    return trends.disk_full_forecast(read_table(spark, data_dir, "metric_samples"))


def overload_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive overloaded CPU windows into overload periods.

    A long overload produces one row instead of an alert every 40 seconds. Periods of at least five
    minutes are flagged as sustained. A window without readings ends a period.
    """
    return trends.overload_spells(read_table(spark, data_dir, "metric_samples"))


def core_oscillations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flapping core's load pattern as a step, spike or oscillation.

    The range rule fires on all three, but only oscillation indicates real instability.
    """
    return trends.core_oscillations(read_table(spark, data_dir, "metric_samples"))


def core_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly load imbalance across each host's cores.

    A core that is consistently the busiest suggests a pinned or single-threaded process.
    """
    return snapshots.core_imbalance(read_table(spark, data_dir, "host_snapshots"))


def cpu_ram_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between CPU load and memory usage for each host.

    Distinguishes hosts whose memory usage tracks their workload from those that retain memory
    regardless of load. ``n_both_high`` counts the windows that exceed both thresholds.
    """
    return trends.cpu_ram_correlation(read_table(spark, data_dir, "metric_samples"))
