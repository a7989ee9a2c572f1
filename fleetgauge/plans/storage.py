"""Long-term metric storage: upserts, rollups, compression and sketches."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import history
from fleetgauge.operators import sketches
from fleetgauge.sources.stored import write_table
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.workspace import new_scratch_path


def merge_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metric log into history, deduplicating retries and applying corrections.

    The merge key is host, component and event time. ``origin`` records whether the merge ``kept``,
    ``updated`` or ``inserted`` each reading.
    """
    table_path = new_scratch_path(spark, "readings")
    history.init_readings_table(
        read_table(spark, data_dir, "metric_samples"), table_path
    )
    log = read_table(spark, data_dir, "metric_log")
    return history.merge_log(
        log, table_path, quarantine=new_scratch_path(spark, "quarantine")
    )


def refresh_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored table of hourly means from the metric log.

    Late readings update past hours without rescanning the raw history. ``n_new`` counts the
    readings that came from the log.
    """
    table_path = new_scratch_path(spark, "hourly")
    history.init_hourly_table(read_table(spark, data_dir, "metric_samples"), table_path)
    return history.refresh_hourly(read_table(spark, data_dir, "metric_log"), table_path)


def rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample history into five-minute, hourly and daily tables.

    Rollups are retained after raw readings expire. Each bucket stores the count, minimum, maximum,
    mean, and first and last value of its raw readings.
    """
    samples = read_table(spark, data_dir, "metric_samples")
    return history.roll_up(samples, new_scratch_path(spark, "tiers"))


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress history with a deadband, dropping readings within one point of the last kept value.

    Slowly changing gauges compress to a few rows per hour. The result lists every reading with a
    ``kept`` flag and its reconstructed value, ``restored``.
    """
    samples = read_table(spark, data_dir, "metric_samples")
    return history.compress_history(samples, new_scratch_path(spark, "compressed"))


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide daily and overall percentiles per key from stored daily sketches.

    Sketches are mergeable, so any date range can be queried without the raw readings. The rank
    error is below 0.5%.
    """
    daily = sketches.daily_value_sketches(read_table(spark, data_dir, "metric_samples"))
    return sketches.estimate_percentiles(
        write_table(daily, new_scratch_path(spark, "quantiles"))
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active hosts and series per hour, per day and overall from stored hourly sketches.

    This tracks the size of the monitored fleet. Distinct counts are not additive, but their
    sketches can be merged; the error is within a few percent.
    """
    hourly = sketches.hourly_activity_sketches(
        read_table(spark, data_dir, "metric_samples")
    )
    return sketches.estimate_activity(
        write_table(hourly, new_scratch_path(spark, "activity"))
    )
