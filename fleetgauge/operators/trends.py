"""Detect trends and patterns that single-window thresholds miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.components import CPU_TOTAL, DISK, RAM, is_core
from fleetgauge.functions.numbers import exceeds, is_percentage
from fleetgauge.functions.times import (
    HOUR_S,
    SHORT_WINDOW,
    bucket_number,
    bucket_start,
    seconds_between,
)
from fleetgauge.operators.rules import CORE_FLAPPING, CPU_OVERLOAD, INSTANT, RAM_HOURLY
from fleetgauge.operators.windows import hourly_mean, keyed_samples, window_stats
from fleetgauge.primitives.crowding import with_lag
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.schemas import SERIES, TIME_ORDER
from fleetgauge.sources.workspace import materialize


def memory_leak_trend(
    samples: DataFrame,
    min_slope: float = 2.0,
    min_r2: float = 0.8,
    min_samples: int = 10,
    min_span_s: int = 300,
) -> DataFrame:
    """Find the hours in which a host's memory usage closely fits an increasing linear trend."""
    hour_start = bucket_start("event_ts", HOUR_S)
    can_fit_trend = (
        (F.count("*") >= min_samples)
        & (seconds_between(F.min("event_ts"), F.max("event_ts")) >= min_span_s)
        & (F.max("value") > F.min("value"))
    )
    return (
        keyed_samples(samples, RAM)
        .withColumn("hours", seconds_between(hour_start, "event_ts") / HOUR_S)
        .groupBy("host_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("avg_value"),
            F.regr_slope("value", "hours").alias("slope_per_hour"),
            F.when(can_fit_trend, _correlation("value", "hours") ** 2).alias("r2"),
        )
        .filter(
            (F.col("slope_per_hour") > min_slope) & (F.nanvl("r2", F.lit(0.0)) > min_r2)
        )
    )


def disk_full_forecast(
    samples: DataFrame,
    threshold: float = INSTANT.threshold,
    min_slope: float = 0.1,
    min_hours: int = 3,
) -> DataFrame:
    """Forecast days until rising disk usage hits ``threshold``, by a linear fit of hourly means."""
    slope = F.regr_slope("avg_value", "hour")
    days_left = (threshold - F.col("fitted_now")) / F.col("slope_per_day")
    return (
        hourly_mean(keyed_samples(samples, DISK).filter(is_percentage("value")))
        .withColumn("hour", bucket_number("window_start", HOUR_S))
        .groupBy("host_id")
        .agg(
            F.count("*").alias("n_hours"),
            (slope * 24).alias("slope_per_day"),
            (F.avg("avg_value") + slope * (F.max("hour") - F.avg("hour"))).alias(
                "fitted_now"
            ),
        )
        .filter((F.col("n_hours") >= min_hours) & exceeds("slope_per_day", min_slope))
        .withColumn("days_left", F.greatest(days_left, F.lit(0.0)))
    )


def overload_spells(
    samples: DataFrame,
    threshold: float = CPU_OVERLOAD.threshold,
    sustained_s: int = 300,
) -> DataFrame:
    """Group consecutive overloaded CPU windows into intervals (gaps and islands).

    Sorting windows instead of samples caps the sort at 2,160 rows per host and day at any volume.
    """
    row_number = F.row_number().over(
        Window.partitionBy("host_id").orderBy("window_start")
    )
    return (
        window_stats(keyed_samples(samples, CPU_TOTAL))
        .filter(exceeds("avg_value", threshold))
        .withColumn(
            "spell", bucket_number("window_start", SHORT_WINDOW.size_s) - row_number
        )
        .groupBy("host_id", "spell")
        .agg(
            F.min("window_start").alias("started_at"),
            F.max("window_end").alias("ended_at"),
            F.count("*").alias("n_windows"),
            F.max("avg_value").alias("peak_mean"),
        )
        .withColumn(
            "sustained", seconds_between("started_at", "ended_at") >= sustained_s
        )
        .drop("spell")
    )


def core_oscillations(
    samples: DataFrame, min_range: float = CORE_FLAPPING.threshold
) -> DataFrame:
    """Count each core's midpoint crossings in windows whose value range exceeds ``min_range``."""
    window_keys = ["window_start", *SERIES]
    core_samples = (
        keyed_samples(samples)
        .filter(is_core("key"))
        .select(*SERIES, *TIME_ORDER, "value")
    )
    volatile_windows = materialize(
        window_stats(core_samples)
        .withColumn("value_range", F.col("max_value") - F.col("min_value"))
        .withColumn("middle", (F.col("min_value") + F.col("max_value")) / 2)
        .filter(exceeds("value_range", min_range))
        .select(*window_keys, "value_range", "middle")
    )
    volatile_samples = join_lookup(
        core_samples.withColumn("window_start", SHORT_WINDOW.start()),
        volatile_windows,
        window_keys,
    )
    flagged = materialize(
        volatile_samples.withColumn("high", exceeds("value", F.col("middle")))
    )
    n_crossings = F.col("n_swings")
    pattern = (
        F.when(n_crossings == 1, "step")
        .when(n_crossings == 2, "spike")
        .otherwise("oscillation")
    )
    return (
        with_lag(flagged, window_keys, TIME_ORDER, "high")
        .groupBy(*window_keys, "value_range")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("high") != F.col("previous")).alias("n_swings"),
        )
        .select(
            *SERIES,
            "window_start",
            "n",
            "value_range",
            "n_swings",
            pattern.alias("pattern")
        )
    )


def cpu_ram_correlation(samples: DataFrame, min_windows: int = 3) -> DataFrame:
    """Correlate each host's CPU and RAM window means and count windows where both are high."""

    def avg_for_key(key: str) -> Column:
        return F.avg(F.when(F.col("key") == key, F.col("value")))

    def has_variance(col_name: str) -> Column:
        return exceeds(F.max(col_name), F.min(col_name))

    can_correlate = (
        (F.count("*") >= min_windows) & has_variance("cpu") & has_variance("ram")
    )
    both_high = exceeds("cpu", CPU_OVERLOAD.threshold) & exceeds(
        "ram", RAM_HOURLY.threshold
    )
    return (
        keyed_samples(samples, CPU_TOTAL, RAM)
        .groupBy("host_id", SHORT_WINDOW.start().alias("window_start"))
        .agg(avg_for_key(CPU_TOTAL).alias("cpu"), avg_for_key(RAM).alias("ram"))
        .filter(F.col("cpu").isNotNull() & F.col("ram").isNotNull())
        .groupBy("host_id")
        .agg(
            F.count("*").alias("n_windows"),
            F.when(can_correlate, _correlation("cpu", "ram")).alias("correlation"),
            F.count_if(both_high).alias("n_both_high"),
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null if a column is constant (where ``corr`` fails in ANSI mode)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
