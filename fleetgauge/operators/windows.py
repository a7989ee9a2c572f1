"""Tumbling-window statistics per series, and rollups to coarser tiers.

All are plain aggregations, so hot keys are partially aggregated in each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, sortable_struct
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import HOUR_S, SHORT_WINDOW, bucket_start, add_seconds
from fleetgauge.schemas import SERIES, TIME_ORDER

STATISTIC_COLUMNS = ("n", "sum_value", "min_value", "max_value", "avg_value")


def finite_samples(samples: DataFrame) -> DataFrame:
    """Return the samples with a finite value."""
    return samples.filter(is_finite("value"))


def keyed_samples(samples: DataFrame, *keys: str) -> DataFrame:
    """Return finite samples matching the given record keys, or any non-null key by default."""
    has_key = F.col("key").isin(*keys) if keys else F.col("key").isNotNull()
    return finite_samples(samples).filter(has_key)


def statistics(value: ColumnOrName = "value") -> list[Column]:
    """Return aggregate expressions for the count, sum, minimum, maximum and mean."""
    return [
        F.count(value).alias("n"),
        F.sum(value).alias("sum_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        # Reuse the sum and count; avg would add another pair to every shuffled or stored row.
        (F.sum(value) / F.count(value)).alias("avg_value"),
    ]


def sample_statistics() -> list[Column]:
    """Return columns expressing one sample as a partial aggregate for ``merged_statistics``."""
    value_cols = [
        F.col("value").alias(name) for name in ("sum_value", "min_value", "max_value")
    ]
    return [F.col("value").isNotNull().cast("int").alias("n"), *value_cols]


def merged_statistics() -> list[Column]:
    """Return expressions that merge the partial aggregates produced by ``statistics``."""
    return [
        F.sum("n").alias("n"),
        F.sum("sum_value").alias("sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("sum_value") / F.sum("n")).alias("avg_value"),
    ]


def series_stats(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute the time range and statistics of each series over its full history."""
    time_range_aggs = [
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    ]
    return keyed_samples(samples).groupBy(*keys).agg(*time_range_aggs, *statistics())


def window_stats(
    samples: DataFrame, size_s: int = SHORT_WINDOW.size_s, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute statistics per series for each non-empty tumbling window."""
    return (
        keyed_samples(samples)
        .groupBy(*keys, bucket_start("event_ts", size_s).alias("window_start"))
        .agg(*statistics())
        .withColumn("window_end", add_seconds("window_start", size_s))
        .select(*keys, "window_start", "window_end", *STATISTIC_COLUMNS)
    )


def hourly_mean(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute the count, sum and mean of each series per clock hour."""
    return window_stats(samples, HOUR_S, keys).drop("min_value", "max_value")


def multi_window_stats(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute statistics for multiple window sizes in one shuffle, using each row's ``window_s``."""
    window_start = bucket_start("event_ts", F.col("window_s")).alias("window_start")
    return samples.groupBy(*keys, "window_s", window_start).agg(*statistics())


def build_base_tier(samples: DataFrame, tier_s: int) -> DataFrame:
    """Aggregate samples into time buckets with statistics and the ``first`` and ``last`` sample."""
    sample = sortable_struct(TIME_ORDER, "value")
    return (
        keyed_samples(samples)
        .groupBy(bucket_start("event_ts", tier_s).alias("bucket_start"), *SERIES)
        .agg(*statistics(), F.min(sample).alias("first"), F.max(sample).alias("last"))
    )


def roll_up_tier(tier: DataFrame, tier_s: int) -> DataFrame:
    """Roll up buckets into coarser ones, equivalent to aggregating the raw samples."""
    return tier.groupBy(
        bucket_start("bucket_start", tier_s).alias("bucket_start"), *SERIES
    ).agg(
        *merged_statistics(), F.min("first").alias("first"), F.max("last").alias("last")
    )
