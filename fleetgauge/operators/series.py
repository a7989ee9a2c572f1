"""Irregular time series: rolling means, resampling, time weighting, smoothing and compression."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.components import CPU_TOTAL, HOST_LEVEL_COMPONENTS
from fleetgauge.functions.numbers import TOLERANCE, exceeds, floor_to, is_percentage
from fleetgauge.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    SHORT_WINDOW,
    bucket_number,
)
from fleetgauge.operators.rules import CPU_OVERLOAD, INSTANT
from fleetgauge.operators.windows import keyed_samples, window_stats
from fleetgauge.primitives.crowding import with_lead
from fleetgauge.primitives.deadband import deadband
from fleetgauge.primitives.joins import join_salted
from fleetgauge.primitives.scans import largest, total, trailing_aggregates
from fleetgauge.schemas import ARRIVAL_ORDER, SERIES, TIME_ORDER
from fleetgauge.sources.workspace import materialize

_HOUR_MS = HOUR_S * 1000
# Number of grid timestamps in each resampling block of a series.
_STEPS_PER_BLOCK = 360
# Maximum scale factor used in smoothing, well below the point where a double overflows.
_MAX_WEIGHT = 1e200


def trailing_mean(
    samples: DataFrame, key: str = CPU_TOTAL, window_s: int = 300
) -> DataFrame:
    """Return each sample for ``key`` with its host's trailing-window count, mean and maximum."""
    samples = keyed_samples(samples, key)
    measures = {
        "n": total(F.lit(1)),
        "sum_value": total("value"),
        "max_value": largest("value"),
    }
    trailing_stats = trailing_aggregates(
        samples, ["host_id"], window_s * MICROS_PER_SECOND, measures
    )
    return (
        join_salted(samples, trailing_stats, ["host_id", "event_ts"])
        .withColumn("avg_value", F.col("sum_value") / F.col("n"))
        .select(
            "part_id",
            "seq",
            "host_id",
            "event_ts",
            "value",
            "n",
            "avg_value",
            "max_value",
        )
    )


def resample(
    samples: DataFrame,
    keys: Sequence[str] = tuple(HOST_LEVEL_COMPONENTS.values()),
    step_s: int = 10,
    max_age_s: int = 60,
) -> DataFrame:
    """Resample to a regular grid, forward-filling readings less than ``max_age_s`` old.

    A reading is valid until the next one and is exploded only to the grid timestamps it fills. It
    is replicated to every block it can overlap, so blocks can be processed independently.
    """
    step_us = step_s * MICROS_PER_SECOND
    max_age_us = max_age_s * MICROS_PER_SECOND
    block_us = step_us * _STEPS_PER_BLOCK
    event_us = F.col("at_us")
    block_start = F.col("block")
    block_starts = F.sequence(
        floor_to(event_us, block_us), event_us + max_age_us - 1, F.lit(block_us)
    )
    samples_by_block = (
        keyed_samples(samples, *keys)
        .select(
            *SERIES, *ARRIVAL_ORDER, "value", F.unix_micros("event_ts").alias("at_us")
        )
        .withColumn("block", F.explode(block_starts))
    )
    fill_start = floor_to(F.greatest(event_us, block_start) + step_us - 1, step_us)
    fill_end = F.least("next", event_us + max_age_us, block_start + block_us) - 1
    return (
        with_lead(
            samples_by_block,
            ["block", *SERIES],
            ["at_us", *ARRIVAL_ORDER, "value"],
            "at_us",
        )
        .filter(fill_start <= fill_end)
        .withColumn("grid", F.explode(F.sequence(fill_start, fill_end, F.lit(step_us))))
        .withColumns(
            {
                "grid_ts": F.timestamp_micros("grid"),
                "sample_ts": F.timestamp_micros(event_us),
            }
        )
        .select(*SERIES, "grid_ts", "value", "sample_ts")
    )


def time_weighted_usage(
    samples: DataFrame,
    max_age_s: int = 60,
    critical_threshold: float = INSTANT.threshold,
) -> DataFrame:
    """Compute hourly time-weighted means. A reading lasts until the next, up to ``max_age_s``.

    Each reading is replicated to every hour it can overlap, so hours are processed independently.
    """
    max_age_ms = max_age_s * 1000
    event_ms, hour = F.col("at_ms"), F.col("hour_ms")
    hour_starts = F.sequence(
        floor_to(event_ms, _HOUR_MS), event_ms + max_age_ms - 1, F.lit(_HOUR_MS)
    )
    samples_by_hour = (
        keyed_samples(samples)
        .select(
            *SERIES, *ARRIVAL_ORDER, "value", F.unix_millis("event_ts").alias("at_ms")
        )
        .withColumn("hour_ms", F.explode(hour_starts))
    )
    duration_expr = F.least(
        "next", event_ms + max_age_ms, hour + _HOUR_MS
    ) - F.greatest(event_ms, hour)
    duration_ms = F.col("held_ms")
    value = F.col("value")
    return (
        with_lead(
            samples_by_hour, ["hour_ms", *SERIES], ["at_ms", *ARRIVAL_ORDER], "at_ms"
        )
        .withColumn("held_ms", duration_expr)
        .filter(duration_ms > 0)
        .groupBy(hour, *SERIES)
        .agg(
            F.sum(duration_ms).alias("covered_ms"),
            (F.sum(value * duration_ms) / F.sum(duration_ms)).alias("weighted_mean"),
            F.sum(F.when(value > critical_threshold, duration_ms).otherwise(0)).alias(
                "critical_ms"
            ),
        )
        .withColumn("hour_start", F.timestamp_millis(hour))
        .select(*SERIES, "hour_start", "covered_ms", "weighted_mean", "critical_ms")
    )


def smoothed_load(
    samples: DataFrame, alpha: float = 0.2, threshold: float = CPU_OVERLOAD.threshold
) -> DataFrame:
    """Compute an exponential moving average of each host's CPU window means over all history.

    The recurrence is linear, so within a block of about a day it reduces to a running sum plus
    the block's decayed initial value. Only one row per block is processed sequentially.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight of a new window must lie between 0 and 1")
    decay_factor = 1 - alpha
    block_s = int(math.log(_MAX_WEIGHT, 1 / decay_factor)) * SHORT_WINDOW.size_s
    block_window = Window.partitionBy("host_id", "block").orderBy("window_start")
    decay = F.col("decay")
    window_means = materialize(
        window_stats(keyed_samples(samples, CPU_TOTAL).filter(is_percentage("value")))
        .select("host_id", "window_start", "avg_value")
        .withColumn("block", bucket_number("window_start", block_s))
        .withColumn("decay", F.pow(decay_factor, F.row_number().over(block_window)))
        .withColumn(
            "own", decay * F.sum(alpha * F.col("avg_value") / decay).over(block_window)
        )
    )

    host_window = Window.partitionBy("host_id").orderBy("block")
    preceding_blocks = host_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_value = F.aggregate(
        F.collect_list(F.struct("decay", "own")).over(preceding_blocks),
        F.first("first_mean").over(host_window),
        lambda acc, block: block["own"] + block["decay"] * acc,
    )
    block_initial_values = (
        window_means.groupBy("host_id", "block")
        .agg(
            F.min("decay").alias("decay"),
            F.max_by("own", "window_start").alias("own"),
            F.min_by("avg_value", "window_start").alias("first_mean"),
        )
        .select("host_id", "block", initial_value.alias("start"))
    )
    return (
        window_means.join(block_initial_values, ["host_id", "block"])
        .withColumn("smoothed", F.col("own") + decay * F.col("start"))
        .withColumn("overloaded", exceeds("smoothed", threshold))
        .select("host_id", "window_start", "avg_value", "smoothed", "overloaded")
    )


def compress_series(samples: DataFrame, max_error: float = 1.0) -> DataFrame:
    """Flag samples as ``kept`` if they differ from the last kept one by more than ``max_error``.

    ``restored`` is each sample's value as reconstructed from the kept samples. The deadband filter
    resets every hour, so hours can be read and compressed independently.
    """
    columns = ("part_id", "seq", "host_id", "key", "event_ts", "value")
    samples_by_hour = keyed_samples(samples).select(
        *columns, bucket_number("event_ts", HOUR_S).alias("hour")
    )
    # Allow for floating-point error, so a change of exactly max_error stays within the deadband.
    threshold = max_error + TOLERANCE / 2
    flagged = deadband(
        samples_by_hour, ["hour", *SERIES], TIME_ORDER, "value", threshold
    )
    return flagged.select(*columns, "kept", F.col("anchor").alias("restored"))
