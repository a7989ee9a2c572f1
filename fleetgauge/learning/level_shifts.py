"""Change point detection on each host's memory usage, using binary segmentation."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.components import RAM
from fleetgauge.functions.numbers import is_percentage
from fleetgauge.operators.windows import keyed_samples, window_stats

_GAIN_TOLERANCE = 1e-6


def detect_level_shifts(
    samples: DataFrame,
    key: str = RAM,
    window_s: int = 300,
    min_gain: float = 100.0,
    min_points: int = 2,
) -> DataFrame:
    """Split each host's series at its level shifts and return one row per segment.

    A split must reduce the sum of squared deviations by more than ``min_gain``. Segmentation runs
    on window means, so by default a host has at most 288 points a day at any sample rate.
    """

    @F.pandas_udf("array<int>")
    def find_boundaries_udf(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda points: find_segment_boundaries(points, min_gain, min_points)
        )

    boundaries = F.col("edges")
    segments = F.transform(
        F.slice(boundaries, 2, F.size(boundaries)),
        lambda end, i: F.slice("points", boundaries[i] + 1, end - boundaries[i]),
    )
    size = F.size("stretch")
    segment_mean = (
        F.aggregate("stretch.avg_value", F.lit(0.0), lambda acc, x: acc + x) / size
    )
    return (
        window_stats(
            keyed_samples(samples, key).where(is_percentage("value")), window_s
        )
        .groupBy("host_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("window_start", "avg_value"))).alias(
                "points"
            )
        )
        .withColumn("edges", find_boundaries_udf("points.avg_value"))
        .select("host_id", F.explode(segments).alias("stretch"))
        .select(
            "host_id",
            F.array_min("stretch.window_start").alias("first_window"),
            F.array_max("stretch.window_start").alias("last_window"),
            size.cast("bigint").alias("n_points"),
            segment_mean.alias("avg_value"),
        )
    )


def find_segment_boundaries(
    points: np.ndarray, min_gain: float, min_points: int
) -> list[int]:
    """Return the start index of each segment, followed by ``len(points)``."""
    boundaries = [0, len(points)]
    pending = [(0, len(points))]
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_points, size - min_points + 1)
        if not left_sizes.size:
            continue
        segment = points[start:end]
        left_sums = np.cumsum(segment - segment.mean())[left_sizes - 1]
        gains = left_sums**2 * size / (left_sizes * (size - left_sizes))
        if gains.max() - min_gain > _GAIN_TOLERANCE:
            split_index = start + int(
                left_sizes[np.argmax(gains >= gains.max() - _GAIN_TOLERANCE)]
            )
            boundaries.append(split_index)
            pending += [(start, split_index), (split_index, end)]
    return sorted(boundaries)
