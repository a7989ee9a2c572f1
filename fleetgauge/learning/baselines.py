"""Statistical baselines and anomaly detection."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.components import CPU_TOTAL, HOST_LEVEL_COMPONENTS
from fleetgauge.functions.numbers import TOLERANCE, exceeds, is_finite, is_percentage
from fleetgauge.functions.times import utc_hour_of_day
from fleetgauge.learning.holdout import split_last_day
from fleetgauge.operators.inventory import with_host_labels
from fleetgauge.operators.windows import keyed_samples, window_stats
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.schemas import SERIES
from fleetgauge.sources.workspace import materialize

# Maximum number of distinct values per series that a single task may hold.
MAX_LOCAL_VALUES = 100_000

_CLIPPED_SCHEMA = "n bigint, n_kept bigint, rounds int, baseline double, spread double"


def compute_clipped_baselines(
    samples: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    local_values: int = MAX_LOCAL_VALUES,
) -> DataFrame:
    """Compute each series' mean and standard deviation with iterative sigma clipping.

    Samples are pre-aggregated to value counts. A series with at most ``local_values`` distinct
    values is clipped in a single task; the others use one distributed aggregation per pass.
    """
    samples = keyed_samples(samples).select(*SERIES, "value")
    value_counts = materialize(samples.groupBy(*SERIES, "value").count())
    high_cardinality_series = materialize(
        value_counts.groupBy(*SERIES)
        .count()
        .where(F.col("count") > local_values)
        .select(*SERIES)
    )
    if high_cardinality_series.isEmpty():
        return _clip_locally(value_counts, sigmas, max_passes)
    low_cardinality_counts = join_lookup(
        value_counts, high_cardinality_series, SERIES, "anti"
    )
    high_cardinality_samples = materialize(
        join_lookup(samples, high_cardinality_series, SERIES, "semi")
    )
    return _clip_locally(low_cardinality_counts, sigmas, max_passes).unionByName(
        _clip_distributed(high_cardinality_samples, sigmas, max_passes)
    )


def seasonal_baseline_alerts(
    samples: DataFrame, inventory: DataFrame, sigmas: float = 3.0, min_windows: int = 10
) -> DataFrame:
    """Compare the last day's CPU windows with a historical baseline per role and hour of day."""
    baseline_keys = ["host_role", "hour_of_day"]
    means = window_stats(keyed_samples(samples, CPU_TOTAL))
    windows = with_host_labels(means, inventory, "host_role").select(
        "host_id",
        "window_start",
        "host_role",
        "avg_value",
        utc_hour_of_day("window_start").alias("hour_of_day"),
    )
    history, holdout = split_last_day(materialize(windows), "window_start")
    baselines = materialize(
        history.groupBy(*baseline_keys)
        .agg(
            F.count("*").alias("n"),
            F.avg("avg_value").alias("baseline"),
            F.greatest(F.stddev_pop("avg_value"), F.lit(1.0)).alias("spread"),
        )
        .where(F.col("n") >= min_windows)
    )
    deviation = F.col("avg_value") - F.col("baseline")
    threshold = sigmas * F.col("spread")
    verdict = (
        F.when(F.col("baseline").isNull(), "no_baseline")
        .when(exceeds(deviation, threshold), "high")
        .when(exceeds(-deviation, threshold), "low")
        .otherwise("normal")
    )
    return (
        join_lookup(holdout, baselines, baseline_keys, "left")
        .select(
            "host_id", "window_start", "host_role", "avg_value", "baseline", "spread"
        )
        .withColumn("verdict", verdict)
    )


def snapshot_anomalies(
    snapshots: DataFrame,
    threshold: float = 3.0,
    min_points: int = 30,
    ridge: float = 1.0,
) -> DataFrame:
    """Score each distinct snapshot by its Mahalanobis distance from its host's mean.

    ``ridge`` is added to each variance, so that a small change in an otherwise constant metric
    isn't flagged as an anomaly.
    """
    x, y, z = HOST_LEVEL_COMPONENTS
    points = (
        snapshots.where(is_finite("timestamp"))
        .where(is_percentage(x) & is_percentage(y) & is_percentage(z))
        .select("host_id", "timestamp", x, y, z)
        .distinct()
    )
    host_stats = materialize(
        points.groupBy("host_id")
        .agg(
            F.count("*").alias("n"),
            *[F.avg(a).alias(f"mean_{a}") for a in (x, y, z)],
            *[(F.var_pop(a) + ridge).alias(f"cov_{a}_{a}") for a in (x, y, z)],
            *[
                F.covar_pop(a, b).alias(f"cov_{a}_{b}")
                for a, b in ((x, y), (x, z), (y, z))
            ],
        )
        .where(F.col("n") >= min_points)
    )
    return (
        join_lookup(points, host_stats, ["host_id"], "left")
        .select(*points.columns, _mahalanobis(x, y, z).alias("score"))
        .withColumn("unusual", F.coalesce(F.col("score") > threshold, F.lit(False)))
    )


def _mahalanobis(x: str, y: str, z: str) -> Column:
    """Compute the distance from the standardised residuals of x, y given x, and z given both."""
    dx, dy, dz = (F.col(a) - F.col(f"mean_{a}") for a in (x, y, z))
    pairs = ((x, x), (x, y), (x, z), (y, y), (y, z), (z, z))
    xx, xy, xz, yy, yz, zz = (F.col(f"cov_{a}_{b}") for a, b in pairs)
    dy, dz = dy - xy / xx * dx, dz - xz / xx * dx
    yy = yy - xy * xy / xx
    yz = yz - xy * xz / xx
    zz = zz - xz * xz / xx
    dz, zz = dz - yz / yy * dy, zz - yz * yz / yy
    return F.sqrt(dx * dx / xx + dy * dy / yy + dz * dz / zz)


def _clip_locally(value_counts: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    def sigma_clip(values: np.ndarray, weights: np.ndarray) -> tuple:
        n = weights.sum()
        for n_passes in range(max_passes + 1):
            # Shift by the first value so a constant series has a standard deviation of exactly 0.
            mean = values[0] + np.average(values - values[0], weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_outlier = np.abs(values - mean) - sigmas * stddev > TOLERANCE
            if n_passes == max_passes or not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
        return n, weights.sum(), n_passes, mean, stddev

    @F.pandas_udf(_CLIPPED_SCHEMA)
    def sigma_clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, values, weights))

    return (
        value_counts.groupBy(*SERIES)
        .agg(F.collect_list(F.struct("value", "count")).alias("counts"))
        .select(
            *SERIES, sigma_clip_udf("counts.value", "counts.count").alias("clipped")
        )
        .select(*SERIES, "clipped.*")
    )


def _clip_distributed(samples: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    """Sigma-clip each series using one distributed aggregation per pass.

    The retained values always form a contiguous range, so the state is one small row per series.
    """
    value, n_kept = F.col("value"), F.count("*")
    agg_exprs = [
        n_kept.alias("n_kept"),
        # Clamp to [min, max] so rounding error can't shift the mean of a constant series.
        F.least(F.greatest(F.avg(value), F.min(value)), F.max(value)).alias("baseline"),
        F.stddev_pop(value).alias("spread"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    is_outlier = exceeds(F.abs(value - F.col("baseline")), sigmas * F.col("spread"))
    is_inlier = value.between(F.col("low"), F.col("high")) & ~is_outlier
    effective_passes = F.max("rounds") + (n_kept < F.max("n_kept")).cast("int")

    state = materialize(
        samples.groupBy(*SERIES).agg(
            n_kept.alias("n"), F.lit(0).alias("rounds"), *agg_exprs
        )
    )
    for n_passes in range(1, max_passes + 1):
        state = materialize(
            join_lookup(samples, state, SERIES)
            .where(is_inlier)
            .groupBy(*SERIES)
            .agg(F.max("n").alias("n"), effective_passes.alias("rounds"), *agg_exprs)
        )
        if state.where(F.col("rounds") == n_passes).isEmpty():
            break
    return state.drop("low", "high")
