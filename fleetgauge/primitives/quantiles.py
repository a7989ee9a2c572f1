"""Exact order statistics for groups of any size, using iterative histogram refinement.

Spark's exact percentiles hold all distinct values of a group in one task. Here a task holds only
a group's histogram. The bin containing the target rank is subdivided until it has one distinct
value, which takes a single pass for readings with one decimal place.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

# Maps a group's size to a 1-based target rank.
Rank = Callable[[Column], Column]

RESOLUTION = 2048
MAX_SORT_ROWS = 500_000


def percentile_rank(percent: int) -> Rank:
    """Return the rank function for a percentile, using the nearest-rank method."""
    return lambda n: F.greatest(floor_div(n * percent + 99, 100), F.lit(1))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return one row per group with its size ``n`` and a value column for each target rank.

    Keys must be non-null and values must be finite.
    """
    df = df.select(*keys, F.col(value_col).alias("_value"))
    resolved = []
    ranges = _initial_ranges(df, keys, ranks)
    while True:
        ranges = materialize(ranges)
        resolved.append(ranges.filter(F.col("_low") == F.col("_high")))
        unresolved = ranges.filter(F.col("_low") < F.col("_high"))
        if unresolved.isEmpty():
            break
        ranges = _refine_ranges(df, keys, unresolved, max_sort_rows)
    pivot_cols = [
        F.max(F.when(F.col("_name") == name, F.col("_low"))).alias(name)
        for name in ranks
    ]
    return reduce(DataFrame.unionByName, resolved).groupBy(*keys, "n").agg(*pivot_cols)


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's size ``n`` and ``median``, averaging the middle two if ``n`` is even."""
    middle_ranks = {
        "lower": percentile_rank(50),
        "upper": lambda n: floor_div(n, 2) + 1,
    }
    return values_at_ranks(df, keys, value_col, middle_ranks).select(
        *keys, "n", ((F.col("lower") + F.col("upper")) / 2).alias("median")
    )


def _initial_ranges(
    df: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Locate each target rank using log-scale bins, so a bounded bin count covers all doubles."""
    value = F.col("_value")
    signed_log = F.signum(value) * F.log1p(F.abs(value))
    bins = _histogram(df, keys, (signed_log * RESOLUTION).cast("int"))
    target_ranks = [
        F.struct(F.lit(name).alias("_name"), rank(F.col("n")).alias("_rank"))
        for name, rank in ranks.items()
    ]
    bins_with_total = bins.withColumn(
        "n", F.sum("_count").over(Window.partitionBy(*keys))
    )
    return _bins_with_rank(
        bins_with_total.select("*", F.inline(F.array(*target_ranks))), keys
    )


def _refine_ranges(
    df: DataFrame, keys: Sequence[str], ranges: DataFrame, max_sort_rows: int
) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    candidates = join_lookup(df, ranges, keys).filter(value.between(low, high))
    sub_bin = F.floor((value - low) / (high - low) * RESOLUTION)
    bin_expr = F.when(F.col("_count") <= max_sort_rows, value).otherwise(sub_bin)
    return _bins_with_rank(
        _histogram(candidates, [*keys, "n", "_name", "_rank"], bin_expr), keys
    )


def _histogram(df: DataFrame, keys: Sequence[str], bin_expr: Column) -> DataFrame:
    bins = df.groupBy(*keys, bin_expr.alias("_bin")).agg(
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_count").over(Window.partitionBy(*keys).orderBy("_bin"))
    return bins.withColumn("_below", cumulative_count - F.col("_count"))


def _bins_with_rank(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the bins that contain a target rank, and make that rank relative to the bin."""
    return (
        bins.withColumn("_rank", F.col("_rank") - F.col("_below"))
        .filter(F.col("_rank").between(1, F.col("_count")))
        .select(*keys, "n", "_name", "_rank", "_count", "_low", "_high")
    )
