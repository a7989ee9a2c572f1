"""Compact, mergeable sketches that can be stored instead of the raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_S, HOUR_S, bucket_start, utc_day
from fleetgauge.operators.windows import keyed_samples
from fleetgauge.sources.workspace import materialize

ALL = "all"

# A KLL sketch of this size is under 100 kB, with a rank error under 0.1% at 99% confidence.
QUANTILE_SKETCH_K = 4_000
# An HLL sketch with 2^15 registers is at most 32 kB, with a standard error under 0.6%.
DISTINCT_SKETCH_BITS = 15
# With this many counters, a sender is undercounted by at most 0.05% of all records.
SENDER_COUNTERS = 2_000


def daily_value_sketches(samples: DataFrame) -> DataFrame:
    """Build a quantile sketch of fleet-wide readings per key and day."""
    sketch = F.kll_sketch_agg_double("value", QUANTILE_SKETCH_K).alias("sketch")
    return (
        keyed_samples(samples)
        .groupBy(utc_day("event_ts").alias("day"), "key")
        .agg(sketch)
    )


def estimate_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles per key for each day and for ``all`` days from the daily sketches."""
    period = F.explode(F.array(F.col("day").cast("string"), F.lit(ALL)))
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    return (
        sketches.withColumn("period", period)
        .groupBy("key", "period")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_K).alias("sketch"))
        .select(
            "key", "period", F.kll_sketch_get_n_double("sketch").alias("n"), *estimates
        )
    )


def hourly_activity_sketches(samples: DataFrame) -> DataFrame:
    """Compute hourly row counts and distinct-count sketches of hosts and series."""
    return (
        samples.filter(F.col("key").isNotNull())
        .groupBy(bucket_start("event_ts", HOUR_S).alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("host_id", DISTINCT_SKETCH_BITS).alias("hosts"),
            F.hll_sketch_agg(F.xxhash64("host_id", "key"), DISTINCT_SKETCH_BITS).alias(
                "series"
            ),
        )
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate active hosts and series at ``hour``, ``day`` and ``all`` levels from sketches."""

    def build_period(level: str, group: Column, start: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"), group.alias("group"), start.alias("start")
        )

    hour = F.col("hour_start")
    day = bucket_start("hour_start", DAY_S)
    periods = F.array(
        build_period("hour", hour, hour),
        build_period("day", day, day),
        build_period(ALL, F.lit(None), day),
    )
    return (
        sketches.select("*", F.inline(periods))
        .groupBy("level", "group")
        .agg(
            F.min("start").alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("approx_hosts"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("approx_series"),
        )
        .drop("group")
    )


def trim_counters(
    counts: DataFrame, capacity: int = SENDER_COUNTERS
) -> tuple[DataFrame, int]:
    """Reduce counts per host to a Misra-Gries summary of at most ``capacity`` counters.

    Decrement all counters by the largest evicted count, and return them with that decrement.
    Across any sequence of merges, decrements total at most ``1 / (capacity + 1)`` of all records;
    see Agarwal et al., "Mergeable Summaries" (2012).
    """
    merged = counts.groupBy("host_id").agg(F.sum("count").alias("count"))
    top_counts = materialize(
        merged.orderBy(F.desc("count"), "host_id").limit(capacity + 1)
    )
    n_counters, min_count = top_counts.agg(F.count("*"), F.min("count")).first()
    decrement = min_count if n_counters > capacity else 0
    return (
        top_counts.filter(F.col("count") > decrement).withColumn(
            "count", F.col("count") - decrement
        ),
        decrement,
    )


def heavy_senders(
    counters: DataFrame, n_total: int, total_decrement: int, min_percent: int = 1
) -> DataFrame:
    """Return heavy hitters: hosts whose upper-bound count is at least ``min_percent`` of records."""
    return counters.filter(
        (F.col("count") + total_decrement) * 100 >= min_percent * n_total
    ).select(
        "host_id",
        (F.col("count") + total_decrement // 2).alias("approx_records"),
        F.lit(n_total).cast("bigint").alias("n_total"),
    )
