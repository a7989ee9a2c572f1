"""Incrementally merge new log records into stored history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import sortable_struct
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import HOUR_S, bucket_number
from fleetgauge.operators.windows import hourly_mean
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.schemas import ARRIVAL_ORDER, SERIES
from fleetgauge.sources.workspace import materialize

# Columns that uniquely identify a reading.
READING_KEYS = ("event_ts", "host_id", "component_id")
BUCKET_KEYS = ("bucket_start", *SERIES)


def deduplicate_readings(samples: DataFrame, generation: int) -> DataFrame:
    """Deduplicate valid readings, keeping the last to arrive for each key.

    ``generation`` is 0 for the initial load and increases with every merge.
    """
    latest = F.max(sortable_struct(ARRIVAL_ORDER, "value", "unit"))
    return (
        samples.filter(F.col("component_id").isNotNull() & is_finite("value"))
        .groupBy(*READING_KEYS)
        .agg(latest["value"].alias("value"), latest["unit"].alias("unit"))
        .withColumns({"created": F.lit(generation), "revised": F.lit(generation)})
    )


def merge_readings(readings: DataFrame) -> DataFrame:
    """Merge readings by key, keeping the value from the latest generation."""
    latest = F.max(sortable_struct(["revised"], "value", "unit"))
    return readings.groupBy(*READING_KEYS).agg(
        latest["value"].alias("value"),
        latest["unit"].alias("unit"),
        F.min("created").alias("created"),
        F.max("revised").alias("revised"),
    )


def with_merge_status(readings: DataFrame) -> DataFrame:
    """Label each reading as ``kept``, ``updated`` or ``inserted`` since the initial load."""
    merge_status = (
        F.when(F.col("revised") == 0, "kept")
        .when(F.col("created") == 0, "updated")
        .otherwise("inserted")
    )
    return readings.select(
        "host_id",
        "component_id",
        "event_ts",
        "value",
        "unit",
        merge_status.alias("origin"),
    )


def compute_hourly_totals(samples: DataFrame, is_new: bool) -> DataFrame:
    """Compute counts and sums per series and hour. Unlike means, these merge incrementally."""
    n_new = F.col("n") if is_new else F.lit(0).cast("bigint")
    return hourly_mean(samples).select(
        *SERIES,
        F.col("window_start").alias("hour_start"),
        "n",
        n_new.alias("n_new"),
        "sum_value"
    )


def merge_hourly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per series and hour."""
    sums = [F.sum(name).alias(name) for name in ("n", "n_new", "sum_value")]
    return totals.groupBy(*SERIES, "hour_start").agg(*sums)


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Replace ``sum_value`` with the mean, ``avg_value``."""
    return totals.withColumn("avg_value", F.col("sum_value") / F.col("n")).drop(
        "sum_value"
    )


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """Merge buckets by key, keeping the row from the latest ``generation``.

    The old row is retained if the new one covers only its tail because earlier samples expired.
    """
    row = F.struct(*(name for name in buckets.columns if name not in BUCKET_KEYS))
    old = F.min_by(row, "generation")
    new = F.max_by(row, "generation")
    is_tail = (new["last"] == old["last"]) & (
        new["first"]["event_ts"] > old["first"]["event_ts"]
    )
    merged = buckets.groupBy(*BUCKET_KEYS).agg(
        F.when(is_tail, old).otherwise(new).alias("winner")
    )
    return merged.select(*BUCKET_KEYS, "winner.*")


def filter_outside_spans(stored: DataFrame, samples: DataFrame) -> DataFrame:
    """Return stored rows outside the time range that the samples cover for each series and hour."""
    hour = bucket_number("event_ts", HOUR_S).alias("hour")
    time_ranges = materialize(
        samples.groupBy(*SERIES, hour).agg(
            F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
        )
    )
    is_in_range = F.col("event_ts").between(F.col("first_ts"), F.col("last_ts"))
    joined = join_lookup(
        stored.select("*", hour), time_ranges, [*SERIES, "hour"], "left"
    )
    return joined.filter(~F.coalesce(is_in_range, F.lit(False))).select(*stored.columns)
