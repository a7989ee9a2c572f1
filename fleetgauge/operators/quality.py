"""Data quality checks for monitoring data: invalid readings, coverage gaps and clock skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.components import CORE_PREFIX, PERCENT
from fleetgauge.functions.numbers import is_finite, is_percentage
from fleetgauge.functions.times import (
    DAY_S,
    MINUTE_S,
    SHORT_WINDOW,
    bucket_number,
    is_epoch_seconds,
    utc_day,
)
from fleetgauge.primitives.crowding import reduce_groups
from fleetgauge.primitives.quantiles import percentile_rank, values_at_ranks
from fleetgauge.schemas import ARRIVAL_ORDER, HOST_COMPONENT
from fleetgauge.sources.workspace import materialize

_MINUTES_PER_DAY = DAY_S // MINUTE_S


def sample_quality(samples: DataFrame) -> DataFrame:
    """Count the stored rows that fail each data quality check, per host."""
    finite_value = F.when(is_finite("value"), F.col("value"))
    defect_conditions = {
        "n_unkeyed": F.col("key").isNull(),
        "n_mislabelled": F.col("key") != F.col("component_id"),
        "n_no_value": finite_value.isNull(),
        "n_out_of_range": ~is_percentage(finite_value),
        "n_odd_unit": ~F.col("unit").eqNullSafe(PERCENT),
    }
    reading_keys = [*HOST_COMPONENT, "event_ts"]

    def aggregate_by_reading(df: DataFrame) -> DataFrame:
        return df.groupBy(*reading_keys).agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ],
            (F.min(finite_value) < F.max(finite_value)).alias("conflicting"),
        )

    has_component = F.col("component_id").isNotNull()
    return (
        reduce_groups(samples, reading_keys, ARRIVAL_ORDER, aggregate_by_reading)
        .groupBy("host_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", *defect_conditions)],
            F.sum(F.when(has_component, F.col("n_rows") - 1).otherwise(0)).alias(
                "n_repeats"
            ),
            F.count_if(has_component & F.col("conflicting")).alias("n_conflicts"),
        )
    )


def reporting_coverage(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute covered minutes and reporting gaps for every known host on every day with data."""
    minute = F.pmod(bucket_number("event_ts", MINUTE_S), F.lit(_MINUTES_PER_DAY)).cast(
        "int"
    )
    day = utc_day("event_ts").alias("sample_day")
    coverage = materialize(
        samples.select("host_id", day, minute.alias("minute")).distinct()
    )
    days = (
        coverage.select("sample_day")
        .distinct()
        .agg(F.collect_list("sample_day"))
        .scalar()
    )
    # A sentinel at minute -1 guarantees a row per host and day, and bounds any leading gap.
    sentinels = (
        coverage.select("host_id")
        .union(inventory.select("host_id"))
        .distinct()
        .withColumn("days", days)
        .select(
            "host_id", F.explode("days").alias("sample_day"), F.lit(-1).alias("minute")
        )
    )
    next_minutes = F.array_append(
        F.slice("minutes", 2, _MINUTES_PER_DAY), _MINUTES_PER_DAY
    )
    return (
        coverage.unionByName(sentinels)
        .groupBy("host_id", "sample_day")
        .agg(F.sort_array(F.collect_list("minute")).alias("minutes"))
        .withColumn(
            "gaps",
            F.zip_with("minutes", next_minutes, lambda start, end: end - start - 1),
        )
        .select(
            "host_id",
            "sample_day",
            (F.size("minutes") - 1).alias("covered_minutes"),
            F.array_max("gaps").alias("longest_gap_minutes"),
            F.size(F.array_remove("gaps", 0)).alias("n_gaps"),
        )
    )


def inventory_audit(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconcile the inventory with the hosts and cores observed in the samples."""
    is_numbered_core = F.col("component_id").rlike(rf"\A{CORE_PREFIX}[0-9]+\z")
    observed_hosts = (
        samples.groupBy("host_id", "component_id")
        .agg(F.max("event_ts").alias("last_ts"))
        .groupBy("host_id")
        .agg(
            F.count_if(is_numbered_core).alias("seen_cores"),
            F.max("last_ts").alias("last_seen"),
        )
    )
    inventory_hosts = inventory.select(
        "host_id",
        "hostname",
        F.col("cores").alias("listed_cores"),
        F.lit(True).alias("listed"),
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("last_seen").isNull(), "silent")
        .when(F.col("listed_cores").isNull(), "cores_unknown")
        .when(F.col("seen_cores") != F.col("listed_cores"), "cores_differ")
        .otherwise("ok")
    )
    return (
        inventory_hosts.join(observed_hosts, "host_id", "full")
        .fillna({"seen_cores": 0})
        .withColumn("status", status)
        .drop("listed")
    )


def clock_skew(
    samples: DataFrame, max_skew_ms: int = SHORT_WINDOW.grace_s * 1000
) -> DataFrame:
    """Compute the exact median offset of each host's clock from the record timestamp."""
    is_plausible = is_epoch_seconds("timestamp")
    offset_ms = F.floor(F.col("timestamp") * 1000) - F.unix_millis("event_ts")
    offsets = samples.filter(is_plausible).select(
        "host_id", offset_ms.alias("offset_ms")
    )
    ranks = {"median_offset_ms": percentile_rank(50)}
    return (
        samples.groupBy("host_id")
        .count()
        .join(
            values_at_ranks(offsets, ["host_id"], "offset_ms", ranks), "host_id", "left"
        )
        .fillna({"n": 0})
        .select(
            "host_id",
            F.col("n").alias("n_plausible"),
            (F.col("count") - F.col("n")).alias("n_implausible"),
            "median_offset_ms",
            F.coalesce(F.abs("median_offset_ms") > max_skew_ms, F.lit(False)).alias(
                "skewed"
            ),
        )
    )
