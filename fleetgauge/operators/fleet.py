"""Fleet-wide capacity reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.components import (
    CPU_TOTAL,
    HOST_LEVEL_COMPONENTS,
    get_resource_type,
)
from fleetgauge.functions.numbers import exceeds, is_percentage
from fleetgauge.functions.times import HOUR_S, bucket_start, utc_day
from fleetgauge.operators.inventory import with_host_labels
from fleetgauge.operators.rules import CPU_OVERLOAD
from fleetgauge.operators.windows import hourly_mean, keyed_samples
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.primitives.quantiles import medians, percentile_rank, values_at_ranks
from fleetgauge.primitives.ranking import top_rows
from fleetgauge.schemas import SERIES
from fleetgauge.sources.workspace import materialize


def fleet_utilisation(samples: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute hourly usage by site and role, weighting hosts equally regardless of sample rate."""
    host_means = hourly_mean(keyed_samples(samples, *HOST_LEVEL_COMPONENTS.values()))
    return (
        with_host_labels(host_means, inventory, "site", "host_role")
        .groupBy(F.col("window_start").alias("hour_start"), "site", "host_role", "key")
        .agg(
            F.count("*").alias("n_hosts"),
            F.avg("avg_value").alias("avg_value"),
            F.max("avg_value").alias("max_host_mean"),
        )
    )


def busiest_hosts(samples: DataFrame, inventory: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` hosts by mean CPU load per day and site, with their prior-day load."""
    host_window = Window.partitionBy("host_id").orderBy(F.unix_date("sample_day"))
    daily_cpu = (
        keyed_samples(samples, CPU_TOTAL)
        .groupBy("host_id", utc_day("event_ts").alias("sample_day"))
        .agg(F.count("*").alias("n"), F.avg("value").alias("avg_cpu"))
        .withColumn(
            "previous_avg_cpu", F.max("avg_cpu").over(host_window.rangeBetween(-1, -1))
        )
    )
    with_site = with_host_labels(daily_cpu, inventory, "site")
    # Round so that floating-point summation order cannot affect tie-breaking.
    order_by = [F.round("avg_cpu", 6).desc(), "host_id"]
    return top_rows(with_site, ["sample_day", "site"], order_by, n).select(
        "sample_day", "site", "pos", "host_id", "n", "avg_cpu", "previous_avg_cpu"
    )


def daily_percentiles(
    samples: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles per series and day, without interpolation."""
    daily_samples = keyed_samples(samples).withColumn("sample_day", utc_day("event_ts"))
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    return values_at_ranks(daily_samples, [*SERIES, "sample_day"], "value", ranks)


def rightsize_hosts(
    samples: DataFrame,
    inventory: DataFrame,
    target_load: float = CPU_OVERLOAD.threshold,
) -> DataFrame:
    """Compute the cores each inventory host needs to keep its p95 CPU load within the target."""
    cpu_samples = keyed_samples(samples, CPU_TOTAL).filter(is_percentage("value"))
    host_p95 = values_at_ranks(
        cpu_samples, ["host_id"], "value", {"p95_cpu": percentile_rank(95)}
    )
    cores = F.col("cores")
    p95_cpu = F.col("p95_cpu")
    needed_cores = F.col("needed_cores")
    min_cores = F.greatest(F.ceil(cores * p95_cpu / target_load), F.lit(1))
    advice = (
        F.when(needed_cores < cores, "shrink")
        .when(needed_cores == cores, "keep")
        .when(needed_cores > cores, "grow")
        .otherwise("unknown")
    )
    return (
        inventory.join(host_p95, "host_id", "left")
        .withColumn(
            "needed_cores", F.when((cores > 0) & p95_cpu.isNotNull(), min_cores)
        )
        .select("host_id", "cores", "p95_cpu", "needed_cores", advice.alias("advice"))
    )


def usage_heatmap(samples: DataFrame) -> DataFrame:
    """Count readings per hour, resource and 10% band. Bands -1 and 10 hold out-of-range values."""
    value = F.col("value")
    band = F.when(value < 0, -1).when(value > 100, 10).when(value == 100, 9)
    hour_resource_window = Window.partitionBy("hour_start", "resource")
    return (
        keyed_samples(samples)
        .groupBy(
            bucket_start("event_ts", HOUR_S).alias("hour_start"),
            get_resource_type("key").alias("resource"),
            band.otherwise(F.floor(value / 10)).cast("int").alias("band"),
        )
        .agg(
            F.count("*").alias("n_samples"),
            F.count_distinct("host_id").alias("n_hosts"),
        )
        .withColumn(
            "share", F.col("n_samples") / F.sum("n_samples").over(hour_resource_window)
        )
    )


def peer_outliers(
    samples: DataFrame,
    inventory: DataFrame,
    mad_threshold: float = 3.0,
    min_peers: int = 3,
) -> DataFrame:
    """Flag mean CPU load outliers within each host role using median absolute deviation (MAD)."""
    keys = ["host_role"]
    host_means = materialize(
        keyed_samples(samples, CPU_TOTAL)
        .groupBy("host_id")
        .agg(F.avg("value").alias("avg_cpu"))
        .join(inventory.select("host_id", *keys).dropna(), "host_id")
    )
    peer_medians = medians(host_means, keys, "avg_cpu").toDF(
        *keys, "n_peers", "peer_median"
    )
    deviations = join_lookup(host_means, peer_medians, keys).withColumn(
        "distance", F.abs(F.col("avg_cpu") - F.col("peer_median"))
    )
    mads = medians(deviations, keys, "distance").select(
        *keys, F.col("median").alias("peer_mad")
    )
    exceeds_threshold = exceeds("distance", mad_threshold * F.col("peer_mad"))
    return (
        join_lookup(deviations, mads, keys)
        .withColumn("is_outlier", (F.col("n_peers") >= min_peers) & exceeds_threshold)
        .select(
            "host_id",
            *keys,
            "avg_cpu",
            "n_peers",
            "peer_median",
            "peer_mad",
            "is_outlier",
        )
    )
