"""Reports on fleet capacity and monitoring data quality."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import audits, fleet, quality
from fleetgauge.sources.tables import read_table, read_tables


def fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly CPU, RAM and disk usage by site and role, weighting hosts equally.

    Provides an overview for capacity planning. A site or role missing from the inventory is
    reported as ``unknown``.
    """
    return fleet.fleet_utilisation(*_read_samples_and_inventory(spark, data_dir))


def busiest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hosts by mean CPU load per site and day.

    Includes the previous day's mean to show whether the high load is new.
    """
    return fleet.busiest_hosts(*_read_samples_and_inventory(spark, data_dir))


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily median, 95th and 99th percentiles of each series.

    These show peaks that the mean hides. Uses the nearest-rank method, so each percentile is an
    observed value.
    """
    return fleet.daily_percentiles(read_table(spark, data_dir, "metric_samples"))


def rightsize_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a core count for each host in the inventory.

    The aim is to keep a host's 95th-percentile load within the 85% overload threshold.
    """
    return fleet.rightsize_hosts(*_read_samples_and_inventory(spark, data_dir))


def usage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly histogram of readings per resource type, in bins of ten percentage points.

    Shows whether the fleet is evenly loaded or split between idle and saturated hosts.
    """
    return fleet.usage_heatmap(read_table(spark, data_dir, "metric_samples"))


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hosts whose CPU load is an outlier among hosts with the same role.

    Hosts with the same role should have similar load. Uses the median and median absolute deviation
    (MAD) so that outliers don't skew the baseline.
    """
    return fleet.peer_outliers(*_read_samples_and_inventory(spark, data_dir))


def sample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, out-of-range, mislabelled, duplicate and conflicting readings per host.

    Indicates how reliable a host's alerts and reports are.
    """
    return quality.sample_quality(read_table(spark, data_dir, "metric_samples"))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes covered and the longest reporting gap per host and day.

    An absence of alerts is only meaningful if the host was reporting. Hosts and days with no
    samples are included.
    """
    return quality.reporting_coverage(*_read_samples_and_inventory(spark, data_dir))


def inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the inventory for unlisted hosts, non-reporting hosts and core count mismatches.

    The inventory is maintained manually, and the site and rack reports depend on its accuracy.
    """
    return quality.inventory_audit(*_read_samples_and_inventory(spark, data_dir))


def clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hosts whose clock differs from the record timestamp by more than the grace period.

    Clock skew misaligns a host's logs with its alerts. Uses the median offset, which is robust to
    isolated bad timestamps.
    """
    return quality.clock_skew(read_table(spark, data_dir, "metric_samples"))


def lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings missing from partially delivered sampling ticks.

    These violate the agents' lossless delivery guarantee. A complete tick contains total CPU, RAM,
    disk and every core present in most of the host's ticks that day. Values are not checked.
    """
    return audits.lost_readings(read_table(spark, data_dir, "metric_samples"))


def _read_samples_and_inventory(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "metric_samples", "host_inventory")
