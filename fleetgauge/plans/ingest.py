"""Plans for ingestion: converting snapshots to records, and raw records to typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs import loading
from fleetgauge.jobs.publishing import publish_snapshots
from fleetgauge.operators import records, snapshots
from fleetgauge.operators.windows import finite_samples
from fleetgauge.plans.locations import stream_locations
from fleetgauge.sources.logs import read_log
from fleetgauge.sources.stored import write_table
from fleetgauge.sources.tables import read_table, table_path
from fleetgauge.sources.workspace import new_scratch_path
from fleetgauge.streaming.intake import run_publisher


def unpivot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each snapshot into one row per reading.

    The log stores individual readings, so this is the first step of publishing. Snapshots without a
    timestamp and non-finite readings are dropped.
    """
    return snapshots.unpivot_snapshots(read_table(spark, data_dir, "host_snapshots"))


def pivot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored readings into one wide row per host and timestamp.

    This puts the components side by side for analysis. Readings are deduplicated by keeping the last
    to arrive, and a missing core leaves a null at its array index.
    """
    return snapshots.pivot_snapshots(read_table(spark, data_dir, "metric_samples"))


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split snapshots into valid and invalid, and count the validation results per host.

    Run this before publishing to find faulty agents. Each snapshot is labelled with its first failed
    check, in order: timestamp, gauges, cores, and consistency of total and per-core CPU load.
    """
    snapshots_df = read_table(spark, data_dir, "host_snapshots")
    valid_df, invalid_df = loading.load_snapshots(
        snapshots_df, new_scratch_path(spark, "snapshots")
    )
    return snapshots.verdict_counts(valid_df.unionByName(invalid_df))


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots to a metric log as keyed JSON records, and read the log back.

    This log is the source for all downstream jobs. Each finite reading becomes one record, keyed by
    component, and each key always maps to the same one of three partitions.
    """
    log_path = new_scratch_path(spark, "metric-log")
    publish_snapshots(spark, table_path(data_dir, "host_snapshots"), log_path)
    published_df = records.parse_metrics(read_log(spark, log_path))
    return published_df.select("host_id", "key", "part_id", *records.METRIC_FIELDS)


def stream_publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshots to a metric log as they arrive, and read the log back.

    This is the streaming version of ``publish_metrics``. Offsets are assigned in sample time order
    within each micro-batch, and restarts produce no duplicates.
    """
    publisher_run = run_publisher(
        spark, *stream_locations(spark, data_dir, "host_snapshots")
    )
    published_df = records.parse_metrics(publisher_run.result())
    return published_df.select("host_id", "key", *records.METRIC_FIELDS)


def parse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid metric log records into a typed table, and quarantine the rest.

    Downstream jobs can then skip parsing. A valid payload is a single standard JSON object with
    numeric ``timestamp`` and ``value`` fields and string ``component_id`` and ``unit`` fields.
    """
    log_df = read_table(spark, data_dir, "metric_log")
    return loading.load_metrics(log_df, new_scratch_path(spark, "metrics")).accepted


def reject_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every invalid metric record with its raw payload and rejection reason.

    The reason is ``empty``, ``not_object``, ``missing_field`` or ``wrong_type``, which tells the
    agent's owner what to fix.
    """
    rejected_df = records.reject_metrics(read_table(spark, data_dir, "metric_log"))
    return write_table(rejected_df, new_scratch_path(spark, "rejects"), compact=True)


def parse_metrics_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metric log with the dashboard's defaults, and route each reading.

    Live views favour partial data over none: a missing component defaults to an empty string and a
    missing value to zero. Only payloads that aren't JSON objects are skipped.
    """
    return records.parse_metrics_lenient(read_table(spark, data_dir, "metric_log"))


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that a dashboard displays, each with its target panel.

    Total CPU is routed to the ``history`` chart, and RAM and disk to a ``gauge``. Per-core readings
    are excluded.
    """
    routed_df = records.route_components(
        finite_samples(read_table(spark, data_dir, "metric_samples"))
    )
    displayed_df = routed_df.filter(F.col("route") != records.IGNORED)
    return displayed_df.select(
        "part_id", "seq", "host_id", "component_id", "value", "route"
    )


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each stored reading's event time to its agent timestamp, if that is in a valid range.

    Use this when records were buffered in transit, making their record timestamps unreliable. The
    original timestamp is preserved as ``record_ts``.
    """
    samples_df = read_table(spark, data_dir, "metric_samples")
    renamed_df = samples_df.withColumnRenamed("event_ts", "record_ts")
    event_time_df = records.with_event_time(
        renamed_df, "timestamp", fallback=F.col("record_ts")
    )
    return event_time_df.select(*records.RECORD_COLUMNS, "record_ts")


def scan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid alert log records into a typed table, with each alert's delay.

    The delay between observing a condition and emitting its alert measures engine latency.
    Invalid records are quarantined with their raw payload.
    """
    log_df = read_table(spark, data_dir, "alert_log")
    return loading.load_alerts(log_df, new_scratch_path(spark, "alerts")).accepted
