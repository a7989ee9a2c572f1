"""Plans for log maintenance: health metrics, consumer groups and retention."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.payloads import Fields
from fleetgauge.jobs import readers
from fleetgauge.jobs.retention import apply_retention
from fleetgauge.operators import audits
from fleetgauge.operators import log_health as health
from fleetgauge.operators.records import ALERT_FIELDS, METRIC_FIELDS, RECORD_COLUMNS
from fleetgauge.plans.locations import stream_locations
from fleetgauge.sources.tables import read_table, table_path
from fleetgauge.sources.workspace import new_scratch_path
from fleetgauge.streaming import intake
from fleetgauge.streaming.views import run_log_health


def scan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric log into a table, starting from the earliest offset.

    This persists a topic before its retention period expires. Each record is stored exactly once,
    including malformed records.
    """
    return intake.run_log_copy(
        spark, *stream_locations(spark, data_dir, "metric_log")
    ).result()


def tail_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream only the metric records that the dashboard hasn't consumed yet.

    A live view doesn't need old readings, so partitions without a committed offset start from the
    latest offset.
    """
    log_df = read_table(spark, data_dir, "metric_log")
    commits_df = read_table(spark, data_dir, "consumer_offsets")
    resume_offsets = readers.get_resume_offsets(log_df, commits_df, readers.DASHBOARD)
    locations = stream_locations(spark, data_dir, "metric_log")
    return intake.run_log_copy(spark, *locations, after=resume_offsets).result()


def resume_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver unconsumed records to the alert engine and the dashboard, and commit their offsets.

    Each consumer group resumes from its own latest commit, so neither blocks the other. For a
    partition with no commit, the engine starts at the earliest offset and the dashboard at the latest.
    """
    log_df = read_table(spark, data_dir, "metric_log")
    commits_df = read_table(spark, data_dir, "consumer_offsets")

    def resume_group(group: readers.ConsumerGroup) -> DataFrame:
        group_dir = new_scratch_path(spark, group.group_id)
        delivered_df = readers.deliver(
            log_df, commits_df, group, f"{group_dir}/records", f"{group_dir}/commits"
        )
        return delivered_df.select(
            F.lit(group.group_id).alias("group_id"), *RECORD_COLUMNS, "payload"
        )

    return resume_group(readers.ALERT_ENGINE).unionByName(
        resume_group(readers.DASHBOARD)
    )


def expire_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the metric log, then delete records more than 24 hours older than the latest record.

    This keeps raw storage bounded. Expiry is based on event time, regardless of arrival time.
    """
    log_df = read_table(spark, data_dir, "metric_log")
    max_event_us = log_df.agg(F.unix_micros(F.max("event_ts"))).first()[0] or 0
    as_of = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=max_event_us)
    retained_df = apply_retention(
        spark, new_scratch_path(spark, "retained"), as_of, log=log_df
    ).records
    return retained_df.select(
        "part_id", "seq", "host_id", "topic", "key", "event_ts", "payload"
    )


def stream_dedupe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the metric stream to remove producer retries.

    A retried record would otherwise be counted twice in its window and could raise a duplicate
    alert. Records are duplicates if their host, key, timestamp and payload text match.
    """
    dedupe_run = intake.run_dedupe(
        spark, *stream_locations(spark, data_dir, "metric_log")
    )
    return dedupe_run.result().select("host_id", "key", "event_ts", "payload")


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route metric records that arrive after their window's grace period to a side table.

    Streaming windows silently drop these records, so they are retained here for repair. ``clock_ts``
    is the maximum event time seen in the partition when the record arrived.
    """
    late_records_run = intake.run_late_records(
        spark, *stream_locations(spark, data_dir, "metric_log")
    )
    return late_records_run.result().select(*RECORD_COLUMNS, "clock_ts", "missed_hour")


def log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition count, message count and average throughput of each topic.

    This populates the panel that shows whether data is flowing. All records are counted, and
    throughput is measured between the topic's earliest and latest records.
    """
    return health.compute_traffic_stats(_read_metric_and_alert_logs(spark, data_dir))


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the health panel incrementally from the metric and alert streams.

    The state holds one row of counts per partition, so refreshing the panel never rescans old
    records.
    """
    locations = stream_locations(spark, data_dir, "metric_log")
    return run_log_health(
        spark, *locations, alert_log=table_path(data_dir, "alert_log")
    ).result()


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty partitions of each topic.

    A count below the topic's configured partition count means that no keys map to some partitions.
    """
    return log_health(spark, data_dir).select("topic", "n_partitions")


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per topic and host, including malformed records.

    This shows which hosts generate the traffic.
    """
    stats_df = health.compute_traffic_stats(
        _read_metric_and_alert_logs(spark, data_dir), ["topic", "host_id"]
    )
    return stats_df.select("topic", "host_id", "n_messages")


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's average metric throughput between its first and last records.

    This reveals agents that sample too often or too rarely. The rate is 0 when the elapsed time is
    zero.
    """
    stats_df = health.compute_traffic_stats(
        read_table(spark, data_dir, "metric_log"), ["host_id"]
    )
    return stats_df.select("host_id", "n_messages", "elapsed_s", "msgs_per_s")


def throughput_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's message count, throughput and idle time as of the end of every minute.

    The rate is the count divided by the time since the topic's first record, so it falls while a
    topic is idle. This reveals a stopped producer even when ``log_health`` reports a healthy rate.
    """
    return health.throughput_timeline(_read_metric_and_alert_logs(spark, data_dir))


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types found in both logs per day.

    Payload schemas aren't enforced, so this detects schema drift from agent changes. A declared field
    is ``expected``, or ``broken`` if missing or of the wrong type; any other field is ``extra``.
    """

    def detect_drift(log_name: str, expected_fields: Fields) -> DataFrame:
        drift_df = audits.payload_drift(
            read_table(spark, data_dir, log_name), expected_fields
        )
        return drift_df.select(F.lit(log_name).alias("log_name"), "*")

    return detect_drift("metric_log", METRIC_FIELDS).unionByName(
        detect_drift("alert_log", ALERT_FIELDS)
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew in records and bytes, and the top key in each partition.

    Records are keyed by component, which has low cardinality, so one partition can easily hold most
    of a topic's data.
    """
    return health.partition_balance(_read_metric_and_alert_logs(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag, in records, for each consumer group and partition.

    Growing lag delays alerts. Offsets have gaps, so lag is computed by counting unconsumed records.
    Their earliest and latest timestamps are also reported.
    """
    commits_df = read_table(spark, data_dir, "consumer_offsets")
    return health.consumer_lag(_read_metric_and_alert_logs(spark, data_dir), commits_df)


def _read_metric_and_alert_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = read_table(spark, data_dir, "metric_log")
    return metrics_df.unionByName(read_table(spark, data_dir, "alert_log"))
