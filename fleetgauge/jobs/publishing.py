"""Publish snapshots and alerts to their logs in event-time order, as consumers read by offset."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.functions.components import HOST_LEVEL_COMPONENTS
from fleetgauge.operators.records import encode_alerts, encode_metrics, with_event_time
from fleetgauge.operators.snapshots import unpivot_snapshots
from fleetgauge.sources.logs import (
    append_records,
    resolve_batch_id,
    get_last_batch_time,
)
from fleetgauge.sources.segments import read_files
from fleetgauge.sources.workspace import materialize

# A snapshot expands to a dozen or more JSON records, so tasks are sized by rows, not bytes.
MIN_TASK_SNAPSHOTS = 5_000
# Sort and encode volume grows with each host's core count, so the task limit is in readings.
MAX_TASK_READINGS = 2_000_000

_ALERT_ORDER = ("event_ts", *schemas.SERIES, "seq")


def publish_snapshots(spark: SparkSession, snapshots: str, log: str) -> str:
    """Append one keyed JSON record per reading to the metric log and return the input's tag.

    The tag is a content digest of the snapshots, stored with the records as an idempotency key.
    A log directory never receives the same input twice; any other input is appended in full.
    """
    snapshots_df = read_files(spark, snapshots, schemas.SNAPSHOTS)
    summary = _summarize_snapshots(snapshots_df)
    if (batch := resolve_batch_id(spark, log, summary.tag)) is not None:
        _append_snapshots(snapshots_df, summary, log, batch)
    return summary.tag


def publish_alerts(alerts: DataFrame, log: str, tag: str | None = None) -> None:
    """Backfill the alert log from ``alerts_with_lineage``, using event time as the emit time.

    A log directory accepts each ``tag`` only once. It defaults to a content digest of the alerts.
    """
    # A global sort samples its input first, which would evaluate the rules on all readings twice.
    alerts = materialize(alerts)
    if tag is None:
        tag = alerts.agg(_content_digest("rule", "part_id", *_ALERT_ORDER)).first()[0]
    if (batch := resolve_batch_id(alerts.sparkSession, log, tag)) is not None:
        encode = partial(encode_alerts, emitted_at=F.col("event_ts"))
        append_records(alerts.orderBy(*_ALERT_ORDER), log, batch, encode, tag)


def emit_snapshots(snapshots_df: DataFrame, log: str, batch: int) -> None:
    """Append one micro-batch of snapshots to the metric log."""
    _append_snapshots(snapshots_df, _summarize_snapshots(snapshots_df), log, batch)


def emit_alerts(alerts: DataFrame, log: str, batch: int) -> None:
    """Append one micro-batch of alerts with lineage to the log, stamped with the current time."""
    encode = partial(encode_alerts, emitted_at=F.current_timestamp())
    append_records(alerts.orderBy(*_ALERT_ORDER), log, batch, encode)


def _append_snapshots(
    snapshots_df: DataFrame, summary: Row, log: str, batch: int
) -> None:
    """Append snapshots to the metric log in event-time order.

    Invalid timestamps fall back to the latest known one, so they never advance event time.
    """
    spark = snapshots_df.sparkSession
    fallback = F.timestamp_micros(
        F.lit(summary.newest_us or get_last_batch_time(spark, log) or 0)
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, summary.n // MIN_TASK_SNAPSHOTS + 1
    )
    n_partitions = max(
        parallelism, math.ceil((summary.n_readings or 0) / MAX_TASK_READINGS)
    )
    # Break ties by scan position so that heavily duplicated timestamps can span partitions.
    sorted_df = (
        with_event_time(snapshots_df, "timestamp", fallback)
        .withColumn("place", F.monotonically_increasing_id())
        .repartitionByRange(n_partitions, "event_ts", "place")
        .sortWithinPartitions("event_ts", "place")
        .select(*snapshots_df.columns)
    )

    def encode(df: DataFrame) -> DataFrame:
        return encode_metrics(unpivot_snapshots(df), fallback)

    append_records(sorted_df, log, batch, encode, summary.tag)


def _summarize_snapshots(snapshots_df: DataFrame) -> Row:
    max_event_us = F.unix_micros(F.max("event_ts")).alias("newest_us")
    timestamped_df = with_event_time(snapshots_df, "timestamp", fallback=F.lit(None))
    tag = _content_digest(*snapshots_df.columns).alias("tag")
    n_cores = F.coalesce(F.array_size("cpu_cores"), F.lit(0))
    n_readings = F.sum(n_cores + len(HOST_LEVEL_COMPONENTS)).alias("n_readings")
    return timestamped_df.agg(
        F.count("*").alias("n"), n_readings, max_event_us, tag
    ).first()


def _content_digest(*columns: str) -> Column:
    """Return an aggregate that computes an order-independent digest of the rows."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(20)"))
    return F.concat_ws("_", F.count("*"), hash_sum)
