"""Incrementally maintained tables for dashboards. None of them drop late records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.functions.times import DAY_S, bucket_number
from fleetgauge.operators import log_health, racks, sketches, views
from fleetgauge.operators.archive import filter_non_blank_lines, number_lines
from fleetgauge.schemas import HOST_COMPONENT
from fleetgauge.sources.logs import read_log_stream, read_log_stream_from_latest
from fleetgauge.sources.segments import read_file_stream
from fleetgauge.sources.stored import StoredTable
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    for_each_batch,
    prepare_stream_source,
    is_new_batch,
    maintain_table,
    maintain_view,
)


def run_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    from_end: bool = False,
    until_now: bool = False,
) -> Run:
    """Track each host's message count, throughput, gauges and CPU chart from the raw metric log.

    With ``from_end``, records already in the log when the view first started are skipped. With
    ``until_now``, throughput is measured up to read time, so it falls when input stops.
    """
    if from_end:
        log_df = read_log_stream_from_latest(spark, source, state, pace.files_per_batch)
    else:
        log_df = read_log_stream(spark, source, pace.files_per_batch)
    run = maintain_view(
        log_df, views.dashboard_state, views.merge_dashboards, output, state, pace
    )
    return run.shown_as(lambda df: views.dashboard(df, _as_of(until_now)))


def run_alert_feed(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    from_archiver: bool = False,
) -> Run:
    """Track the latest non-blank lines of each archive file. A missing archive gives an empty feed.

    The source is a table of numbered lines or, with ``from_archiver``, the archiver's output.
    """
    archive_path = f"{source}/lines" if from_archiver else source
    build_feed = views.feed_state
    if not prepare_stream_source(spark, archive_path, pace):
        return Run(
            None, lambda: build_feed(spark.createDataFrame([], schemas.ARCHIVE_LINES))
        )
    if from_archiver:
        text_df = read_file_stream(
            spark, archive_path, "line string", pace.files_per_batch, "text"
        )
        lines_df = number_lines(text_df)
    else:
        lines_df = read_file_stream(
            spark, archive_path, schemas.ARCHIVE_LINES, pace.files_per_batch
        )
    return maintain_view(
        filter_non_blank_lines(lines_df), build_feed, build_feed, output, state, pace
    )


def run_log_health(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    alert_log: str,
    until_now: bool = False,
) -> Run:
    """Track the partitions, message count and average throughput of the metric and alert topics.

    With ``until_now``, throughput is measured up to read time.
    """
    metrics_df, alerts_df = (
        read_log_stream(spark, location, pace.files_per_batch)
        for location in (source, alert_log)
    )
    traffic_df = metrics_df.unionByName(alerts_df).select(
        "topic", "part_id", "event_ts"
    )
    table = StoredTable(spark, output)
    aggregate = log_health.traffic_state
    merge = log_health.merge_traffic
    query = maintain_table(traffic_df, table, aggregate, merge, state, pace)
    return Run(
        query,
        lambda: log_health.build_traffic_report(table.read(), as_of=_as_of(until_now)),
    )


def run_charts(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Track the last readings received for each host component, from a table of typed samples."""
    samples_df = read_file_stream(spark, source, schemas.SAMPLES, pace.files_per_batch)
    projected_df = samples_df.drop("key", "timestamp", "unit")
    run = maintain_view(
        projected_df, views.chart_state, views.chart_state, output, state, pace
    )
    return run.shown_as(views.chart_points)


def run_summary(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Track the message count and the last value received for each host component."""
    log_df = read_log_stream(spark, source, pace.files_per_batch)
    run = maintain_view(
        log_df, views.summary_state, views.merge_latest, output, state, pace
    )
    return run.shown_as(lambda df: df.select(*HOST_COMPONENT, "latest.value", "n"))


def run_latest_state(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Track each host component's latest valid reading. Late records never overwrite newer ones."""
    log_df = read_log_stream(spark, source, pace.files_per_batch)
    run = maintain_view(
        log_df, views.newest_state, views.merge_latest, output, state, pace
    )
    columns = [*HOST_COMPONENT, "latest.event_ts", "latest.value", "latest.unit", "n"]
    return run.shown_as(lambda df: df.select(*columns))


def run_rack_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    inventory: DataFrame,
) -> Run:
    """Track windows with several critical hosts in one rack, updating them for late alerts."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return racks.aggregate_rack_state(batch_df, inventory)

    log_df = read_log_stream(spark, source, pace.files_per_batch)
    table = StoredTable(spark, output, bucket_number("window_start", DAY_S))
    query = maintain_table(
        log_df, table, aggregate_batch, racks.merge_racks, state, pace
    )
    return Run(query, lambda: racks.detect_rack_events(table.read()))


def run_heavy_senders(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    counters: int = sketches.SENDER_COUNTERS,
) -> Run:
    """Track hosts that sent at least 1% of all records, using a fixed-size heavy-hitters sketch."""
    table = StoredTable(spark, output)
    table.create(StructType.fromDDL("host_id bigint, count bigint"))

    def read_totals() -> tuple[int, int]:
        progress = table.progress()
        return progress.get("n_total", 0), progress.get("cuts", 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, batch_id):
            return
        counts_df = table.read().unionByName(batch_df.withColumn("count", F.lit(1)))
        trimmed_df, decrement = sketches.trim_counters(counts_df, counters)
        n_total, total_decrement = read_totals()
        progress = {
            "batch": batch_id,
            "n_total": n_total + batch_df.count(),
            "cuts": total_decrement + decrement,
        }
        table.replace(trimmed_df, progress)

    senders_df = read_log_stream(spark, source, pace.files_per_batch).select("host_id")
    query = for_each_batch(senders_df, process_batch, output, state, pace)
    return Run(query, lambda: sketches.heavy_senders(table.read(), *read_totals()))


def _as_of(until_now: bool) -> Column | None:
    return F.current_timestamp() if until_now else None
