"""Dashboard views. "Latest" refers to arrival order, not event time.

Live views are stored as mergeable state: ``x_state`` converts records to state rows, and
``merge_x`` reduces any number of state rows to one per key. Merging is associative and
commutative, so batch boundaries and delivery order don't affect a view.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import sortable_struct
from fleetgauge.functions.components import CPU_TOTAL, DISK, GAUGES, RAM
from fleetgauge.functions.numbers import is_finite, ratio_or_zero
from fleetgauge.functions.times import seconds_between
from fleetgauge.operators.log_health import (
    merged_traffic_aggregates,
    single_record_traffic_exprs,
)
from fleetgauge.operators.records import (
    IGNORED,
    finite_metrics,
    parse_metrics,
    route_components,
    with_lenient_fields,
)
from fleetgauge.primitives.ranking import last_rows
from fleetgauge.schemas import ARRIVAL_ORDER, HOST_COMPONENT, TIME_ORDER
from fleetgauge.sources.workspace import materialize

# Readings per chart, alerts per feed, and the value shown for a gauge with no readings.
CHART_POINTS = 60
FEED_LINES = 15
DEFAULT_GAUGE_VALUE = 0.0


def latest_values(samples: DataFrame, components: Sequence[str] = GAUGES) -> DataFrame:
    """Return the latest gauge values for every host with at least one sample."""
    latest = (
        samples.filter(F.col("component_id").isin(*components) & is_finite("value"))
        .groupBy(*HOST_COMPONENT)
        .agg(F.max(sortable_struct(ARRIVAL_ORDER, "value", "event_ts")).alias("latest"))
    )
    return (
        samples.select("host_id")
        .distinct()
        .withColumn("component_id", F.explode(F.lit(list(components))))
        .join(latest, list(HOST_COMPONENT), "left")
        .select(
            *HOST_COMPONENT,
            _gauge_value(F.col("latest")).alias("value"),
            "latest.event_ts",
        )
    )


def chart_state(samples: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Return the last ``n`` finite readings per host component. Also merges chart states."""
    readings = samples.filter(
        F.col("component_id").isNotNull() & is_finite("value")
    ).select(*HOST_COMPONENT, *ARRIVAL_ORDER, "event_ts", "value")
    return last_rows(readings, HOST_COMPONENT, ARRIVAL_ORDER, n).drop("pos")


def chart_points(state: DataFrame) -> DataFrame:
    """Number each chart's readings in arrival order."""
    pos = F.row_number().over(
        Window.partitionBy(*HOST_COMPONENT).orderBy(*ARRIVAL_ORDER)
    )
    return state.select(*HOST_COMPONENT, pos.alias("pos"), "seq", "event_ts", "value")


def recent_alerts(alerts: DataFrame, n: int = FEED_LINES) -> DataFrame:
    """Return the last ``n`` alerts per host, newest first, including duplicates."""
    return last_rows(alerts, ["host_id"], ARRIVAL_ORDER, n)


def feed_state(lines: DataFrame, n: int = FEED_LINES) -> DataFrame:
    """Return the last ``n`` lines per file, newest first. Also merges feed states."""
    latest_lines = last_rows(lines, ["file_id"], ["line_no"], n)
    return latest_lines.select("file_id", "pos", "line_no", "host_id", "line")


def dashboard_state(log: DataFrame) -> DataFrame:
    """Build each host's dashboard state: message count, time range, gauges and CPU chart."""
    decoded = materialize(with_lenient_fields(log).drop("key", "decodable"))
    routed = route_components(decoded.drop("event_ts")).filter(
        F.col("route") != IGNORED
    )
    reading = sortable_struct(ARRIVAL_ORDER, "value")
    component = F.col("component_id")
    panels = last_rows(routed, HOST_COMPONENT, ARRIVAL_ORDER, CHART_POINTS).select(
        "host_id",
        F.when(component == RAM, reading).alias("ram"),
        F.when(component == DISK, reading).alias("disk"),
        F.when(component == CPU_TOTAL, F.array(reading)).alias("chart"),
    )
    traffic_stats = (
        decoded.withColumns(single_record_traffic_exprs())
        .groupBy("host_id")
        .agg(*merged_traffic_aggregates())
    )
    return merge_dashboards(traffic_stats.unionByName(panels, allowMissingColumns=True))


def merge_dashboards(states: DataFrame) -> DataFrame:
    """Merge dashboard states into one row per host."""
    newest_first = F.sort_array(F.flatten(F.collect_list("chart")), asc=False)
    return states.groupBy("host_id").agg(
        *merged_traffic_aggregates(),
        F.max("ram").alias("ram"),
        F.max("disk").alias("disk"),
        F.slice(newest_first, 1, CHART_POINTS).alias("chart"),
    )


def dashboard(state: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Build the dashboard, measuring throughput from the first record to the last or ``as_of``."""
    end_ts = F.max("last_ts") if as_of is None else as_of
    elapsed_s = state.agg(seconds_between(F.min("first_ts"), end_ts)).scalar()
    return state.withColumn("elapsed_s", elapsed_s).select(
        "host_id",
        "n_messages",
        ratio_or_zero("n_messages", "elapsed_s").alias("msgs_per_s"),
        _gauge_value(F.col("ram")).alias("ram"),
        _gauge_value(F.col("disk")).alias("disk"),
        F.reverse("chart.value").alias("cpu_history"),
    )


def summary_state(log: DataFrame) -> DataFrame:
    """Return the message count and latest reading per host component (null if undecodable)."""
    latest = sortable_struct(ARRIVAL_ORDER, "value").alias("latest")
    return merge_latest(
        with_lenient_fields(log).select("*", latest, F.lit(1).alias("n"))
    )


def newest_state(log: DataFrame) -> DataFrame:
    """Return each host component's valid reading count and latest reading by event time."""
    latest = sortable_struct(TIME_ORDER, "value", "unit").alias("latest")
    return merge_latest(
        finite_metrics(parse_metrics(log)).select("*", latest, F.lit(1).alias("n"))
    )


def merge_latest(states: DataFrame) -> DataFrame:
    """Merge states into one ``latest`` reading and count ``n`` per host component."""
    return states.groupBy(*HOST_COMPONENT).agg(
        F.max("latest").alias("latest"), F.sum("n").alias("n")
    )


def _gauge_value(latest: Column) -> Column:
    return F.when(latest.isNull(), DEFAULT_GAUGE_VALUE).otherwise(latest["value"])
