"""Plans for dashboard views, computed in batch or updated incrementally from a stream."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import views
from fleetgauge.operators.records import with_alert_fields
from fleetgauge.plans.locations import stream_locations
from fleetgauge.sources.tables import read_table
from fleetgauge.streaming import views as live


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's latest RAM and disk readings, defaulting to zero if there are none.

    This populates dashboard gauges from historical data. As in the streaming view, readings are
    ordered by arrival, not by timestamp.
    """
    return views.latest_values(read_table(spark, data_dir, "metric_samples"))


def recent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 readings received per host and component, oldest first.

    These are the data points for dashboard charts. No age limit is applied.
    """
    return views.chart_points(
        views.chart_state(read_table(spark, data_dir, "metric_samples"))
    )


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 15 alerts received per host, newest first.

    This populates a host's alert panel directly from the alert log, without deduplication.
    """
    recent_df = views.recent_alerts(
        with_alert_fields(read_table(spark, data_dir, "alert_log"))
    )
    return recent_df.select(
        "host_id", "pos", "seq", "event_ts", "component_id", "severity", "message"
    )


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each host's CPU chart, gauges, message count and throughput.

    This reads the raw log independently, so it works while the alert engine is down. Records that
    can't be decoded are counted and skipped.
    """
    return live.run_dashboard(
        spark, *stream_locations(spark, data_dir, "metric_log")
    ).result()


def live_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest 15 non-blank lines of each growing archive file.

    This populates the dashboard's alert panel, newest line first. Lines are displayed unparsed.
    """
    return live.run_alert_feed(
        spark, *stream_locations(spark, data_dir, "archive_lines")
    ).result()


def stream_recent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the last 60 readings per host and component.

    This is the streaming version of ``recent_samples``, for charting any component.
    """
    return live.run_charts(
        spark, *stream_locations(spark, data_dir, "metric_samples")
    ).result()


def stream_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the message count and last value per host and component.

    Records whose component can't be parsed are counted under a null component, which helps identify
    faulty agents.
    """
    return live.run_summary(
        spark, *stream_locations(spark, data_dir, "metric_log")
    ).result()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per host and component, by event time.

    Other systems can query this for the fleet's current state. Late records never overwrite newer
    ones, and a correction with the same timestamp replaces the original.
    """
    return live.run_latest_state(
        spark, *stream_locations(spark, data_dir, "metric_log")
    ).result()


def stream_rack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of five-minute windows with critical alerts from multiple hosts in a rack.

    Correlated alerts within a rack suggest a power, cooling or switch problem. Late alerts update
    their window.
    """
    locations = stream_locations(spark, data_dir, "alert_log")
    inventory_df = read_table(spark, data_dir, "host_inventory")
    return live.run_rack_alerts(spark, *locations, inventory=inventory_df).result()


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy-hitter hosts in the metric stream using fixed-size state.

    Every host with at least 1% of the records is listed, with a count error below 0.1% of the total
    record count.
    """
    return live.run_heavy_senders(
        spark, *stream_locations(spark, data_dir, "metric_log")
    ).result()
