"""On-call plans that reduce alert noise and compare alerts with reported incidents."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import incidents, racks, triage
from fleetgauge.operators.records import labelled_alerts
from fleetgauge.sources.tables import read_table, read_tables


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications to send, suppressing duplicates for five minutes after each one.

    The rules fire on every reading, which is too noisy for paging. Alerts are duplicates if they
    have the same host, component and severity.
    """
    return triage.alert_cooldown(_read_alerts(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise alerts by host and component, returning one row per episode.

    Counts distinct problems rather than individual alerts. A two-minute gap ends an episode.
    """
    return triage.alert_episodes(_read_alerts(spark, data_dir))


def alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical alerts with a warning on the same host in the preceding ten minutes.

    These show which warnings are worth acting on early.
    """
    return triage.alert_escalations(_read_alerts(spark, data_dir))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its hostname and the latest readings as of the alert time.

    Saves the on-call engineer from checking the dashboard. Readings older than five minutes are
    ignored.
    """
    samples, inventory = read_tables(
        spark, data_dir, "metric_samples", "host_inventory"
    )
    return triage.alert_context(_read_alerts(spark, data_dir), samples, inventory)


def noisiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten host components by alert count for each day.

    Their share of the day's alerts shows how much noise fixing them would remove.
    """
    return triage.noisiest_series(_read_alerts(spark, data_dir))


def daily_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily alerts and affected hosts by site and severity, with subtotals.

    This is the summary for the daily handover. ``level`` identifies the grouping set, and subtotal
    rows contain ``all`` in each rolled-up column.
    """
    inventory = read_table(spark, data_dir, "host_inventory")
    return triage.daily_alert_report(_read_alerts(spark, data_dir), inventory)


def co_alerting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-rack hosts that overload together to find likely shared failure domains.

    Two hosts are linked if their total-CPU alerts fall in the same 40-second window at least twice.
    Groups are the connected components, and every inventory host belongs to exactly one.
    """
    return racks.co_alerting_groups(
        *read_tables(spark, data_dir, "alert_log", "host_inventory")
    )


def incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts and time to detection for each reported incident.

    An incident without alerts indicates a gap in the rules. Incidents with no end time are assumed
    to last one hour.
    """
    reported_incidents = read_table(spark, data_dir, "incidents")
    return incidents.incident_detection(
        reported_incidents, _read_alerts(spark, data_dir)
    )


def alert_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of alerts raised during a reported incident, to find noisy rules.

    Returns one row per day, component and severity. An alert that matches several overlapping
    incidents is counted once.
    """
    reported_incidents = read_table(spark, data_dir, "incidents")
    return incidents.alert_precision(_read_alerts(spark, data_dir), reported_incidents)


def host_incident_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total incident duration per host and day, for availability reporting.

    Overlapping intervals are counted once, and incidents are split at midnight.
    """
    return incidents.host_incident_time(read_table(spark, data_dir, "incidents"))


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_alerts(read_table(spark, data_dir, "alert_log"))
