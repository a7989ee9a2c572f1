"""Baselines, forecasts and classifiers fitted on historical data."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.learning import baselines, classifiers, usage
from fleetgauge.learning.level_shifts import detect_level_shifts
from fleetgauge.learning.root_cause import evaluate_ranking, rank_root_causes
from fleetgauge.operators.records import labelled_alerts
from fleetgauge.sources.tables import read_table, read_tables


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each series.

    Provides a basis for per-host thresholds that is not inflated by past incidents. Readings more
    than three standard deviations from the mean are dropped, for up to ten iterations.
    """
    return baselines.compute_clipped_baselines(
        read_table(spark, data_dir, "metric_samples")
    )


def seasonal_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest day's CPU windows with the baseline for their role and hour of day.

    Load that is normal at noon can be anomalous at night. A window is ``high`` or ``low`` if it is
    more than three standard deviations from the baseline computed over earlier days.
    """
    samples, inventory = read_tables(
        spark, data_dir, "metric_samples", "host_inventory"
    )
    return baselines.seasonal_baseline_alerts(samples, inventory)


def snapshot_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot's combination of CPU, RAM and disk against its host's distribution.

    Detects multivariate anomalies in which no single reading exceeds a threshold. Hosts with fewer
    than 30 snapshots get a null score.
    """
    return baselines.snapshot_anomalies(read_table(spark, data_dir, "host_snapshots"))


def ram_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each host's memory usage history into segments with a stable level.

    The change points help date the deployment or other change behind a memory alert.
    """
    return detect_level_shifts(read_table(spark, data_dir, "metric_samples"))


def cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's hourly CPU load from earlier days and return it with the actuals.

    A one-day horizon leaves time to move workloads or add capacity. Hosts without history fall back
    to the forecast for their role.
    """
    return usage.cpu_forecast(
        *read_tables(spark, data_dir, "metric_samples", "host_inventory")
    )


def host_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into five clusters by CPU, RAM and disk usage.

    Hosts in the same cluster can share alert thresholds.
    """
    return usage.host_usage_clusters(read_table(spark, data_dir, "metric_samples"))


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the incident probability for each 40-second window of the latest day.

    The model is trained on incidents that operators reported on earlier days, so it can detect
    patterns that fixed rules miss.
    """
    return classifiers.score_windows(
        *read_tables(spark, data_dir, "metric_samples", "incidents")
    )


def incident_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the kind of the latest day's incidents and of any unlabelled incidents.

    Helps route a new report to the right team. The model is trained on readings taken during
    earlier incidents.
    """
    return classifiers.predict_incident_kinds(
        *read_tables(spark, data_dir, "incidents", "metric_samples")
    )


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the series on each incident's host and rack as root cause candidates.

    Gives a starting point for the investigation. A candidate is a series that deviated from its
    baseline or raised an alert near the start of the incident.
    """
    incidents, samples, alert_log, inventory = read_tables(
        spark, data_dir, "incidents", "metric_samples", "alert_log", "host_inventory"
    )
    return rank_root_causes(incidents, samples, labelled_alerts(alert_log), inventory)


def root_cause_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the root cause ranking against operator reviews, per incident kind.

    Shows the incident kinds for which the ranking is reliable. Reviews that found no cause are
    excluded, and an identified cause that is absent from the ranking counts as a miss.
    """
    [reviews] = read_tables(spark, data_dir, "incident_reviews")
    return evaluate_ranking(root_cause_ranking(spark, data_dir), reviews)
