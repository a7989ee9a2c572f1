"""Correlate alerts with reported incidents.

Alerts are never joined directly to incidents, which would cause row explosion on busy hosts.
Instead, both are unioned into one timeline per host and evaluated with running aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div
from fleetgauge.functions.times import (
    DAY_S,
    HOUR_S,
    MICROS_PER_SECOND,
    add_seconds,
    utc_day,
)
from fleetgauge.operators.rules import CRITICAL
from fleetgauge.primitives.joins import join_salted
from fleetgauge.primitives.scans import (
    largest,
    with_running_aggregates,
    min_measure,
    total,
)
from fleetgauge.schemas import HOST_COMPONENT
from fleetgauge.sources.workspace import materialize

DEFAULT_INCIDENT_DURATION_S = HOUR_S

_DAY_MS = DAY_S * 1000
_BLOCK_S = 600


def fill_missing_end_time(incidents: DataFrame) -> DataFrame:
    """Fill the exclusive ``ended_at`` of unclosed incidents using the default duration."""
    default_end = add_seconds("started_at", DEFAULT_INCIDENT_DURATION_S)
    return incidents.withColumn("ended_at", F.coalesce("ended_at", default_end))


def filter_positive_duration_incidents(incidents: DataFrame) -> DataFrame:
    """Fill missing end times and keep incidents with a positive duration."""
    return fill_missing_end_time(incidents).filter(
        F.col("ended_at") > F.col("started_at")
    )


def with_incident_flag(
    df: DataFrame, incidents: DataFrame, start_col: str, length_us: int = 1
) -> DataFrame:
    """Add ``in_incident``: whether the interval from ``start_col`` overlaps a host incident."""
    intervals = df.withColumn("at", F.unix_micros(start_col) + length_us - 1)
    incident_starts = filter_positive_duration_incidents(incidents).select(
        "host_id", F.unix_micros("started_at").alias("at"), "ended_at"
    )
    timeline = (
        intervals.select("host_id", "at")
        .unionByName(incident_starts, allowMissingColumns=True)
        .groupBy("host_id", "at")
        .agg(F.max("ended_at").alias("ended_at"))
    )
    measures = {"ended_at": largest("ended_at")}
    overlaps = (
        with_running_aggregates(
            timeline, ["host_id"], F.col("at"), measures, [_BLOCK_S * MICROS_PER_SECOND]
        )
        .filter(F.unix_micros("ended_at") > F.col("at") - length_us + 1)
        .select("host_id", "at", F.lit(True).alias("in_incident"))
    )
    flagged = join_salted(intervals, overlaps, ["host_id", "at"], "left")
    return flagged.fillna({"in_incident": False}).drop("at")


def alert_precision(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the share of alerts raised during an incident, per day, component and severity."""
    alert_counts = materialize(
        alerts.groupBy(*HOST_COMPONENT, "severity", "event_ts").count()
    )
    n_confirmed = F.when(F.col("in_incident"), F.col("count")).otherwise(0)
    return (
        with_incident_flag(alert_counts, incidents, "event_ts")
        .groupBy(utc_day("event_ts").alias("alert_day"), "component_id", "severity")
        .agg(F.sum("count").alias("n_alerts"), F.sum(n_confirmed).alias("n_confirmed"))
        .withColumn("confirmed_share", F.col("n_confirmed") / F.col("n_alerts"))
    )


def incident_detection(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the alert counts and time to detect for each incident.

    Each count is the reverse cumulative count at the incident's start minus that at its end.
    """
    boundaries = filter_positive_duration_incidents(incidents).select(
        "incident_id",
        "host_id",
        F.posexplode(F.array("started_at", "ended_at")).alias("edge", "event_ts"),
    )
    timeline = materialize(
        alerts.select("host_id", "event_ts", "severity")
        .unionByName(
            boundaries.select("host_id", "event_ts", "edge"), allowMissingColumns=True
        )
        .groupBy("host_id", "event_ts")
        .agg(
            F.count("severity").alias("n_alerts"),
            F.count_if(F.col("severity") == CRITICAL).alias("n_critical"),
        )
    )
    measures = {
        "n_alerts": total("n_alerts"),
        "n_critical": total("n_critical"),
        "next_alert_ts": min_measure(F.when(F.col("n_alerts") > 0, F.col("event_ts"))),
    }
    reverse_order = -F.unix_micros("event_ts")
    reverse_totals = with_running_aggregates(
        timeline, ["host_id"], reverse_order, measures, [_BLOCK_S * MICROS_PER_SECOND]
    )

    def count_in_incident(col_name: str) -> Column:
        return F.sum(
            F.when(F.col("edge") == 0, F.col(col_name)).otherwise(-F.col(col_name))
        )

    alert_stats = (
        boundaries.join(reverse_totals, ["host_id", "event_ts"])
        .groupBy("incident_id")
        .agg(
            count_in_incident("n_alerts").alias("n_alerts"),
            count_in_incident("n_critical").alias("n_critical"),
            F.when(count_in_incident("n_alerts") > 0, F.min("next_alert_ts")).alias(
                "first_alert_ts"
            ),
        )
    )
    time_to_detect_us = F.unix_micros("first_alert_ts") - F.unix_micros("started_at")
    return (
        incidents.join(alert_stats, "incident_id", "left")
        .fillna(0, ["n_alerts", "n_critical"])
        .withColumn("detect_ms", floor_div(time_to_detect_us, 1000))
        .drop("started_at", "ended_at")
    )


def host_incident_time(incidents: DataFrame) -> DataFrame:
    """Compute total incident duration per host and day, counting overlapping intervals once."""
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    intervals = (
        fill_missing_end_time(incidents)
        .withColumns(
            {"start": F.unix_millis("started_at"), "end": F.unix_millis("ended_at")}
        )
        .filter(end > start)
        .withColumn(
            "day",
            F.explode(
                F.sequence(floor_div(start, _DAY_MS), floor_div(end - 1, _DAY_MS))
            ),
        )
        .groupBy("host_id", "day", F.greatest(start, day * _DAY_MS).alias("start"))
        .agg(
            F.count("*").alias("n"),
            F.max(F.least(end, (day + 1) * _DAY_MS)).alias("end"),
        )
    )
    measures = {"covered_until": largest(end)}
    non_overlapping_ms = F.greatest(end - F.greatest(start, "covered_until"), F.lit(0))
    return (
        with_running_aggregates(
            intervals, ["host_id", "day"], start, measures, [_BLOCK_S * 1000], False
        )
        .groupBy(
            "host_id", F.date_from_unix_date(day.cast("int")).alias("incident_day")
        )
        .agg(
            F.sum("n").alias("n_incidents"),
            F.sum(non_overlapping_ms).alias("troubled_ms"),
        )
        .withColumn("healthy_share", (_DAY_MS - F.col("troubled_ms")) / _DAY_MS)
    )
