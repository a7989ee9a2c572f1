"""Alert triage: suppression, enrichment and reporting.

Throughout this module, ``alerts`` is the output of ``records.labelled_alerts``. It is materialized
when used more than once, which is cheaper than decoding the payloads again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import sortable_struct
from fleetgauge.functions.components import HOST_LEVEL_COMPONENTS
from fleetgauge.functions.times import (
    MICROS_PER_SECOND,
    bucket_number,
    add_seconds,
    utc_day,
)
from fleetgauge.operators.inventory import with_host_labels
from fleetgauge.operators.rules import CRITICAL, WARNING
from fleetgauge.operators.windows import keyed_samples
from fleetgauge.primitives.deadband import deadband
from fleetgauge.primitives.joins import join_lookup, join_salted, prefilter_by_spans
from fleetgauge.primitives.ranking import top_rows
from fleetgauge.primitives.scans import largest, min_measure, total, trailing_aggregates
from fleetgauge.schemas import HOST_COMPONENT, SERIES, TIME_ORDER
from fleetgauge.sources.workspace import materialize

ALL = "all"


def alert_cooldown(alerts: DataFrame, cooldown_s: int = 300) -> DataFrame:
    """Return alerts to send, suppressing repeats for ``cooldown_s`` (counted in ``n_held``).

    Alerts are pre-aggregated by timestamp, so a burst of duplicates reaches the filter as one row.
    """
    alert_keys = [*HOST_COMPONENT, "severity"]
    timestamp_counts = alerts.groupBy("event_ts", *alert_keys).agg(
        F.count("*").alias("n"), F.min(F.struct("seq", "part_id")).alias("first")
    )
    flagged = deadband(
        materialize(
            timestamp_counts.select(
                *alert_keys, F.unix_micros("event_ts").alias("at"), "n", "first.*"
            )
        ),
        keys=alert_keys,
        order=["at"],
        level="at",
        reach=cooldown_s * MICROS_PER_SECOND,
    )
    return (
        flagged.groupBy(*alert_keys, "anchor")
        .agg(
            F.min_by("part_id", "at").alias("part_id"),
            F.min_by("seq", "at").alias("seq"),
            F.timestamp_micros(F.min("at")).alias("event_ts"),
            (F.sum("n") - 1).alias("n_held"),
        )
        .select("part_id", "seq", *alert_keys, "event_ts", "n_held")
    )


def alert_episodes(alerts: DataFrame, gap_s: int = 120) -> DataFrame:
    """Sessionize alerts per host component; a gap of ``gap_s`` or more starts a new episode.

    Alerts in the same ``gap_s``-sized bucket always share an episode, so they are pre-aggregated.
    The sort per host component is then bounded by the time range instead of the alert volume.
    """
    episode_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_alerts").alias("n_alerts"),
        F.sum("n_critical").alias("n_critical"),
    ]
    buckets = alerts.groupBy(
        *HOST_COMPONENT, bucket_number("event_ts", gap_s).alias("bucket")
    ).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.count("*").alias("n_alerts"),
        F.count_if(F.col("severity") == CRITICAL).alias("n_critical"),
    )
    component_window = Window.partitionBy(*HOST_COMPONENT).orderBy("bucket")
    is_new_episode = F.col("started_at") >= add_seconds(
        F.lag("ended_at").over(component_window), gap_s
    )
    return (
        buckets.withColumn("after_pause", is_new_episode)
        .withColumn("episode", F.count_if("after_pause").over(component_window))
        .groupBy(*HOST_COMPONENT, "episode")
        .agg(*episode_aggs)
        .drop("episode")
    )


def alert_escalations(alerts: DataFrame, lookback_s: int = 600) -> DataFrame:
    """Return critical alerts preceded by warnings on the same host, with a warning summary."""
    is_warning = F.col("severity") == WARNING
    is_critical = F.col("severity") == CRITICAL
    # Shift warnings forward by one microsecond so that only strictly earlier ones are counted.
    effective_ts = F.timestamp_micros(
        F.unix_micros("event_ts") + is_warning.cast("int")
    )
    alerts = materialize(alerts.filter(is_warning | is_critical).drop("key"))
    timeline = alerts.select(
        "host_id",
        "severity",
        F.when(is_warning, sortable_struct(TIME_ORDER, "component_id")).alias(
            "warning"
        ),
        effective_ts.alias("event_ts"),
    )
    measures = {
        "n_warnings": total(is_warning.cast("int")),
        "first_warning_ts": min_measure("warning.event_ts"),
        "last_warning": largest("warning"),
    }
    warning_stats = trailing_aggregates(
        timeline,
        ["host_id"],
        lookback_s * MICROS_PER_SECOND,
        measures,
        wanted=is_critical,
    )
    warning_stats = warning_stats.filter(F.col("n_warnings") > 0)
    return join_salted(
        alerts.filter(is_critical), warning_stats, ["host_id", "event_ts"]
    ).select(
        "part_id",
        "seq",
        *HOST_COMPONENT,
        "event_ts",
        "n_warnings",
        "first_warning_ts",
        F.col("last_warning.component_id").alias("last_warning_component"),
    )


def alert_context(
    alerts: DataFrame, samples: DataFrame, inventory: DataFrame, max_age_s: int = 300
) -> DataFrame:
    """Enrich each alert with its hostname and the CPU, RAM and disk readings as of its timestamp."""
    alerts = materialize(alerts.drop("key"))
    gauges = keyed_samples(samples, *HOST_LEVEL_COMPONENTS.values()).select(
        *SERIES, *TIME_ORDER, "value"
    )
    candidates = prefilter_by_spans(
        gauges, alerts, add_seconds("event_ts", -max_age_s), "event_ts"
    )
    timeline = candidates.unionByName(
        alerts.select("host_id", "event_ts"), allowMissingColumns=True
    )
    latest_measures = {
        name: largest(F.when(F.col("key") == key, sortable_struct(TIME_ORDER, "value")))
        for name, key in HOST_LEVEL_COMPONENTS.items()
    }
    # Add one microsecond to include readings that are exactly max_age_s old.
    lookback_us = max_age_s * MICROS_PER_SECOND + 1
    is_alert = F.col("key").isNull()
    readings = trailing_aggregates(
        timeline,
        ["host_id"],
        lookback_us,
        latest_measures,
        wanted=is_alert,
        in_stretches=True,
    )
    value_cols = [F.col(name)["value"].alias(name) for name in HOST_LEVEL_COMPONENTS]
    alerts_with_hostname = join_lookup(
        alerts, inventory.select("host_id", "hostname"), ["host_id"], "left"
    )
    as_of_readings = readings.select("host_id", "event_ts", *value_cols)
    return join_salted(
        alerts_with_hostname, as_of_readings, ["host_id", "event_ts"], "left"
    ).select(
        "part_id",
        "seq",
        "host_id",
        "hostname",
        "component_id",
        "severity",
        "event_ts",
        *HOST_LEVEL_COMPONENTS,
    )


def noisiest_series(alerts: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` host components by alert count and their share of its total."""
    counts = alerts.groupBy(
        utc_day("event_ts").alias("alert_day"), *HOST_COMPONENT
    ).agg(F.count("*").alias("n_alerts"))
    day_totals = counts.groupBy("alert_day").agg(F.sum("n_alerts").alias("day_total"))
    running_total = F.sum("n_alerts").over(
        Window.partitionBy("alert_day").orderBy("pos")
    )
    return (
        top_rows(counts, ["alert_day"], [F.desc("n_alerts"), *HOST_COMPONENT], n)
        .join(day_totals, "alert_day")
        .select(
            "alert_day",
            "pos",
            *HOST_COMPONENT,
            "n_alerts",
            (F.col("n_alerts") / F.col("day_total")).alias("share"),
            (running_total / F.col("day_total")).alias("cumulative_share"),
        )
    )


def daily_alert_report(alerts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count daily alerts and affected hosts by site and severity, with subtotals marked ``all``."""
    host_counts = alerts.groupBy(
        utc_day("event_ts").alias("alert_day"), "host_id", "severity"
    ).count()
    by_site = F.grouping("site") == 0
    by_severity = F.grouping("severity") == 0
    level = (
        F.when(by_site & by_severity, "site_severity")
        .when(by_site, "site")
        .when(by_severity, "severity")
        .otherwise("day")
    )
    grouping_sets = [["site", "severity"], ["site"], ["severity"], []]
    return (
        with_host_labels(host_counts, inventory, "site")
        .groupingSets(
            [["alert_day", *cols] for cols in grouping_sets],
            "alert_day",
            "site",
            "severity",
        )
        .agg(
            level.alias("level"),
            F.sum("count").alias("n_alerts"),
            F.count_distinct("host_id").alias("n_hosts"),
        )
        .fillna(ALL, ["site", "severity"])
        .select("alert_day", "level", "site", "severity", "n_alerts", "n_hosts")
    )
