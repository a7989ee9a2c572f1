"""DuckDB SQL equivalents of the ``alerting`` plans."""

from fleetgauge.plans.shared_sql import (
    IS_CORE,
    SAMPLES,
    SNAPSHOT_READINGS,
    VALID_METRICS,
    bucket,
    with_partition_clocks,
)


def _observations(samples: str, scope: str = "host_id", counts: str = "true") -> str:
    """Build a subquery of all values that the rules compare with their thresholds.

    ``counts`` is the predicate that filters each window's samples, and may reference ``closes_at``.
    """

    def build_window_stats_sql(size_s: int, grace_s: int) -> str:
        return f"""
        SELECT {scope}, key, key AS component_id, window_end AS event_ts,
            avg(value) AS mean, min(value) AS low, max(value) AS high
        FROM (
            SELECT *, {bucket("event_ts", size_s)} + INTERVAL {size_s} SECOND AS window_end,
                window_end + INTERVAL {grace_s} SECOND AS closes_at
            FROM readings)
        WHERE {counts} GROUP BY {scope}, key, window_end"""

    alert_columns = f"{scope}, key, component_id, event_ts"
    mean_message_prefix = "key || ' averaged ' || round(mean + 1e-9, 6)"
    return f"""(
    WITH readings AS (SELECT * FROM {samples}),
        short AS ({build_window_stats_sql(40, 15)}), hours AS ({build_window_stats_sql(3600, 1)})
    SELECT {alert_columns}, 'instant' AS rule, 'CRITICAL' AS severity, 95 AS threshold, value AS observed,
        component_id || ' is nearly full: ' || value || '% in use' AS message
    FROM readings WHERE component_id IN ('RAM', 'DISK')
    UNION ALL SELECT {alert_columns}, 'cpu_overload', 'CRITICAL', 85, mean,
        {mean_message_prefix} || '% over 40 s: the host is overloaded'
    FROM short WHERE key = 'CPU_TOTAL'
    UNION ALL SELECT {alert_columns}, 'core_saturation', 'WARNING', 90, mean,
        {mean_message_prefix} || '% over 40 s: a thread may be stuck'
    FROM short WHERE {IS_CORE}
    UNION ALL SELECT {alert_columns}, 'core_flapping', 'WARNING', 80, high - low,
        key || ' swung by ' || round(high - low + 1e-9, 6) || ' points within 40 s, between '
            || low || '% and ' || high || '%'
    FROM short WHERE {IS_CORE}
    UNION ALL SELECT {alert_columns}, 'ram_hourly', 'WARNING', 80, mean,
        {mean_message_prefix} || '% over 3600 s: memory may be leaking'
    FROM hours WHERE key = 'RAM')"""


def _alerts(observations: str) -> str:
    return f"(SELECT * EXCLUDE (threshold) FROM {observations} WHERE observed > threshold + 1e-9)"


def _replayed_alerts(log: str) -> str:
    observations = _observations(
        f"(SELECT * FROM {with_partition_clocks(log)} WHERE isfinite(value))",
        scope="part_id, host_id",
        counts="clock_ts < closes_at AND final_ts >= closes_at",
    )
    return _alerts(observations)


def _table_rule_alerts(
    samples: str,
    counts: str = "true",
    rules: str = "alert_rules",
    version: str = "rule_id",
) -> str:
    return f"""
    SELECT {version}, host_id, key, {bucket("event_ts", "window_s")} AS window_start,
        rule_name, severity, count(*) AS n,
        CASE statistic WHEN 'mean' THEN avg(value) WHEN 'min' THEN min(value)
            WHEN 'max' THEN max(value) WHEN 'range' THEN max(value) - min(value) END AS observed
    FROM {samples}
    JOIN (SELECT * FROM {rules} WHERE enabled AND window_s > 0 AND isfinite(threshold))
        ON CASE is_prefix WHEN true THEN starts_with(key, key_pattern)
            WHEN false THEN key = key_pattern END
        AND key IS DISTINCT FROM key_except
    WHERE isfinite(value) AND {counts}
    GROUP BY {version}, host_id, key, window_start, rule_name, severity, statistic, threshold
    HAVING observed > threshold + 1e-9
    """


_FINITE_SAMPLES = "(SELECT * FROM metric_samples WHERE isfinite(value))"

_PUBLISHED_READINGS = f"""(
    SELECT *, component_id AS key, to_timestamp(floor("timestamp")) AS event_ts
    FROM {SNAPSHOT_READINGS} WHERE "timestamp" >= 0 AND "timestamp" < 1e10)"""

_STREAM_OBSERVATIONS = _observations(
    VALID_METRICS, counts="closes_at <= (SELECT max(event_ts) FROM readings)"
)

ALL_ALERTS = f"SELECT * FROM {_alerts(_observations(_FINITE_SAMPLES))}"

INSTANT_ALERTS = f"{ALL_ALERTS} WHERE rule = 'instant'"

CPU_OVERLOAD_ALERTS = f"{ALL_ALERTS} WHERE rule = 'cpu_overload'"

CORE_SATURATION_ALERTS = f"{ALL_ALERTS} WHERE rule = 'core_saturation'"

CORE_FLAPPING_ALERTS = f"{ALL_ALERTS} WHERE rule = 'core_flapping'"

WINDOW_ALERTS = (
    f"{ALL_ALERTS} WHERE rule IN ('cpu_overload', 'core_saturation', 'core_flapping')"
)

RAM_HOURLY_ALERTS = f"{ALL_ALERTS} WHERE rule = 'ram_hourly'"

PUBLISH_ALERTS = f"""
SELECT host_id, key, event_ts, make_timestamptz(epoch_us(event_ts) // 1000 * 1000) AS emitted_at,
    component_id, severity, message
FROM ({ALL_ALERTS})
"""

REPLAY_ALERTS = (
    f"SELECT * EXCLUDE (key, message) FROM {_replayed_alerts('metric_samples')}"
)

_SAMPLES_WITH_CLOCKS = (
    f"(SELECT * FROM {with_partition_clocks('metric_samples')} WHERE isfinite(value))"
)

REPAIR_LATE_ALERTS = f"""
WITH late AS (
    SELECT part_id, host_id, key, count(*) AS n_late, window_end AS event_ts
    FROM (
        SELECT *, if(key = 'RAM', 3600, 40) AS size_s,
            {bucket("event_ts", "size_s")} + to_seconds(size_s) AS window_end
        FROM {_SAMPLES_WITH_CLOCKS})
    WHERE clock_ts >= window_end + to_seconds(if(key = 'RAM', 1, 15)) GROUP BY ALL)
SELECT part_id, host_id, key, rule, event_ts AS window_end, n_late,
    live.observed AS live_observed, whole.observed AS observed,
    CASE WHEN whole.observed <= threshold + 1e-9 THEN 'retract'
        WHEN live.observed > threshold + 1e-9 THEN 'revise' ELSE 'raise' END AS action
FROM {_observations(_SAMPLES_WITH_CLOCKS, "part_id, host_id")} AS whole
JOIN late USING (part_id, host_id, key, event_ts)
LEFT JOIN {_observations(_SAMPLES_WITH_CLOCKS, "part_id, host_id", "clock_ts < closes_at")} AS live
    USING (part_id, host_id, key, event_ts, rule, threshold)
WHERE rule <> 'instant' AND greatest(whole.observed, live.observed) > threshold + 1e-9
"""

STREAM_ALERTS = f"SELECT * EXCLUDE (key) FROM {_alerts(_STREAM_OBSERVATIONS)}"

STREAM_EXACT_ALERTS = (
    f"SELECT * EXCLUDE (part_id, key) FROM {_replayed_alerts(VALID_METRICS)}"
)

MONITOR_END_TO_END = f"""
SELECT host_id, component_id, severity, 'monitor' AS source, count(*) AS n_alerts
FROM {_alerts(_observations(_PUBLISHED_READINGS))} GROUP BY ALL
"""

CONFIGURED_ALERTS = _table_rule_alerts(SAMPLES)

RULE_HISTORY_ALERTS = _table_rule_alerts(
    VALID_METRICS,
    counts=f"""{bucket("event_ts", "window_s")} >= coalesce(edited_at, '-infinity')
        AND {bucket("event_ts", "window_s")} < coalesce(replaced_at, 'infinity')""",
    rules="""(
        SELECT *, lead(edited_at) OVER (
            PARTITION BY rule_id ORDER BY edited_at NULLS FIRST, edit_id) AS replaced_at
        FROM (FROM alert_rules UNION ALL BY NAME FROM rule_edits))""",
    version="rule_id, edit_id",
)

STREAM_RULE_RELOAD = _table_rule_alerts(
    VALID_METRICS,
    counts=f"""{bucket("event_ts", "window_s")} + to_seconds(window_s::BIGINT + 15) <= (
        SELECT max(event_ts) FROM {VALID_METRICS} WHERE key IS NOT NULL AND isfinite(value))""",
)

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT rule, unnest(range(50, 101))::INT AS threshold
    FROM unnest(['instant', 'cpu_overload', 'core_saturation', 'core_flapping', 'ram_hourly'])
        AS rules(rule)
)
SELECT rule, grid.threshold, count(observed) AS n_judged,
    count(*) FILTER (observed > grid.threshold + 1e-9) AS n_alerts,
    count(DISTINCT host_id) FILTER (observed > grid.threshold + 1e-9) AS n_hosts
FROM grid LEFT JOIN {_observations(_FINITE_SAMPLES)} USING (rule)
GROUP BY ALL
"""

STREAM_SILENCE_ALERTS = """
SELECT host_id, event_ts AS last_seen, event_ts + INTERVAL 300 SECOND AS alert_ts
FROM (SELECT DISTINCT host_id, event_ts FROM metric_log)
QUALIFY coalesce(lead(event_ts) OVER (PARTITION BY host_id ORDER BY event_ts),
    max(event_ts) OVER ()) > alert_ts
"""

STREAM_ALERT_LIFECYCLE = """
WITH states AS (
    SELECT *, coalesce(last_value(CASE WHEN value > 95 THEN true WHEN value < 90 THEN false END
        IGNORE NULLS) OVER gauge, false) AS firing
    FROM metric_samples WHERE component_id IN ('RAM', 'DISK') AND isfinite(value)
    WINDOW gauge AS (PARTITION BY host_id, component_id ORDER BY event_ts, seq, part_id)
), changes AS (
    SELECT * FROM states
    QUALIFY firing <> lag(firing, 1, false) OVER (
        PARTITION BY host_id, component_id ORDER BY event_ts, seq, part_id)
)
SELECT host_id, component_id,
    count(*) FILTER (firing) OVER (
        PARTITION BY host_id, component_id ORDER BY event_ts, seq, part_id) AS episode,
    CASE WHEN firing THEN 'firing' ELSE 'resolved' END AS transition, part_id, seq, event_ts, value
FROM changes
"""
