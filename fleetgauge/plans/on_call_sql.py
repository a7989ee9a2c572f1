"""DuckDB SQL reference queries for the ``on_call`` plans."""

from fleetgauge.plans.shared_sql import ALERTS, INCIDENTS, SAMPLES, bucket, day


def _reading_as_of(metric_key: str) -> str:
    return f"""(
    SELECT last(value ORDER BY s.event_ts, s.seq, s.part_id) FROM {SAMPLES} AS s
    WHERE s.host_id = a.host_id AND key = '{metric_key}'
        AND s.event_ts BETWEEN a.event_ts - INTERVAL 300 SECOND AND a.event_ts)"""


ALERT_COOLDOWN = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY host_id, component_id, severity ORDER BY event_ts, seq, part_id) AS i
    FROM {ALERTS}
), walk AS (
    SELECT *, event_ts AS sent_at FROM numbered WHERE i = 1
    UNION ALL
    SELECT a.*,
        CASE WHEN a.event_ts >= sent_at + INTERVAL 300 SECOND THEN a.event_ts ELSE sent_at END
    FROM walk JOIN numbered AS a USING (host_id, component_id, severity) WHERE a.i = walk.i + 1
)
SELECT first(part_id ORDER BY i) AS part_id, first(seq ORDER BY i) AS seq,
    host_id, component_id, severity, sent_at AS event_ts, count(*) - 1 AS n_held
FROM walk GROUP BY host_id, component_id, severity, sent_at
"""

ALERT_EPISODES = f"""
WITH starts AS (
    SELECT host_id, component_id, event_ts AS started_at FROM {ALERTS}
    QUALIFY (lag(event_ts) OVER (PARTITION BY host_id, component_id ORDER BY event_ts)
        > event_ts - INTERVAL 120 SECOND) IS NOT TRUE
)
SELECT s.*, max(event_ts) AS ended_at, count(*) AS n_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS n_critical
FROM {ALERTS} AS a ASOF JOIN starts AS s
    ON a.host_id = s.host_id AND a.component_id = s.component_id AND event_ts >= started_at
GROUP BY ALL
"""

ALERT_ESCALATIONS = f"""
WITH alerts AS {ALERTS}
SELECT c.part_id, c.seq, c.host_id, c.component_id, c.event_ts, count(*) AS n_warnings,
    min(w.event_ts) AS first_warning_ts,
    last(w.component_id ORDER BY w.event_ts, w.seq, w.part_id) AS last_warning_component
FROM alerts AS c JOIN alerts AS w ON w.host_id = c.host_id
    AND w.event_ts < c.event_ts AND w.event_ts >= c.event_ts - INTERVAL 600 SECOND
WHERE c.severity = 'CRITICAL' AND w.severity = 'WARNING' GROUP BY ALL
"""

ALERT_CONTEXT = f"""
SELECT a.*, hostname, {_reading_as_of("CPU_TOTAL")} AS cpu_total,
    {_reading_as_of("RAM")} AS ram, {_reading_as_of("DISK")} AS disk
FROM {ALERTS} AS a LEFT JOIN host_inventory USING (host_id)
"""

NOISIEST_SERIES = f"""
SELECT *, (row_number() OVER ranking)::INT AS pos, n_alerts / sum(n_alerts) OVER whole AS share,
    sum(n_alerts) OVER ranking / sum(n_alerts) OVER whole AS cumulative_share
FROM (
    SELECT {day("event_ts")} AS alert_day, host_id, component_id, count(*) AS n_alerts
    FROM {ALERTS} GROUP BY ALL)
WINDOW whole AS (PARTITION BY alert_day),
    ranking AS (PARTITION BY alert_day ORDER BY n_alerts DESC, host_id, component_id)
QUALIFY pos <= 10
"""

DAILY_ALERT_REPORT = f"""
SELECT {day("event_ts")} AS alert_day, level,
    CASE WHEN contains(level, 'site') THEN coalesce(site, 'unknown') ELSE 'all' END AS site,
    CASE WHEN contains(level, 'severity') THEN severity ELSE 'all' END AS severity,
    count(*) AS n_alerts, count(DISTINCT host_id) AS n_hosts
FROM (SELECT *, unnest(['site_severity', 'site', 'severity', 'day']) AS level FROM {ALERTS})
LEFT JOIN host_inventory USING (host_id) GROUP BY ALL
"""

CO_ALERTING_GROUPS = f"""
WITH RECURSIVE present AS (
    SELECT DISTINCT host_id, rack, {bucket("event_ts", 40)} AS since
    FROM alert_log JOIN host_inventory USING (host_id) WHERE key = 'CPU_TOTAL'
), links AS MATERIALIZED (
    SELECT a.host_id AS one, b.host_id AS other
    FROM present AS a JOIN present AS b USING (rack, since)
    WHERE a.host_id <> b.host_id GROUP BY ALL HAVING count(*) >= 2
), reach AS (
    SELECT host_id, host_id AS member FROM host_inventory
    UNION
    SELECT host_id, other FROM reach JOIN links ON one = member
)
SELECT host_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE one = host_id) AS n_links
FROM reach GROUP BY host_id
"""

INCIDENT_DETECTION = f"""
SELECT incident_id, i.host_id, kind, count(seq) AS n_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS n_critical, min(event_ts) AS first_alert_ts,
    min(epoch_us(event_ts) - epoch_us(started_at)) // 1000 AS detect_ms
FROM {INCIDENTS} AS i LEFT JOIN {ALERTS} AS a
    ON a.host_id = i.host_id AND event_ts >= started_at AND event_ts < ended_at
GROUP BY ALL
"""

ALERT_PRECISION = f"""
SELECT {day("event_ts")} AS alert_day, component_id, severity, count(*) AS n_alerts,
    count(*) FILTER (confirmed) AS n_confirmed, avg(confirmed::INT) AS confirmed_share
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM {INCIDENTS} AS i
        WHERE i.host_id = a.host_id AND event_ts >= started_at AND event_ts < ended_at
    ) AS confirmed
    FROM {ALERTS} AS a)
GROUP BY ALL
"""

HOST_INCIDENT_TIME = f"""
WITH spans AS (
    SELECT incident_id, host_id, epoch_us(started_at) // 1000 AS since,
        epoch_us(ended_at) // 1000 AS until
    FROM {INCIDENTS} WHERE until > since
), cuts AS (
    SELECT DISTINCT host_id,
        unnest([since, until] || range(since // 86400000 * 86400000, until, 86400000)) AS cut
    FROM spans
), slices AS (
    SELECT *, lead(cut) OVER (PARTITION BY host_id ORDER BY cut) - cut AS ms FROM cuts
), troubled AS (
    SELECT host_id, cut, ms, list(incident_id) AS reports
    FROM slices JOIN spans USING (host_id) WHERE cut >= since AND cut < until GROUP BY ALL
)
SELECT host_id, make_timestamp(cut * 1000)::DATE AS incident_day,
    len(list_distinct(flatten(list(reports)))) AS n_incidents, sum(ms)::BIGINT AS troubled_ms,
    (86400000 - sum(ms)) / 86400000 AS healthy_share
FROM troubled GROUP BY host_id, incident_day
"""
