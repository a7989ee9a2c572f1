"""DuckDB SQL equivalents of the ``dashboards`` plans."""

from fleetgauge.plans.shared_sql import (
    FINITE_METRICS,
    LENIENT_READINGS,
    LINES,
    bucket,
    documents,
    text_field,
)

LATEST_VALUES = """
SELECT host_id, component_id, coalesce(last(value ORDER BY seq, part_id), 0) AS value,
    last(event_ts ORDER BY seq, part_id) AS event_ts
FROM (SELECT DISTINCT host_id, unnest(['RAM', 'DISK']) AS component_id FROM metric_samples)
LEFT JOIN (SELECT * FROM metric_samples WHERE isfinite(value)) USING (host_id, component_id)
GROUP BY host_id, component_id
"""

RECENT_SAMPLES = """
SELECT host_id, component_id,
    (row_number() OVER (PARTITION BY host_id, component_id ORDER BY seq, part_id))::INT AS pos,
    seq, event_ts, value
FROM (
    SELECT * FROM metric_samples WHERE component_id IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (
        PARTITION BY host_id, component_id ORDER BY seq DESC, part_id DESC) <= 60)
"""

RECENT_ALERTS = f"""
SELECT host_id, seq, event_ts,
    (row_number() OVER (PARTITION BY host_id ORDER BY seq DESC, part_id DESC))::INT AS pos,
    {text_field("component_id")} AS component_id, {text_field("severity")} AS severity,
    {text_field("message")} AS message
FROM {documents("alert_log")} WHERE doc IS NOT NULL QUALIFY pos <= 15
"""

LIVE_DASHBOARD = f"""
WITH hosts AS (
    SELECT host_id, count(*) AS n_messages,
        list(value ORDER BY seq, part_id) FILTER (component_id = 'RAM') AS rams,
        list(value ORDER BY seq, part_id) FILTER (component_id = 'DISK') AS disks,
        list(value ORDER BY seq, part_id) FILTER (component_id = 'CPU_TOTAL') AS loads
    FROM {LENIENT_READINGS} GROUP BY ALL
)
SELECT host_id, n_messages,
    coalesce(n_messages / (
        SELECT nullif(epoch_us(max(event_ts)) - epoch_us(min(event_ts)), 0) / 1e6 FROM metric_log
    ), 0) AS msgs_per_s,
    CASE WHEN rams IS NULL THEN 0 ELSE rams[-1] END AS ram,
    CASE WHEN disks IS NULL THEN 0 ELSE disks[-1] END AS disk,
    coalesce(loads[greatest(len(loads) - 59, 1):], []) AS cpu_history
FROM hosts
"""

LIVE_ALERT_FEED = f"""
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC))::INT AS pos,
    line_no, host_id, line
FROM {LINES} QUALIFY pos <= 15
"""

STREAM_RECENT_SAMPLES = RECENT_SAMPLES

STREAM_LIVE_SUMMARY = f"""
SELECT host_id, component_id, last(value ORDER BY seq, part_id) AS value, count(*) AS n
FROM {LENIENT_READINGS} GROUP BY host_id, component_id
"""

STREAM_LATEST_STATE = f"""
SELECT host_id, component_id, event_ts, value, unit,
    count(*) OVER (PARTITION BY host_id, component_id) AS n
FROM {FINITE_METRICS}
QUALIFY row_number() OVER (
    PARTITION BY host_id, component_id ORDER BY event_ts DESC, seq DESC, part_id DESC) = 1
"""

STREAM_RACK_ALERTS = f"""
SELECT rack, {bucket("event_ts", 300)} AS window_start, count(DISTINCT host_id) AS n_hosts,
    list(DISTINCT host_id ORDER BY host_id) AS host_ids, count(*) AS n_alerts,
    min(event_ts) AS first_ts
FROM {documents("alert_log")} JOIN host_inventory USING (host_id)
WHERE {text_field("severity")} = 'CRITICAL' AND rack IS NOT NULL
GROUP BY rack, window_start HAVING n_hosts >= 2
"""
