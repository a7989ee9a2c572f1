"""DuckDB reference queries for the ``windowing`` plans."""

from fleetgauge.plans.shared_sql import SAMPLES, bucket, with_partition_clocks

_STATISTICS = """count(*) AS n, sum(value) AS sum_value, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS avg_value"""

_MAX_EVENT_TS = f"(SELECT max(event_ts) FROM {SAMPLES})"

SERIES_STATS = f"""
SELECT host_id, key, min(event_ts) AS first_ts, max(event_ts) AS last_ts, {_STATISTICS}
FROM {SAMPLES} GROUP BY ALL
"""

WINDOW_STATS = f"""
SELECT host_id, key, {bucket("event_ts", 40)} AS window_start,
    window_start + INTERVAL 40 SECOND AS window_end, {_STATISTICS}
FROM {SAMPLES} GROUP BY host_id, key, window_start
"""

HOURLY_MEAN = f"""
SELECT host_id, key, {bucket("event_ts", 3600)} AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS n, sum(value) AS sum_value, avg(value) AS avg_value
FROM {SAMPLES} GROUP BY host_id, key, window_start
"""

DROP_LATE = f"""
SELECT part_id, seq, host_id, key, event_ts, value FROM {with_partition_clocks("metric_samples")}
WHERE clock_ts < {bucket("event_ts", 40)} + INTERVAL 55 SECOND AND isfinite(value)
"""

CLOSED_WINDOWS = f"""
WITH arrivals AS (
    SELECT *, {bucket("event_ts", 40)} AS window_start,
        clock_ts < window_start + INTERVAL 55 SECOND AS accepted
    FROM {with_partition_clocks("metric_samples")} WHERE key IS NOT NULL AND isfinite(value)
)
SELECT part_id, host_id, key, window_start, count(*) FILTER (accepted) AS n,
    min(value) FILTER (accepted) AS min_value, max(value) FILTER (accepted) AS max_value,
    avg(value) FILTER (accepted) AS avg_value, count(*) FILTER (NOT accepted) AS n_dropped
FROM arrivals WHERE final_ts >= window_start + INTERVAL 55 SECOND
GROUP BY ALL HAVING n > 0
"""

GRACE_SWEEP = f"""
WITH choices AS (
    SELECT *, unnest([0, 1, 5, 15, 60, 300, 3600]) AS grace_s
    FROM (SELECT *, unnest([40, 3600]) AS window_s FROM {with_partition_clocks("metric_samples")})
), arrivals AS (
    SELECT *, clock_ts >= {bucket("event_ts", "window_s")} + to_seconds(window_s + grace_s) AS late
    FROM choices
)
SELECT part_id, window_s, grace_s, count(*) AS n_records, count(*) FILTER (late) AS n_late,
    count(DISTINCT host_id) FILTER (late) AS n_hosts
FROM arrivals GROUP BY ALL
"""

STREAM_WINDOW_STATS = f"""
SELECT * FROM ({WINDOW_STATS}) WHERE window_end + INTERVAL 15 SECOND <= {_MAX_EVENT_TS}
"""

STREAM_HOURLY_MEAN = f"""
SELECT * FROM ({HOURLY_MEAN}) WHERE window_end + INTERVAL 1 SECOND <= {_MAX_EVENT_TS}
"""

STREAM_SITE_LOAD = f"""
WITH loads AS (
    SELECT coalesce(site, 'unknown') AS site, event_ts, value,
        {bucket("event_ts", 60)} - to_minutes(unnest(range(5))) AS window_start
    FROM {SAMPLES} LEFT JOIN host_inventory USING (host_id) WHERE key = 'CPU_TOTAL'
)
SELECT site, window_start, count(*) AS n, avg(value) AS avg_value, max(value) AS max_value,
    count(*) FILTER (value > 85) AS n_high
FROM loads WHERE window_start + INTERVAL 315 SECOND <= (SELECT max(event_ts) FROM loads)
GROUP BY ALL
"""

STREAM_ALERT_EVIDENCE = f"""
WITH alerts AS (SELECT * FROM alert_log WHERE key IS NOT NULL), alerting AS (
    SELECT host_id, key, {bucket("event_ts", 40)} AS window_start, count(*) AS n_alerts
    FROM alerts GROUP BY ALL
)
SELECT host_id, key, window_start, n_alerts, n AS n_samples, min_value, max_value, avg_value
FROM alerting JOIN ({STREAM_WINDOW_STATS}) USING (host_id, key, window_start)
WHERE window_end + INTERVAL 15 SECOND <= (SELECT max(event_ts) FROM alerts)
"""
