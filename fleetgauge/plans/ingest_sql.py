"""DuckDB SQL equivalents of the ``ingest`` plans."""

from fleetgauge.plans.shared_sql import (
    LENIENT_READINGS,
    SNAPSHOT_READINGS,
    VALID_METRICS,
    documents,
    text_field,
)

UNPIVOT_SNAPSHOTS = f"SELECT *, '%' AS unit FROM {SNAPSHOT_READINGS}"

PIVOT_SNAPSHOTS = """
WITH winners AS (
    SELECT *, TRY_CAST(component_id[5:] AS INT) AS core
    FROM metric_samples
    WHERE isfinite(value)
        AND regexp_full_match(component_id, 'CPU_TOTAL|RAM|DISK|CPU_(0|[1-9][0-9]?[0-9]?)')
    QUALIFY row_number() OVER (
        PARTITION BY host_id, event_ts, component_id ORDER BY seq DESC, part_id DESC) = 1
), ticks AS (
    SELECT host_id, event_ts, coalesce(max(core) + 1, 0) AS n_cores,
        map_from_entries(list((component_id, value))) AS readings
    FROM winners GROUP BY ALL
)
SELECT host_id, event_ts, readings['CPU_TOTAL'] AS cpu_total,
    [readings['CPU_' || i] FOR i IN range(n_cores)] AS cpu_cores,
    readings['RAM'] AS ram, readings['DISK'] AS disk
FROM ticks
"""

VALIDATE_SNAPSHOTS = """
SELECT host_id,
    CASE WHEN ("timestamp" >= 0 AND "timestamp" < 1e10) IS NOT TRUE THEN 'bad_time'
        WHEN (cpu_total BETWEEN 0 AND 100 AND ram BETWEEN 0 AND 100 AND disk BETWEEN 0 AND 100)
            IS NOT TRUE THEN 'bad_gauge'
        WHEN coalesce(len(cpu_cores), 0) = 0 THEN 'no_cores'
        WHEN len([c FOR c IN cpu_cores IF c BETWEEN 0 AND 100]) < len(cpu_cores) THEN 'bad_core'
        WHEN abs(cpu_total - list_avg(cpu_cores)) > 5 + 1e-9 THEN 'total_mismatch'
        ELSE 'ok' END AS verdict,
    sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct
FROM (SELECT *, count(*) AS copies FROM host_snapshots GROUP BY ALL)
GROUP BY 1, 2
"""

STREAM_PUBLISH_METRICS = f"SELECT *, component_id AS key FROM ({UNPIVOT_SNAPSHOTS})"

PARSE_METRICS = f"SELECT * FROM {VALID_METRICS}"

REJECT_METRICS = f"""
SELECT part_id, seq, host_id, key, event_ts, payload,
    CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
        WHEN doc IS NULL THEN 'not_object'
        WHEN (doc ->> '$.timestamp') IS NULL OR (doc ->> '$.component_id') IS NULL
            OR (doc ->> '$.value') IS NULL OR (doc ->> '$.unit') IS NULL THEN 'missing_field'
        ELSE 'wrong_type' END AS reason
FROM {documents("metric_log")} ANTI JOIN {VALID_METRICS} USING (part_id, seq)
"""

PARSE_METRICS_LENIENT = f"""
SELECT part_id, seq, host_id, component_id, value,
    CASE WHEN component_id = 'CPU_TOTAL' THEN 'history'
        WHEN component_id IN ('RAM', 'DISK') THEN 'gauge' ELSE 'ignored' END AS route
FROM {LENIENT_READINGS} WHERE decodable
"""

ROUTE_COMPONENTS = """
SELECT part_id, seq, host_id, component_id, value,
    CASE WHEN component_id = 'CPU_TOTAL' THEN 'history' ELSE 'gauge' END AS route
FROM metric_samples WHERE component_id IN ('CPU_TOTAL', 'RAM', 'DISK') AND isfinite(value)
"""

WITH_EVENT_TIME = """
SELECT part_id, seq, host_id, key, event_ts AS record_ts,
    CASE WHEN "timestamp" >= 0 AND "timestamp" < 1e10
        THEN make_timestamptz(floor("timestamp" * 1e6)::BIGINT) ELSE event_ts END AS event_ts
FROM metric_samples
"""

SCAN_ALERTS = f"""
WITH typed AS (
    SELECT *, {text_field("component_id")} AS component_id, {text_field("severity")} AS severity,
        {text_field("message")} AS message,
        CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.timestamp' AS BIGINT) END AS millis
    FROM {documents("alert_log")}
)
SELECT part_id, seq, host_id, key, event_ts, make_timestamptz(millis * 1000) AS emitted_at,
    millis - epoch_us(event_ts) // 1000 AS delay_ms, component_id, severity, message
FROM typed
WHERE millis >= 0 AND millis < 1e13
    AND component_id IS NOT NULL AND severity IS NOT NULL AND message IS NOT NULL
"""
