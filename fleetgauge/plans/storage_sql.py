"""DuckDB reference queries for the exact ``storage`` plans."""

from fleetgauge.plans.shared_sql import FINITE_METRICS, SAMPLES, bucket

_BOTH_SOURCES = f"""(
    SELECT *, false AS is_new FROM metric_samples WHERE isfinite(value)
    UNION ALL BY NAME SELECT *, true AS is_new FROM {FINITE_METRICS})"""

MERGE_METRIC_HISTORY = f"""
SELECT host_id, component_id, event_ts, last(value ORDER BY is_new, seq, part_id) AS value,
    last(unit ORDER BY is_new, seq, part_id) AS unit,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'kept' END AS origin
FROM {_BOTH_SOURCES} WHERE component_id IS NOT NULL GROUP BY host_id, component_id, event_ts
"""

REFRESH_HOURLY_MEAN = f"""
SELECT host_id, key, {bucket("event_ts", 3600)} AS hour_start, count(*) AS n,
    count(*) FILTER (is_new) AS n_new, avg(value) AS avg_value
FROM {_BOTH_SOURCES} WHERE key IS NOT NULL GROUP BY ALL
"""

ROLLUP_TIERS = f"""
SELECT tier_s, host_id, key, {bucket("event_ts", "tier_s")} AS bucket_start, count(*) AS n,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
    first(value ORDER BY event_ts, seq, part_id) AS open_value,
    last(value ORDER BY event_ts, seq, part_id) AS close_value
FROM (SELECT *, unnest([300, 3600, 86400]) AS tier_s FROM {SAMPLES}) GROUP BY ALL
"""
