"""DuckDB SQL reference queries for the ``reports`` plans."""

from fleetgauge.plans.shared_sql import IS_CORE, SAMPLES, bucket, day


def _percentile(value_col: str, percent: int) -> str:
    rank = f"(count({value_col}) * {percent} + 99) // 100"
    return f"list_sort(list({value_col}), 'ASC', 'NULLS LAST')[{rank}]"


FLEET_UTILISATION = f"""
SELECT hour_start, coalesce(site, 'unknown') AS site, coalesce(host_role, 'unknown') AS host_role,
    key, count(*) AS n_hosts, avg(mean) AS avg_value, max(mean) AS max_host_mean
FROM (
    SELECT host_id, key, {bucket("event_ts", 3600)} AS hour_start, avg(value) AS mean
    FROM {SAMPLES} WHERE key IN ('CPU_TOTAL', 'RAM', 'DISK') GROUP BY ALL)
LEFT JOIN host_inventory USING (host_id) GROUP BY ALL
"""

BUSIEST_HOSTS = f"""
WITH days AS (
    SELECT host_id, coalesce(site, 'unknown') AS site, {day("event_ts")} AS sample_day,
        count(*) AS n, avg(value) AS avg_cpu
    FROM {SAMPLES} LEFT JOIN host_inventory USING (host_id) WHERE key = 'CPU_TOTAL' GROUP BY ALL
)
SELECT d.*, eve.avg_cpu AS previous_avg_cpu, (row_number() OVER (
    PARTITION BY d.sample_day, d.site ORDER BY round(d.avg_cpu, 6) DESC, d.host_id))::INT AS pos
FROM days AS d
LEFT JOIN days AS eve ON eve.host_id = d.host_id AND eve.sample_day = d.sample_day - 1
QUALIFY pos <= 5
"""

DAILY_PERCENTILES = f"""
SELECT host_id, key, {day("event_ts")} AS sample_day, count(*) AS n,
    {_percentile("value", 50)} AS p50, {_percentile("value", 95)} AS p95,
    {_percentile("value", 99)} AS p99
FROM {SAMPLES} GROUP BY host_id, key, sample_day
"""

RIGHTSIZE_HOSTS = f"""
SELECT host_id, cores, p95_cpu,
    CASE WHEN cores > 0 AND p95_cpu IS NOT NULL
        THEN greatest(ceil(cores * p95_cpu / 85), 1)::BIGINT END AS needed_cores,
    CASE sign(needed_cores - cores) WHEN -1 THEN 'shrink' WHEN 0 THEN 'keep' WHEN 1 THEN 'grow'
        ELSE 'unknown' END AS advice
FROM host_inventory LEFT JOIN (
    SELECT host_id, {_percentile("value", 95)} AS p95_cpu
    FROM metric_samples WHERE key = 'CPU_TOTAL' AND value BETWEEN 0 AND 100 GROUP BY host_id
) USING (host_id)
"""

USAGE_HEATMAP = f"""
SELECT *, n_samples / sum(n_samples) OVER (PARTITION BY hour_start, resource) AS share
FROM (
    SELECT {bucket("event_ts", 3600)} AS hour_start,
        CASE WHEN key = 'CPU_TOTAL' THEN 'cpu' WHEN {IS_CORE} THEN 'core'
            WHEN key IN ('RAM', 'DISK') THEN lower(key) ELSE 'other' END AS resource,
        CASE WHEN value < 0 THEN -1 WHEN value > 100 THEN 10
            ELSE least(floor(value / 10), 9)::INT END AS band,
        count(*) AS n_samples, count(DISTINCT host_id) AS n_hosts
    FROM {SAMPLES} GROUP BY ALL)
"""

PEER_OUTLIERS = f"""
WITH hosts AS (
    SELECT host_id, host_role, avg(value) AS avg_cpu
    FROM {SAMPLES} JOIN host_inventory USING (host_id)
    WHERE key = 'CPU_TOTAL' AND host_role IS NOT NULL GROUP BY ALL
), roles AS (
    SELECT host_role, count(*) AS n_peers, median(avg_cpu) AS peer_median, mad(avg_cpu) AS peer_mad
    FROM hosts GROUP BY ALL
)
SELECT *, n_peers >= 3 AND abs(avg_cpu - peer_median) > 3 * peer_mad + 1e-9 AS is_outlier
FROM hosts JOIN roles USING (host_role)
"""

SAMPLE_QUALITY = """
WITH marked AS (
    SELECT *, row_number() OVER reading AS copy,
        count(DISTINCT value) FILTER (isfinite(value)) OVER reading AS n_values
    FROM metric_samples WINDOW reading AS (PARTITION BY host_id, component_id, event_ts)
)
SELECT host_id, count(*) AS n_rows, count(*) FILTER (key IS NULL) AS n_unkeyed,
    count(*) FILTER (key <> component_id) AS n_mislabelled,
    count(*) FILTER (isfinite(value) IS NOT TRUE) AS n_no_value,
    count(*) FILTER (isfinite(value) AND value NOT BETWEEN 0 AND 100) AS n_out_of_range,
    count(*) FILTER (unit IS DISTINCT FROM '%') AS n_odd_unit,
    count(component_id) FILTER (copy > 1) AS n_repeats,
    count(component_id) FILTER (copy = 1 AND n_values > 1) AS n_conflicts
FROM marked GROUP BY ALL
"""

REPORTING_COVERAGE = f"""
WITH seen AS (
    SELECT DISTINCT host_id, {day("event_ts")} AS sample_day,
        epoch_us(event_ts) // 60000000 % 1440 AS minute_no, true AS covered
    FROM metric_samples
), host_days AS (
    SELECT host_id, unnest((SELECT list(DISTINCT sample_day) FROM seen)) AS sample_day
    FROM (SELECT host_id FROM seen UNION SELECT host_id FROM host_inventory)
), grid AS (
    SELECT *, count(covered) OVER (PARTITION BY host_id, sample_day ORDER BY minute_no) AS run
    FROM (SELECT *, unnest(range(1440)) AS minute_no FROM host_days)
    LEFT JOIN seen USING (host_id, sample_day, minute_no)
)
SELECT host_id, sample_day, max(run)::INT AS covered_minutes,
    max(gap)::INT AS longest_gap_minutes, (count(*) FILTER (gap > 0))::INT AS n_gaps
FROM (SELECT host_id, sample_day, run, count(*) - count(covered) AS gap FROM grid GROUP BY ALL)
GROUP BY ALL
"""

INVENTORY_AUDIT = """
WITH seen AS (
    SELECT host_id, max(event_ts) AS last_seen,
        count(DISTINCT component_id) FILTER (regexp_full_match(component_id, 'CPU_[0-9]+')) AS n
    FROM metric_samples GROUP BY ALL
)
SELECT host_id, hostname, cores AS listed_cores, coalesce(n, 0) AS seen_cores, last_seen,
    CASE WHEN host_inventory.host_id IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'silent'
        WHEN cores IS NULL THEN 'cores_unknown' WHEN n <> cores THEN 'cores_differ'
        ELSE 'ok' END AS status
FROM host_inventory FULL JOIN seen USING (host_id)
"""

CLOCK_SKEW = f"""
SELECT host_id, count(offset_ms) AS n_plausible, count(*) - count(offset_ms) AS n_implausible,
    {_percentile("offset_ms", 50)} AS median_offset_ms,
    coalesce(abs(median_offset_ms) > 15000, false) AS skewed
FROM (
    SELECT host_id, CASE WHEN "timestamp" >= 0 AND "timestamp" < 1e10
        THEN floor("timestamp" * 1000)::BIGINT - epoch_us(event_ts) // 1000 END AS offset_ms
    FROM metric_samples)
GROUP BY host_id
"""

LOST_READINGS = f"""
WITH arrived AS (
    SELECT DISTINCT host_id, event_ts, {day("event_ts")} AS tick_day, component_id
    FROM metric_samples WHERE regexp_full_match(component_id, 'CPU_TOTAL|RAM|DISK|CPU_[0-9]+')
), ticks AS (SELECT DISTINCT host_id, tick_day, event_ts FROM arrived),
days AS (SELECT host_id, tick_day, count(*) AS n_ticks FROM ticks GROUP BY ALL),
expected AS (
    SELECT *, count(*) OVER (PARTITION BY host_id, tick_day) AS n_expected FROM (
        SELECT host_id, tick_day, component_id FROM arrived JOIN days USING (host_id, tick_day)
        GROUP BY ALL HAVING 2 * count(*) > max(n_ticks)
        UNION SELECT host_id, tick_day, unnest(['CPU_TOTAL', 'RAM', 'DISK']) FROM days))
SELECT host_id, event_ts, component_id, n_expected
FROM ticks JOIN expected USING (host_id, tick_day)
ANTI JOIN arrived USING (host_id, event_ts, component_id)
"""
