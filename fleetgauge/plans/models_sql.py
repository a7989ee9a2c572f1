"""DuckDB SQL reference queries for the ``models`` plans that have a unique expected result."""

from fleetgauge.plans.shared_sql import SAMPLES, bucket, day

_CLIPPING_PASSES = ", ".join(
    f"""kept_{n} AS (
    SELECT * FROM kept_{n - 1} WINDOW series AS (PARTITION BY host_id, key)
    QUALIFY abs(value - avg(value) OVER series) <= 3 * stddev_pop(value) OVER series + 1e-9)"""
    for n in range(1, 11)
)

_STATS_PER_PASS = " UNION ALL ".join(
    f"""SELECT host_id, key, count(*) AS size, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM kept_{n} GROUP BY ALL"""
    for n in range(11)
)

CLIPPED_BASELINES = f"""
WITH kept_0 AS (SELECT host_id, key, value FROM {SAMPLES}), {_CLIPPING_PASSES}
SELECT host_id, key, max(size) AS n, min(size) AS n_kept, (count(DISTINCT size) - 1)::INT AS rounds,
    arg_min(mean, size) AS baseline, arg_min(deviation, size) AS spread
FROM ({_STATS_PER_PASS}) GROUP BY ALL
"""

SEASONAL_BASELINE_ALERTS = f"""
WITH means AS (
    SELECT host_id, coalesce(host_role, 'unknown') AS host_role,
        {bucket("event_ts", 40)} AS window_start, {day("event_ts")} AS sample_day,
        epoch_us(event_ts) // 3600000000 % 24 AS hour_of_day, avg(value) AS avg_value
    FROM {SAMPLES} LEFT JOIN host_inventory USING (host_id) WHERE key = 'CPU_TOTAL' GROUP BY ALL
), normal AS (
    SELECT host_role, hour_of_day, avg(avg_value) AS baseline,
        greatest(stddev_pop(avg_value), 1) AS spread
    FROM means WHERE sample_day < (SELECT max(sample_day) FROM means)
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT host_id, window_start, host_role, avg_value, baseline, spread,
    CASE WHEN baseline IS NULL THEN 'no_baseline'
        WHEN avg_value > baseline + 3 * spread + 1e-9 THEN 'high'
        WHEN avg_value < baseline - 3 * spread - 1e-9 THEN 'low' ELSE 'normal' END AS verdict
FROM means LEFT JOIN normal USING (host_role, hour_of_day)
WHERE sample_day = (SELECT max(sample_day) FROM means)
"""

SNAPSHOT_ANOMALIES = """
WITH points AS (
    SELECT DISTINCT host_id, "timestamp", cpu_total, ram, disk FROM host_snapshots
    WHERE isfinite("timestamp")
        AND cpu_total BETWEEN 0 AND 100 AND ram BETWEEN 0 AND 100 AND disk BETWEEN 0 AND 100
), centred AS (
    SELECT *, count(*) OVER host AS n, cpu_total - avg(cpu_total) OVER host AS x,
        ram - avg(ram) OVER host AS y, disk - avg(disk) OVER host AS z,
        var_pop(cpu_total) OVER host + 1 AS a, covar_pop(cpu_total, ram) OVER host AS b,
        covar_pop(cpu_total, disk) OVER host AS c, var_pop(ram) OVER host + 1 AS d,
        covar_pop(ram, disk) OVER host AS e, var_pop(disk) OVER host + 1 AS f
    FROM points WINDOW host AS (PARTITION BY host_id)
)
SELECT host_id, "timestamp", cpu_total, ram, disk,
    CASE WHEN n >= 30 THEN sqrt(
        (x * x * (d * f - e * e) + y * y * (a * f - c * c) + z * z * (a * d - b * b)
            + 2 * x * y * (c * e - b * f) + 2 * x * z * (b * e - c * d)
            + 2 * y * z * (b * c - a * e))
        / (a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d))) END AS score,
    coalesce(score > 3, false) AS unusual
FROM centred
"""
