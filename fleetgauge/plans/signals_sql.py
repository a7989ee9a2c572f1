"""DuckDB SQL reference queries for the ``signals`` plans."""

from fleetgauge.plans.shared_sql import IS_CORE, SAMPLES, bucket

TRAILING_CPU_MEAN = f"""
SELECT part_id, seq, host_id, event_ts, value, count(*) OVER span AS n,
    avg(value) OVER span AS avg_value, max(value) OVER span AS max_value
FROM {SAMPLES} WHERE key = 'CPU_TOTAL'
WINDOW span AS (
    PARTITION BY host_id ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
"""

RESAMPLE_GAUGES = f"""
SELECT host_id, key, grid_ts, last(value ORDER BY event_ts, seq, part_id) AS value,
    max(event_ts) AS sample_ts
FROM (
    SELECT *, {bucket("event_ts", 10)} + to_seconds(unnest(range(0, 70, 10))) AS grid_ts
    FROM {SAMPLES} WHERE key IN ('CPU_TOTAL', 'RAM', 'DISK'))
WHERE event_ts <= grid_ts AND event_ts > grid_ts - INTERVAL 60 SECOND
GROUP BY host_id, key, grid_ts
"""

TIME_WEIGHTED_USAGE = f"""
WITH held AS (
    SELECT host_id, key, value, since, least(since + 60000, lead(since) OVER (
        PARTITION BY host_id, key ORDER BY since, seq, part_id)) AS until
    FROM (SELECT *, epoch_us(event_ts) // 1000 AS since FROM {SAMPLES})
), pieces AS (
    SELECT *, least(until, hour_ms + 3600000) - greatest(since, hour_ms) AS ms
    FROM (SELECT *, (since // 3600000 + unnest([0, 1])) * 3600000 AS hour_ms FROM held)
)
SELECT host_id, key, to_timestamp(hour_ms // 1000) AS hour_start, sum(ms)::BIGINT AS covered_ms,
    sum(value * ms) / sum(ms) AS weighted_mean,
    coalesce(sum(ms) FILTER (value > 95), 0)::BIGINT AS critical_ms
FROM pieces WHERE ms > 0 GROUP BY ALL
"""

SMOOTHED_LOAD = f"""
WITH RECURSIVE means AS MATERIALIZED (
    SELECT host_id, {bucket("event_ts", 40)} AS window_start, avg(value) AS avg_value,
        row_number() OVER (PARTITION BY host_id ORDER BY window_start) AS i
    FROM metric_samples WHERE key = 'CPU_TOTAL' AND value BETWEEN 0 AND 100
    GROUP BY host_id, window_start
), walk AS (
    SELECT *, avg_value AS smoothed FROM means WHERE i = 1
    UNION ALL
    SELECT means.*, 0.2 * means.avg_value + 0.8 * walk.smoothed
    FROM walk JOIN means ON means.host_id = walk.host_id AND means.i = walk.i + 1
)
SELECT host_id, window_start, avg_value, smoothed, smoothed > 85 + 1e-9 AS overloaded FROM walk
"""

MEMORY_LEAK_TREND = f"""
SELECT host_id, {bucket("event_ts", 3600)} AS hour_start, count(*) AS n, avg(value) AS avg_value,
    regr_slope(value, hours) AS slope_per_hour, pow(corr(value, hours), 2) AS r2
FROM (SELECT *, epoch_us(event_ts) % 3600000000 / 3.6e9 AS hours FROM {SAMPLES} WHERE key = 'RAM')
GROUP BY ALL
HAVING n >= 10 AND epoch_us(max(event_ts)) - epoch_us(min(event_ts)) >= 300000000
    AND min(value) < max(value) AND slope_per_hour > 2 AND r2 > 0.8
"""

DISK_FULL_FORECAST = """
WITH means AS (
    SELECT host_id, epoch_us(event_ts) // 3600000000 AS hour_number, avg(value) AS used,
        (hour_number - max(hour_number) OVER (PARTITION BY host_id)) / 24 AS days
    FROM metric_samples WHERE key = 'DISK' AND value BETWEEN 0 AND 100
    GROUP BY host_id, hour_number
)
SELECT host_id, count(*) AS n_hours, regr_slope(used, days) AS slope_per_day,
    regr_intercept(used, days) AS fitted_now,
    greatest((95 - fitted_now) / slope_per_day, 0) AS days_left
FROM means GROUP BY host_id HAVING n_hours >= 3 AND slope_per_day > 0.1 + 1e-9
"""

OVERLOAD_SPELLS = f"""
WITH overloaded AS (
    SELECT host_id, {bucket("event_ts", 40)} AS since, avg(value) AS mean
    FROM {SAMPLES} WHERE key = 'CPU_TOTAL' GROUP BY ALL HAVING mean > 85 + 1e-9
), starts AS (
    SELECT host_id, since AS started_at FROM overloaded
    QUALIFY lag(since) OVER (PARTITION BY host_id ORDER BY since)
        IS DISTINCT FROM since - INTERVAL 40 SECOND
)
SELECT o.host_id, started_at, max(since) + INTERVAL 40 SECOND AS ended_at, count(*) AS n_windows,
    max(mean) AS peak_mean, count(*) * 40 >= 300 AS sustained
FROM overloaded AS o ASOF JOIN starts AS s ON o.host_id = s.host_id AND since >= started_at
GROUP BY ALL
"""

CORE_OSCILLATIONS = f"""
WITH sides AS (
    SELECT *, max(value) OVER w - min(value) OVER w AS value_range,
        value > (min(value) OVER w + max(value) OVER w) / 2 + 1e-9 AS high
    FROM (SELECT *, {bucket("event_ts", 40)} AS window_start FROM {SAMPLES} WHERE {IS_CORE})
    WINDOW w AS (PARTITION BY host_id, key, window_start)
), steps AS (
    SELECT *, high <> lag(high) OVER (
        PARTITION BY host_id, key, window_start ORDER BY event_ts, seq, part_id) AS swung
    FROM sides WHERE value_range > 80 + 1e-9
)
SELECT host_id, key, window_start, count(*) AS n, value_range, count(*) FILTER (swung) AS n_swings,
    CASE n_swings WHEN 1 THEN 'step' WHEN 2 THEN 'spike' ELSE 'oscillation' END AS pattern
FROM steps GROUP BY host_id, key, window_start, value_range
"""

CORE_IMBALANCE = """
WITH ticks AS (
    SELECT host_id, to_timestamp(floor("timestamp")::BIGINT // 3600 * 3600) AS hour_start,
        [c FOR c IN cpu_cores IF isfinite(c)] AS loads, list_max(loads) - list_min(loads) AS spread,
        list_position(cpu_cores, list_max(loads)) - 1 AS core
    FROM host_snapshots WHERE "timestamp" >= 0 AND "timestamp" < 1e10
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY host_id, hour_start, core) AS wins
    FROM ticks WHERE len(loads) >= 2
)
SELECT host_id, hour_start, count(*) AS n_snapshots, avg(spread) AS avg_spread,
    max(spread) AS max_spread, first(core ORDER BY wins DESC, core) AS hot_core,
    max(wins) / count(*) AS hot_share
FROM counted GROUP BY ALL
"""

CPU_RAM_CORRELATION = f"""
WITH means AS (
    SELECT host_id, {bucket("event_ts", 40)}, avg(value) FILTER (key = 'CPU_TOTAL') AS cpu,
        avg(value) FILTER (key = 'RAM') AS ram
    FROM {SAMPLES} GROUP BY ALL
)
SELECT host_id, count(*) AS n_windows,
    CASE WHEN count(*) >= 3 AND max(cpu) - min(cpu) > 1e-9 AND max(ram) - min(ram) > 1e-9
        THEN corr(cpu, ram) END AS correlation,
    count(*) FILTER (cpu > 85 + 1e-9 AND ram > 80 + 1e-9) AS n_both_high
FROM means WHERE cpu IS NOT NULL AND ram IS NOT NULL GROUP BY host_id
"""
