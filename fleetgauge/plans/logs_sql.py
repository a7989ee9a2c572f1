"""DuckDB SQL reference queries for the ``logs`` plans."""

from fleetgauge.plans.shared_sql import bucket, with_partition_clocks, day, documents

_BOTH_LOGS = "(SELECT * FROM metric_log UNION ALL BY NAME SELECT * FROM alert_log)"

_COMMITTED_OFFSETS = """(
    SELECT group_id, topic, part_id,
        first(next_seq ORDER BY committed_at DESC, next_seq DESC) AS next_seq
    FROM consumer_offsets GROUP BY ALL)"""

_ELAPSED_S = "(epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6"


def _schema_drift(log_table: str, expected_types: dict[str, str]) -> str:
    return f"""(
    WITH declared(field, wanted) AS (VALUES {", ".join(map(str, expected_types.items()))}),
    objects AS (SELECT * FROM {documents(log_table)} WHERE doc IS NOT NULL),
    members AS (
        SELECT part_id, seq, host_id, event_ts, member.key AS field,
            CASE arg_max(member.type, member.id) WHEN 'VARCHAR' THEN 'string'
                WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                ELSE lower(arg_max(member.type, member.id)) END AS json_type
        FROM objects, json_each(doc) AS member GROUP BY 1, 2, 3, 4, 5
        UNION ALL SELECT part_id, seq, host_id, event_ts, field, 'absent'
        FROM objects, declared WHERE NOT list_contains(json_keys(doc), field))
    SELECT '{log_table}' AS log_name, {day("event_ts")} AS record_day, field, json_type,
        CASE WHEN wanted IS NULL THEN 'extra' WHEN wanted = json_type THEN 'expected'
            ELSE 'broken' END AS status,
        count(*) AS n_records, count(DISTINCT host_id) AS n_hosts
    FROM members LEFT JOIN declared USING (field) GROUP BY ALL)"""


SCAN_METRICS = "SELECT * FROM metric_log"

TAIL_METRICS = f"""
SELECT log.* FROM metric_log AS log JOIN {_COMMITTED_OFFSETS} AS p USING (part_id)
WHERE p.group_id = 'dashboard' AND p.topic = 'system_metrics' AND seq >= next_seq
"""

RESUME_READERS = f"""
SELECT group_id, part_id, seq, host_id, key, event_ts, payload
FROM (SELECT *, unnest(['alert-engine', 'dashboard']) AS group_id FROM metric_log)
LEFT JOIN (SELECT * FROM {_COMMITTED_OFFSETS} WHERE topic = 'system_metrics') USING (group_id, part_id)
WHERE coalesce(seq >= next_seq, group_id = 'alert-engine')
"""

EXPIRE_METRICS = """
SELECT part_id, seq, host_id, topic, key, event_ts, payload FROM metric_log
WHERE event_ts >= (SELECT max(event_ts) FROM metric_log) - INTERVAL 24 HOUR
"""

STREAM_DEDUPE_METRICS = (
    "SELECT DISTINCT host_id, key, event_ts, payload FROM metric_log"
)

STREAM_LATE_RECORDS = f"""
SELECT part_id, seq, host_id, key, event_ts, clock_ts,
    clock_ts >= {bucket("event_ts", 3600)} + INTERVAL 3601 SECOND AS missed_hour
FROM {with_partition_clocks("metric_log")}
WHERE clock_ts >= {bucket("event_ts", 40)} + INTERVAL 55 SECOND
"""

LOG_HEALTH = f"""
SELECT topic, count(DISTINCT part_id) AS n_partitions, count(*) AS n_messages,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts, {_ELAPSED_S} AS elapsed_s,
    CASE WHEN elapsed_s > 0 THEN n_messages / elapsed_s ELSE 0 END AS msgs_per_s
FROM {_BOTH_LOGS} GROUP BY topic
"""

STREAM_LOG_HEALTH = LOG_HEALTH

PARTITION_COUNTS = f"""
SELECT topic, count(DISTINCT part_id) AS n_partitions FROM {_BOTH_LOGS} GROUP BY ALL
"""

MESSAGE_COUNT = (
    f"SELECT topic, host_id, count(*) AS n_messages FROM {_BOTH_LOGS} GROUP BY ALL"
)

THROUGHPUT = f"""
SELECT host_id, count(*) AS n_messages, {_ELAPSED_S} AS elapsed_s,
    CASE WHEN elapsed_s > 0 THEN n_messages / elapsed_s ELSE 0 END AS msgs_per_s
FROM metric_log GROUP BY host_id
"""

THROUGHPUT_TIMELINE = f"""
WITH ticks AS (
    SELECT midnight + to_minutes(unnest(range(1, 1441))) AS as_of
    FROM (SELECT DISTINCT {bucket("event_ts", 86400)} AS midnight FROM {_BOTH_LOGS})
), counted AS (
    SELECT DISTINCT topic, event_ts, min(event_ts) OVER so_far AS first_ts,
        count(*) OVER so_far AS n_messages
    FROM {_BOTH_LOGS} WINDOW so_far AS (PARTITION BY topic ORDER BY event_ts)
)
SELECT grid.topic, as_of, n_messages,
    n_messages / ((epoch_us(as_of) - epoch_us(first_ts)) / 1e6) AS msgs_per_s,
    (epoch_us(as_of) - epoch_us(event_ts)) / 1e6 AS idle_s
FROM (SELECT * FROM ticks, (SELECT DISTINCT topic FROM counted)) AS grid
ASOF JOIN counted ON grid.topic = counted.topic AND as_of > event_ts
"""

_SHARED_FIELDS = {"timestamp": "number", "component_id": "string"}

PAYLOAD_DRIFT = f"""
{_schema_drift("metric_log", _SHARED_FIELDS | {"value": "number", "unit": "string"})}
UNION ALL {_schema_drift("alert_log", _SHARED_FIELDS | {"severity": "string", "message": "string"})}
"""

PARTITION_BALANCE = f"""
WITH records AS (
    SELECT *, count(key) OVER (PARTITION BY topic, part_id, key) AS key_records,
        count(*) OVER (PARTITION BY topic) AS topic_records
    FROM {_BOTH_LOGS}
)
SELECT topic, part_id, count(*) AS n_records, count(*) / max(topic_records) AS share,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(DISTINCT key) AS n_keys,
    count(*) - count(key) AS n_unkeyed, first(key ORDER BY key_records DESC, key) AS top_key,
    max(key_records) AS top_key_records
FROM records GROUP BY topic, part_id
"""

CONSUMER_LAG = f"""
SELECT group_id, p.topic, p.part_id, next_seq, count(seq) AS n_unread,
    min(event_ts) AS oldest_unread_ts, max(event_ts) AS newest_unread_ts
FROM {_COMMITTED_OFFSETS} AS p
LEFT JOIN {_BOTH_LOGS} AS log ON log.topic = p.topic AND log.part_id = p.part_id AND seq >= next_seq
GROUP BY ALL
"""
