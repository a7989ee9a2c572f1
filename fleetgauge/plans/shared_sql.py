"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is a view of the same name."""


def bucket(timestamp_expr: str, seconds: int | str) -> str:
    """Return SQL that floors a timestamp to the start of its epoch-aligned bucket."""
    return (
        f"to_timestamp(epoch_us({timestamp_expr}) // 1000000 // {seconds} * {seconds})"
    )


def day(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def text_field(name: str) -> str:
    """Return SQL for a field of the JSON object ``doc``, or null if it is not a string."""
    return (
        f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '$.{name}' END"
    )


def number_field(name: str) -> str:
    """Return SQL for a field of the JSON object ``doc``, or null if it is not a number."""
    return (
        f"CASE WHEN json_type(doc, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN (doc ->> '$.{name}')::DOUBLE END"
    )


def documents(log_table: str) -> str:
    """Return a subquery that parses the payload into ``doc`` (null unless it is a JSON object)."""
    return f"""(
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM {log_table})"""


def with_partition_clocks(log_table: str) -> str:
    """Return a subquery that adds each partition's running and final maximum event time."""
    return f"""(
    SELECT *, max(event_ts) OVER (PARTITION BY part_id ORDER BY seq) AS clock_ts,
        max(event_ts) OVER (PARTITION BY part_id) AS final_ts
    FROM {log_table})"""


SAMPLES = "(SELECT * FROM metric_samples WHERE key IS NOT NULL AND isfinite(value))"

IS_CORE = "(starts_with(key, 'CPU_') AND key <> 'CPU_TOTAL')"

VALID_METRICS = f"""(
    SELECT * FROM (
        SELECT part_id, seq, host_id, key, event_ts,
            {number_field("timestamp")} AS "timestamp",
            {text_field("component_id")} AS component_id,
            {number_field("value")} AS value,
            {text_field("unit")} AS unit
        FROM {documents("metric_log")})
    WHERE "timestamp" IS NOT NULL AND component_id IS NOT NULL
        AND value IS NOT NULL AND unit IS NOT NULL)"""

FINITE_METRICS = f"""(
    SELECT * FROM {VALID_METRICS} WHERE isfinite("timestamp") AND isfinite(value))"""

LENIENT_READINGS = f"""(
    SELECT part_id, seq, host_id, event_ts, doc IS NOT NULL AS decodable,
        CASE WHEN NOT json_exists(doc, '$.component_id') THEN ''
            ELSE {text_field("component_id")} END AS component_id,
        CASE WHEN NOT json_exists(doc, '$.value') THEN 0 ELSE {number_field("value")} END AS value
    FROM {documents("metric_log")})"""

ALERTS = f"""(
    SELECT * FROM (
        SELECT part_id, seq, host_id, event_ts,
            {text_field("component_id")} AS component_id, {text_field("severity")} AS severity
        FROM {documents("alert_log")})
    WHERE component_id IS NOT NULL AND severity IS NOT NULL)"""

INCIDENTS = """(
    SELECT * REPLACE (coalesce(ended_at, started_at + INTERVAL 1 HOUR) AS ended_at)
    FROM incidents)"""

LINES = r"""(
    SELECT * FROM (
        SELECT * REPLACE (
            regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line)
        FROM archive_lines)
    WHERE line <> '')"""

SNAPSHOT_READINGS = """(
    SELECT * FROM (
        SELECT host_id, "timestamp", 'CPU_TOTAL' AS component_id, cpu_total AS value
        FROM host_snapshots
        UNION ALL SELECT host_id, "timestamp", 'RAM', ram FROM host_snapshots
        UNION ALL SELECT host_id, "timestamp", 'DISK', disk FROM host_snapshots
        UNION ALL SELECT host_id, "timestamp", 'CPU_' || (generate_subscripts(cpu_cores, 1) - 1),
            unnest(cpu_cores)
        FROM host_snapshots)
    WHERE isfinite("timestamp") AND isfinite(value))"""
