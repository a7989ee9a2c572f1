"""DuckDB SQL equivalents of the ``archiving`` plans."""

from fleetgauge.plans.shared_sql import LINES, documents, text_field

ARCHIVE_ALERTS = f"""
SELECT part_id, seq, host_id, {text_field("component_id")} AS component_id,
    {text_field("severity")} AS severity, {text_field("message")} AS message, 'monitor' AS source
FROM {documents("alert_log")} WHERE doc IS NOT NULL
"""

TAIL_ARCHIVE = f"SELECT * FROM {LINES}"

PARSE_ARCHIVE = f"""
WITH cut AS (
    SELECT *, string_split(line[2:-2], ',') AS parts,
        coalesce(line[1] = '{{' AND line[-1] = '}}' AND starts_with(parts[1], 'severity=')
            AND starts_with(parts[2], ' component_id=') AND starts_with(parts[3], ' source=')
            AND starts_with(parts[4], ' message='), false) AS parsed
    FROM {LINES}
)
SELECT file_id, line_no, host_id, parsed,
    CASE WHEN parsed THEN parts[1][10:] END AS severity,
    CASE WHEN parsed THEN parts[2][15:] END AS component_id,
    CASE WHEN parsed THEN parts[3][9:] END AS source,
    CASE WHEN parsed THEN array_to_string(parts[4:], ',')[10:] END AS message
FROM cut
"""

ARCHIVE_TEMPLATES = f"""
SELECT regexp_replace(line, '[0-9]+([.][0-9]+)?', '#', 'g') AS template, count(*) AS n_lines,
    count(DISTINCT host_id) AS n_hosts, first(line ORDER BY file_id, line_no) AS example
FROM {LINES} GROUP BY 1
"""
