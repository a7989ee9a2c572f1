"""Input table schemas and column lists shared across jobs."""

LOG = (
    "host_id bigint, topic string, part_id bigint, seq bigint, key string, "
    "event_ts timestamp, payload string"
)
# Alerts written by this package have an ID. File output also includes the rule and observed value.
IDENTIFIED_LOG = f"{LOG}, alert_id string"
RAISED_ALERTS = f"{IDENTIFIED_LOG}, rule string, observed double"
SAMPLES = (
    "host_id bigint, part_id bigint, seq bigint, key string, event_ts timestamp, "
    "timestamp double, component_id string, value double, unit string"
)
SNAPSHOTS = (
    "host_id bigint, timestamp double, cpu_total double, cpu_cores array<double>, "
    "ram double, disk double"
)
ARCHIVE_LINES = "file_id bigint, line_no bigint, host_id bigint, line string"
INVENTORY = "host_id bigint, hostname string, site string, rack string, host_role string, cores int"
INCIDENTS = "incident_id bigint, host_id bigint, kind string, started_at timestamp, ended_at timestamp"
COMMITS = "group_id string, topic string, part_id bigint, next_seq bigint, committed_at timestamp"
RULES = (
    "rule_id bigint, rule_name string, key_pattern string, is_prefix boolean, key_except string, "
    "window_s int, statistic string, threshold double, severity string, enabled boolean"
)
RULE_EDITS = f"edit_id bigint, edited_at timestamp, {RULES}"
REVIEWS = "incident_id bigint, host_id bigint, key string"

TABLES = {
    "metric_log": LOG,
    "alert_log": LOG,
    "metric_samples": SAMPLES,
    "host_snapshots": SNAPSHOTS,
    "archive_lines": ARCHIVE_LINES,
    "host_inventory": INVENTORY,
    "incidents": INCIDENTS,
    "consumer_offsets": COMMITS,
    "alert_rules": RULES,
    "rule_edits": RULE_EDITS,
    "incident_reviews": REVIEWS,
}

# Topic names that agents and alert consumers use.
METRIC_TOPIC = "system_metrics"
ALERT_TOPIC = "system_alerts"

# Records and files without a host ID are all assigned to this host.
DEFAULT_HOST_ID = 0

# A series is identified by the record key and a host component by the payload. They can differ.
SERIES = ("host_id", "key")
HOST_COMPONENT = ("host_id", "component_id")

# Sort keys that define a total order on records: by arrival in the log, and by event time.
ARRIVAL_ORDER = ("seq", "part_id")
TIME_ORDER = ("event_ts", "seq", "part_id")
