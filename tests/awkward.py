"""A small synthetic fleet dataset covering the edge cases that the schemas allow.

Timestamps fall on and near window boundaries and often tie, values fall on and near thresholds,
one host produces half of the records, and some payloads and lines are deliberately malformed.
"""

import math
import random

from fleetgauge import schemas
from tests.support import alert, at, make_incident, metric, rule, sample, make_snapshot

HOSTS = [1] * 6 + [2, 3, 4, 5, 6, -7]
COMPONENT_IDS = (
    ["CPU_TOTAL"] * 5 + ["RAM"] * 4 + ["DISK"] * 3 + ["CPU_0"] * 3 + ["CPU_1", "CPU_12"]
)
EDGE_CASE_COMPONENT_IDS = [
    None,
    "",
    "ram",
    " RAM",
    "CPUX1",
    "CPU_",
    "CPU_01",
    "CPU_1\n",
    "CPU_1000",
    "LÜFTER_😀",
]
BOUNDARY_VALUES = [0.0, 10.0, 50.0, 80.0, 85.0, 90.0, 90.5, 95.0, 95.5, 100.0]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -1.0, 255.0]
# Active time ranges: across an hour boundary, across midnight, and after a day with no data.
TIME_RANGE_STARTS_S = [3_000, 86_000, 93_000, 3 * 86_400 + 3_200]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "null",
    "7",
    "plain text",
    '{"timestamp": 1, "compo',
    "{'value': 1}",
    '[{"timestamp": 1, "component_id": "RAM", "value": 99, "unit": "%"}]',
    '{"timestamp": 1, "component_id": "RAM", "value": 99, "unit": "%"} and more',
    '{"timestamp": 1, "component_id": "RAM", "value": "99", "unit": "%"}',
    '{"timestamp": 1, "component_id": "DISK", "value": null, "unit": "%"}',
    '{"timestamp": 1, "component_id": "CPU_TOTAL", "value": [1], "unit": "%"}',
    '{"timestamp": 1, "component_id": 7, "value": 99, "unit": "%", "severity": "CRITICAL"}',
    '{"component_id": "RAM", "nested": {"value": 99, "severity": "CRITICAL"}}',
    ' {"unit":"\\u0025","value":9.9e1,"component_id":"RAM","timestamp":1}\n',
    '{"timestamp":-1,"component_id":"RAM","severity":"all","message":"a\\nb \\"c\\""}',
    '{"timestamp":1.5,"component_id":"RAM","severity":"WARNING","message":null}',
]
LINES = [
    "",
    " \t\r",
    "\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}",
    "null",
    "{severity=WARNING, component_id=RAM, source=monitor, message=at 91.5%, 1.2.3}",
    "\N{EM SPACE}{severity=WARNING, component_id=RAM, source=monitor, message=at 7%, 4.5.6}\r",
    "{severity=, component_id=, source=, message=}",
    "{severity=A, component_id=B, source=C, message=x, message={y=z}\nmore}",
    "{severity=A,B, component_id=B, source=C, message=x}",
    "{severity=CRITICAL, component_id=DI",
]


def generate_edge_case_tables(seed=1):
    """Return generated rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_choose(choices, default, probability=0.1):
        return rng.choice(choices) if rng.random() < probability else default

    def random_time():
        jitter = rng.choice(
            [0, 0, 0, 0, 1e-6, -1e-6, 1e-3, 15, rng.randrange(20_000) / 1000]
        )
        return rng.choice(TIME_RANGE_STARTS_S) + 20 * rng.randrange(40) + jitter

    def random_percentage():
        return maybe_choose(BOUNDARY_VALUES, round(100 * rng.random() ** 0.3, 1), 0.4)

    def generate_value(component_id, t, host):
        trend_values = {("RAM", 2): 50 + t % 3600 / 100, ("DISK", 2): 50 + t / 5000}
        return trend_values.get((component_id, host), random_percentage())

    def generate_log(row_factory, n):
        """Generate rows in approximate time order, with offsets that have gaps and overlap across partitions."""
        rows = [
            row_factory(
                maybe_choose(EDGE_CASE_COMPONENT_IDS, rng.choice(COMPONENT_IDS)),
                random_time(),
                rng.choice(HOSTS),
            )
            for _ in range(n)
        ]
        rows += [dict(row) for row in rng.sample(rows, n // 10)]
        rows.sort(
            key=lambda row: row["event_ts"].timestamp()
            + maybe_choose([30, 60, 400, 9000], 0)
        )
        offsets = {0: 0, 1: 0, 2: 0}
        for row in rows:
            part_id = rng.choice([0, 0, 1, 2])
            offsets[part_id] += 1
            offset = offsets[part_id]
            seq = offset + (offset // 300 << 44) + (offset // 40 << 23)
            row.update(
                part_id=part_id,
                seq=seq,
                key=maybe_choose(EDGE_CASE_COMPONENT_IDS + COMPONENT_IDS, row["key"]),
            )
        return rows

    def generate_sample(component_id, t, host):
        drifted_ts = at(t).timestamp() + 8 * host * rng.random()
        host_ts = maybe_choose([None, math.nan, -1.0, 1.7e12], drifted_ts)
        value = maybe_choose(EDGE_CASE_VALUES, generate_value(component_id, t, host))
        unit = maybe_choose([None, "", "B"], "%")
        return sample(component_id, value, t, host, timestamp=host_ts, unit=unit)

    def maybe_corrupt_payload(row):
        return row | {"payload": maybe_choose(INVALID_PAYLOADS, row["payload"], 0.15)}

    def generate_metric(component_id, t, host):
        return maybe_corrupt_payload(
            metric(component_id, generate_value(component_id, t, host), t, host)
        )

    def generate_alert(component_id, t, host):
        severity = maybe_choose(
            ["critical", "INFO", None], rng.choice(["CRITICAL", "WARNING"])
        )
        return maybe_corrupt_payload(alert(component_id, severity, t, host))

    def generate_snapshot():
        t, cpu = random_time(), random_percentage()
        four_cores = [
            maybe_choose(EDGE_CASE_VALUES + BOUNDARY_VALUES, cpu) for _ in range(4)
        ]
        cores = maybe_choose([None, [], [cpu]], four_cores)
        gauges = [
            maybe_choose(EDGE_CASE_VALUES, value, 0.05)
            for value in (cpu, random_percentage(), 96.0)
        ]
        host_ts = maybe_choose([None, math.nan, -1.0, 1.7e12, 1e300], at(t).timestamp())
        return make_snapshot(
            t, gauges[0], cores, *gauges[1:], rng.choice(HOSTS), timestamp=host_ts
        )

    def generate_incident():
        start = random_time()
        end = maybe_choose(
            [None, start, start - 5, start + 200_000], start + rng.randrange(8) * 20
        )
        host = rng.choice([*HOSTS, 99])
        return make_incident(start, end, host, rng.choice(["overload", "leak", None]))

    metric_log = generate_log(generate_metric, 1500)
    snapshots = [generate_snapshot() for _ in range(400)]
    consumers = [
        ("alert-engine", 0),
        ("dashboard", 1),
        ("dashboard", 7),
        ("Dashboard", 2),
    ]
    inventory_columns = ("host_id", "hostname", "site", "rack", "host_role", "cores")
    return {
        "metric_samples": generate_log(generate_sample, 4000),
        "metric_log": metric_log,
        "alert_log": generate_log(generate_alert, 1200),
        "host_snapshots": snapshots + snapshots[:60],
        "incidents": [generate_incident() for _ in range(60)],
        "archive_lines": [
            {
                "file_id": file_id,
                "line_no": n,
                "host_id": file_id % 3,
                "line": rng.choice(LINES),
            }
            for file_id, n_lines in enumerate([1, 2, 20, 90])
            for n in range(1, n_lines + 1)
        ],
        "consumer_offsets": [
            {
                "group_id": group_id,
                "topic": topic,
                "part_id": part_id,
                "next_seq": rng.choice(metric_log[:600])["seq"],
                "committed_at": at(rng.randrange(2)),
            }
            for group_id, part_id in consumers * 4
            for topic in (schemas.METRIC_TOPIC, schemas.ALERT_TOPIC)
        ],
        "host_inventory": [
            dict(zip(inventory_columns, host))
            for host in [
                (1, "twin", "all", "r1", "web", 4),
                (2, "twin", "ëast", "r1", "web", 0),
                (3, None, None, "r1", "web", None),
                (4, "d", "unknown", None, None, 2),
                (5, "e", "ëast", "r1", "cache", 64),
                (-7, "f", "ëast", "r2", "web", 1),
                (8, "silent", "west", "r2", "spare", 8),
            ]
        ],
        "rule_edits": [
            {"edit_id": edit_id, "edited_at": at(t)} | rule_version
            for edit_id, t, rule_version in [
                (2, 3_400, rule(1, "CPU_", "range", 20.0, 60, is_prefix=True)),
                (1, 3_400, rule(1, "RAM", "max", 0.0)),
                (
                    3,
                    86_410,
                    rule(2, "CPU_", "mean", 85.0, is_prefix=True, enabled=False),
                ),
                (4, 86_400, rule(20, "DISK", "min", 50.0)),
                (5, 93_400, {"rule_id": 20}),
            ]
        ],
        "alert_rules": [
            rule(1, "CPU_", "range", 80.0, is_prefix=True, key_except="CPU_TOTAL"),
            rule(2, "CPU_", "mean", 85.0, is_prefix=True, severity=None),
            rule(3, "CPU_", "min", 10.0, 7),
            rule(4, "", "max", 100.0, 2**31 - 1, is_prefix=True),
            rule(5, "LÜFTER_😀", "max", 0.0, 3600, is_prefix=True),
            rule(6, "RAM", "mean", 0.0, key_except="RAM"),
            rule(7, "RAM", "mean", 0.0, enabled=None),
            rule(8, "RAM", "median", 0.0),
            rule(9, "RAM", "mean", math.nan),
            rule(10, "RAM", "mean", 0.0, 0),
            rule(11, "RAM", "mean", 0.0, is_prefix=None),
            rule(12, None, "mean", 0.0),
        ],
    }
