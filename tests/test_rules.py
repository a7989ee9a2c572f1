"""Tests for built-in alert rule thresholds and late-data handling during replay."""

import math
import random
from dataclasses import replace

import pytest

from fleetgauge.functions.times import TumblingWindow
from fleetgauge.operators import replay, rule_table, rules
from tests.support import at, collect_sorted_rows, rule, sample

# One host per case: (record key, payload component, values in one window, expected rules).
CASES = [
    ("DISK", "DISK", [95], []),
    ("DISK", "DISK", [96, 96], ["instant", "instant"]),
    ("RAM", "RAM", [95.5, 60], ["instant"]),
    ("RAM", "RAM", [70, 90], []),
    ("RAM", "RAM", [90, 85, 80], ["ram_hourly"]),
    ("ram", "ram", [99], []),
    ("CPU_TOTAL", "CPU_TOTAL", [80, 90], []),
    ("CPU_TOTAL", "CPU_TOTAL", [84.9, 85.2, 84.9], []),
    ("CPU_TOTAL", "CPU_TOTAL", [80, 91], ["cpu_overload"]),
    ("CPU_TOTAL", "CPU_TOTAL", [0, 100], []),
    ("CPU_0", "CPU_0", [90, 90], []),
    ("CPU_0", "CPU_0", [90.5], ["core_saturation"]),
    ("CPU_1", "CPU_1", [10, 90], []),
    ("CPU_1", "CPU_1", [10, 90.5], ["core_flapping"]),
    ("CPU_2", "CPU_2", [10] + [100] * 9, ["core_flapping", "core_saturation"]),
    ("CPU_12", "CPU_12", [99], ["core_saturation"]),
    ("CPUX1", "CPUX1", [99], []),
    ("CPU_TOTAL", "RAM", [96], ["cpu_overload", "instant"]),
    (None, "RAM", [96], ["instant"]),
    ("RAM", "RAM", [math.nan, math.inf, None], []),
]

# (event time in seconds, value) for six samples, in arrival order.
OUT_OF_ORDER_SAMPLES = [(0, 90), (54.999, 10), (20, 90), (55, 10), (30, 0), (35, 0)]


def test_rules_fire_only_above_thresholds(tables):
    rows = [
        sample(key, value, t, host, component_id=component)
        for host, (key, component, values, _) in enumerate(CASES)
        for t, value in enumerate(values)
    ]
    alerts = rules.all_alerts(tables.fill("metric_samples", rows))
    expected = [(host, name) for host, case in enumerate(CASES) for name in case[-1]]
    assert collect_sorted_rows(alerts, "host_id", "rule") == expected


def test_window_alert_uses_window_end_timestamp_and_reports_observed_values(tables):
    samples = tables.fill(
        "metric_samples", [sample("CPU_3", 5, 41), sample("CPU_3", 96, 79.9)]
    )
    message = "CPU_3 swung by 91.0 points within 40 s, between 5.0% and 96.0%"
    assert collect_sorted_rows(
        rules.all_alerts(samples), "event_ts", "severity", "observed", "message"
    ) == [(at(80), "WARNING", 91.0, message)]


def test_rules_on_same_key_support_different_window_sizes(tables):
    slow_rule = replace(
        rules.CPU_OVERLOAD,
        name="slow",
        window=TumblingWindow(300),
        statistic="min",
        threshold=50,
    )
    samples = tables.fill(
        "metric_samples", [sample("CPU_TOTAL", 99), sample("CPU_TOTAL", 60, 50)]
    )
    alerts = rules.all_alerts(
        samples, rules.RuleSet(rules.INSTANT, (rules.CPU_OVERLOAD, slow_rule))
    )
    assert collect_sorted_rows(alerts, "rule", "observed") == [
        ("cpu_overload", 99.0),
        ("slow", 60.0),
    ]


def test_rules_with_same_window_size_require_same_grace_period():
    long_grace_rule = replace(rules.CPU_OVERLOAD, window=TumblingWindow(40, 60))
    with pytest.raises(ValueError, match="grace"):
        rules.RuleSet(rules.INSTANT, (rules.CORE_FLAPPING, long_grace_rule))


def test_replay_accepts_late_samples_only_within_grace_period(tables):
    samples = tables.fill(
        "metric_samples", [sample("CPU_TOTAL", v, t) for t, v in OUT_OF_ORDER_SAMPLES]
    )
    closed_windows = replay.closed_windows(samples)
    assert collect_sorted_rows(
        closed_windows, "window_start", "n", "avg_value", "n_dropped"
    ) == [(at(0), 2, 90.0, 2)]
    assert collect_sorted_rows(replay.replay_alerts(samples), "rule", "observed") == [
        ("cpu_overload", 90.0)
    ]


def test_any_row_advances_stream_time_for_its_own_partition_only(tables):
    rows = [
        sample("CPU_TOTAL", 99, part_id=0),
        sample("CPU_TOTAL", 99, part_id=1),
        sample(None, None, 9000, host=2, part_id=0),
        sample("DISK", 99, 1, part_id=0),
    ]
    alerts = replay.replay_alerts(tables.fill("metric_samples", rows))
    assert collect_sorted_rows(alerts, "part_id", "rule") == [
        (0, "cpu_overload"),
        (0, "instant"),
    ]


@pytest.mark.parametrize(
    "window", [TumblingWindow(40), TumblingWindow(40, 15), TumblingWindow(7, 30)]
)
def test_drop_late_matches_sequential_per_partition_reference(tables, window):
    rng = random.Random(6)
    rows = [
        sample(
            "RAM",
            1,
            t + rng.choice([0, 0, 0, -9, -60, 45, 1e-6]),
            part_id=rng.randrange(2),
        )
        for t in range(0, 2000, 5)
        if not 700 < t < 1000
    ]
    stream_times, on_time_seqs = {}, []
    for row in rows:
        event_time = row["event_ts"].timestamp()
        stream_time = stream_times[row["part_id"]] = max(
            event_time, stream_times.get(row["part_id"], event_time)
        )
        if (
            stream_time
            < (event_time // window.size_s + 1) * window.size_s + window.grace_s
        ):
            on_time_seqs.append((row["seq"],))

    assert 0 < len(on_time_seqs) < len(rows)
    assert (
        collect_sorted_rows(
            replay.drop_late(tables.fill("metric_samples", rows), window), "seq"
        )
        == on_time_seqs
    )


def test_invalid_enabled_rules_are_reported(tables):
    rule_rows = [
        rule(1, "RAM", "mean", 80.0),
        rule(2, None, "mean", 80.0),
        rule(3, "RAM", "mean", 80.0, None),
        rule(4, "RAM", "mean", math.inf),
        rule(5, "RAM", "median", 80.0),
        rule(6, "RAM", "median", 80.0, enabled=False),
    ]
    report = rule_table.unusable_rules(tables.fill("alert_rules", rule_rows))
    assert collect_sorted_rows(report, "rule_id", "problem") == [
        (2, "no_pattern"),
        (3, "bad_window"),
        (4, "bad_threshold"),
        (5, "unknown_statistic"),
    ]
