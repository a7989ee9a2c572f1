"""Hand-computed examples and invariant tests for the signal, report and on-call plans.

Both are independent of the plans' SQL. The examples cover boundary conditions where a plan could
be misinterpreted.
"""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import log_health
from fleetgauge.operators.records import labelled_alerts
from fleetgauge.plans.catalog import all_plans
from fleetgauge.sources.tables import read_table
from tests.support import (
    alert,
    assert_same_rows,
    at,
    make_incident,
    is_close,
    metric,
    make_record,
    collect_sorted_rows,
    rule,
    sample,
    make_snapshot,
)

PLANS = all_plans()
CPU, HOUR, DAY = "CPU_TOTAL", 3600, 86_400
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def series(key, *points, host=1):
    return [sample(key, value, t, host) for t, value in points]


def case(columns, *expected, **tables):
    return tables, columns.split(), list(expected)


CASES = {
    "trailing_cpu_mean": case(
        "value n avg_value max_value",
        *[(10, 3, 20, 30), (20, 3, 20, 30), (30, 2, 60, 90), (90, 1, 90, 90)],
        metric_samples=series(CPU, (0, 90), (1, 30), (300, 10), (300, 20)),
    ),
    "resample_gauges": case(
        "grid_ts value",
        *[(at(t), 2) for t in range(0, 60, 10)],
        *[(at(t), 3) for t in range(70, 130, 10)],
        metric_samples=series("RAM", (0, 1), (0, 2), (60.5, 3)),
    ),
    "time_weighted_usage": case(
        "hour_start covered_ms weighted_mean critical_ms",
        *[(at(0), 20_000, 97, 10_000), (at(HOUR), 50_000, 99, 50_000)],
        metric_samples=series("RAM", (HOUR - 20, 95), (HOUR - 10, 0), (HOUR - 10, 99)),
    ),
    "smoothed_load": case(
        "window_start smoothed overloaded",
        *[(at(0), 100.0, True), (at(40), 85.0, False), (at(DAY), 88.0, True)],
        metric_samples=series(CPU, (0, 100), (40, 25), (41, 101), (DAY, 100)),
    ),
    "memory_leak_trend": case(
        "host_id n slope_per_hour r2",
        (1, 11, 120.0, 1.0),
        metric_samples=[
            *series("RAM", *((30 * n, n) for n in range(11))),
            *series("RAM", *((29 * n, n) for n in range(11)), host=2),
            *series("RAM", *((60 * n, n) for n in range(9)), host=3),
            *series("RAM", *((60 * n, -n) for n in range(11)), host=4),
        ],
    ),
    "disk_full_forecast": case(
        "host_id slope_per_day fitted_now days_left",
        *[(1, 5.0, 80.0, 3.0), (2, 1.0, 98.0, 0.0)],
        metric_samples=[
            sample("DISK", start + step * day, day * DAY, host)
            for host, start, step in [(1, 70, 5), (2, 96, 1), (3, 5, 0.1), (4, 5, 9)]
            for day in range(2 if host == 4 else 3)
        ],
    ),
    "overload_spells": case(
        "started_at ended_at n_windows sustained",
        *[(at(0), at(280), 7, False), (at(320), at(640), 8, True)],
        metric_samples=series(
            CPU, *((t, 85 if t == 280 else 86) for t in range(0, 640, 40))
        ),
    ),
    "core_oscillations": case(
        "key n_swings pattern",
        *[("CPU_0", 1, "step"), ("CPU_1", 2, "spike"), ("CPU_2", 3, "oscillation")],
        metric_samples=[
            sample(f"CPU_{core}", value, t)
            for core, values in enumerate(
                [(0, 45, 0, 90), (0, 90, 0), (0, 46, 0, 90), (0, 80)]
            )
            for t, value in enumerate(values)
        ],
    ),
    "core_imbalance": case(
        "n_snapshots avg_spread max_spread hot_core hot_share",
        (2, 20, 40, 1, 0.5),
        host_snapshots=[
            make_snapshot(0, cores=cores)
            for cores in ([None, 5, 5], [10, math.inf, 50], [99, None])
        ],
    ),
    "cpu_ram_correlation": case(
        "host_id n_windows correlation n_both_high",
        *[(1, 3, -1.0, 1), (2, 2, None, 0)],
        metric_samples=[
            *series(CPU, (0, 85), (40, 86), (80, 87), (120, 99)),
            *series("RAM", (39, 82), (79, 81), (119, 80)),
            *(sample(key, t, t, host=2) for key in (CPU, "RAM") for t in (0, 40)),
        ],
    ),
    "fleet_utilisation": case(
        "site host_role n_hosts avg_value max_host_mean",
        ("unknown", "unknown", 2, 50, 90),
        metric_samples=[
            *series("RAM", (0, 5), (1, 10), (2, 15)),
            sample("RAM", 90, host=2),
        ],
        host_inventory=[{"host_id": 1}],
    ),
    "busiest_hosts": case(
        "sample_day pos host_id previous_avg_cpu",
        *[(FIRST, host, host, None) for host in range(1, 6)],
        (SECOND, 1, 6, 50.0000001),
        metric_samples=[
            *(sample(CPU, 50, host=host) for host in range(1, 6)),
            *series(CPU, (0, 50.0000001), (DAY, 1), host=6),
        ],
    ),
    "daily_percentiles": case(
        "sample_day n p50 p95 p99",
        *[(FIRST, 20, 10, 19, 20), (SECOND, 1, 255, 255, 255)],
        metric_samples=series("RAM", *((DAY - n, n) for n in range(1, 21)), (DAY, 255)),
    ),
    "rightsize_hosts": case(
        "host_id needed_cores advice",
        *[(1, 4, "keep"), (2, 5, "grow"), (3, 1, "shrink"), (4, None, "unknown")],
        metric_samples=[
            sample(CPU, value, host=n) for n, value in enumerate([9, 85, 86, 0, 101])
        ],
        host_inventory=[{"host_id": host, "cores": 4} for host in range(1, 5)],
    ),
    "usage_heatmap": case(
        "resource band n_samples share",
        *[
            ("core", -1, 1, 0.25),
            ("core", 9, 2, 0.5),
            ("core", 10, 1, 0.25),
            ("other", 0, 1, 1),
        ],
        metric_samples=[
            *(sample("CPU_", v) for v in (-50, 90, 100, 100.1)),
            sample("CPUX1", 9.9),
        ],
    ),
    "peer_outliers": case(
        "avg_cpu peer_median peer_mad is_outlier",
        *[(value, 11, 1, value == 15) for value in (8, 10, 11, 12, 15)],
        metric_samples=[
            sample(CPU, value, host=value) for value in (8, 10, 11, 12, 15, 99)
        ],
        host_inventory=[{"host_id": host, "host_role": "web"} for host in range(20)],
    ),
    "sample_quality": case(
        "n_rows n_unkeyed n_mislabelled n_no_value n_out_of_range n_odd_unit n_repeats n_conflicts",
        (4, 1, 1, 1, 1, 1, 2, 1),
        metric_samples=[
            sample("RAM", 100) | {"key": None},
            sample("RAM", math.inf, unit=None),
            sample("DISK", 100.5) | {"key": "RAM"},
            sample("DISK", 0),
        ],
    ),
    "reporting_coverage": case(
        "host_id covered_minutes longest_gap_minutes n_gaps",
        *[(1, 2, 999, 2), (2, 0, 1440, 1)],
        metric_samples=series(None, (0, None), (59.9, None), (60_000, None)),
        host_inventory=[{"host_id": 2}],
    ),
    "inventory_audit": case(
        "host_id seen_cores status",
        *[
            (1, 1, "ok"),
            (2, 1, "cores_differ"),
            (3, 1, "cores_unknown"),
            (4, 1, "unlisted"),
        ],
        (5, 0, "silent"),
        metric_samples=[
            sample(name, None, host=host)
            for host in range(1, 5)
            for name in ("CPU_7", "CPU_", CPU)
        ],
        host_inventory=[
            {"host_id": h, "cores": n} for h, n in [(1, 1), (2, 8), (3, None), (5, 0)]
        ],
    ),
    "clock_skew": case(
        "host_id n_implausible median_offset_ms skewed",
        *[(1, 0, 15_000, False), (2, 0, -15_500, True), (3, 1, None, False)],
        metric_samples=[
            sample("RAM", 1, host=host, timestamp=at(0).timestamp() + offset)
            for host, offset in [(1, 15), (1, 99), (2, -15.5), (3, 1e10)]
        ],
    ),
    "lost_readings": case(
        "event_ts component_id n_expected",
        *[(at(2), "RAM", 4), (at(3), "CPU_0", 4)],
        metric_samples=[
            sample(name, None, t)
            for name in (CPU, "DISK", "RAM", "CPU_0", "CPU_1")
            for t in (0, 1, 2, 3, 3)
            if (name, t) not in [("RAM", 2), ("CPU_0", 3), ("CPU_1", 0), ("CPU_1", 1)]
        ],
    ),
    "alert_cooldown": case(
        "event_ts n_held",
        *[(at(0), 2), (at(300), 1), (at(600.5), 0)],
        alert_log=[
            alert("RAM", "WARNING", t) for t in (0, 0, 299.999, 300, 599, 600.5)
        ],
    ),
    "alert_episodes": case(
        "started_at ended_at n_alerts n_critical",
        *[(at(0), at(239), 3, 1), (at(359), at(359), 1, 0)],
        alert_log=[
            alert("RAM", "critical" if t else "CRITICAL", t)
            for t in (359, 239, 119.9, 0)
        ],
    ),
    "alert_escalations": case(
        "event_ts n_warnings first_warning_ts last_warning_component",
        (at(600), 2, at(0), "DISK"),
        alert_log=[
            *(alert(name, "WARNING") for name in ("RAM", "DISK")),
            *(alert(CPU, "CRITICAL", t) for t in (0, 600, 600.000001)),
        ],
    ),
    "alert_context": case(
        "hostname cpu_total ram disk",
        ("one", None, 1, 4),
        alert_log=[alert("RAM", "WARNING", 300)],
        metric_samples=[
            *series(CPU, (-0.000001, 9), (300.000001, 9)),
            *series("RAM", (0, 1), (1, math.nan)),
            *series("DISK", (300, 5), (300, 4)),
        ],
        host_inventory=[{"host_id": 1, "hostname": "one"}],
    ),
    "noisiest_series": case(
        "pos host_id share cumulative_share",
        (1, 11, 0.5, 0.5),
        *[(host + 1, host, 0.05, 0.5 + host / 20) for host in range(1, 10)],
        alert_log=[alert("RAM", "INFO", host=min(n, 11)) for n in range(1, 21)],
    ),
    "daily_alert_report": case(
        "level site severity n_alerts n_hosts",
        *[("day", "all", "all", 3, 2), ("severity", "all", "A", 2, 2)],
        *[("severity", "all", "B", 1, 1), ("site", "unknown", "all", 3, 2)],
        *[
            ("site_severity", "unknown", "A", 2, 2),
            ("site_severity", "unknown", "B", 1, 1),
        ],
        alert_log=[alert("RAM", "A"), alert("RAM", "B"), alert("RAM", "A", host=2)],
    ),
    "incident_detection": case(
        "kind n_alerts detect_ms",
        *[("closed", 1, 0), ("empty", 0, None), ("open", 2, 9_000)],
        incidents=[
            make_incident(0, 10, kind="closed"),
            make_incident(10, 10, kind="empty"),
            make_incident(1, None, kind="open"),
        ],
        alert_log=[alert("RAM", "WARNING", t) for t in (0, 10, HOUR, HOUR + 1)],
    ),
    "alert_precision": case(
        "n_alerts n_confirmed confirmed_share",
        (4, 2, 0.5),
        incidents=[
            make_incident(0, 10),
            make_incident(5, 20),
            make_incident(0, 99, host=2),
        ],
        alert_log=[alert("RAM", "WARNING", t) for t in (0, 7, 20, 30)],
    ),
    "host_incident_time": case(
        "incident_day n_incidents troubled_ms",
        *[(FIRST, 2, 20_000), (SECOND, 1, 3_590_000)],
        incidents=[
            make_incident(DAY - 20, DAY),
            make_incident(DAY - 10, None),
            make_incident(5, 5),
        ],
    ),
    "repair_late_alerts": case(
        "host_id action n_late live_observed observed",
        *[
            (1, "raise", 1, None, 99),
            (2, "retract", 1, 90, 85),
            (3, "revise", 1, 90, 95),
        ],
        metric_samples=[
            *(sample(CPU, 90, 0, host) for host in (2, 3)),
            sample(CPU, None, 55, host=9),
            *(
                sample(CPU, value, 1, host)
                for host, value in [(1, 99), (2, 80), (3, 100)]
            ),
        ],
    ),
    "payload_drift": case(
        "field json_type status n_records",
        *[
            ("component_id", "absent", "broken", 1),
            ("component_id", "string", "expected", 1),
        ],
        ("timestamp", "number", "expected", 2),
        *[("unit", "null", "broken", 1), ("unit", "string", "expected", 1)],
        *[("value", "number", "expected", 1), ("value", "string", "broken", 1)],
        ("x", "object", "extra", 1),
        metric_log=[
            metric("RAM", 1),
            make_record(
                '{"timestamp":1,"value":1,"x":{"a":1,"b":[]},"v\\u0061lue" : "1","unit":null}'
            ),
            make_record("[]"),
        ],
    ),
    "rule_history_alerts": case(
        "window_start edit_id",
        *[(at(0), None), (at(80), 3)],
        metric_log=[metric("RAM", 60, t) for t in (39, 40, 80)],
        alert_rules=[rule(1, "RAM", "max", 50.0)],
        rule_edits=[
            rule(1, "RAM", "max", threshold, edit_id=n, edited_at=at(t))
            for n, t, threshold in [(1, 1, 70.0), (3, 80, 55.0), (2, 80, 99.0)]
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_worked_example(spark, tables, name):
    inputs, columns, expected = CASES[name]
    for table, rows in inputs.items():
        tables.fill(table, rows)
    actual = collect_sorted_rows(PLANS[name].run(spark, tables.folder), *columns)
    assert is_close(actual, expected), actual


def test_every_signal_report_and_on_call_plan_has_a_worked_example():
    names = {
        name
        for name, plan in PLANS.items()
        if plan.area in ("signals", "reports", "on_call")
    }
    assert names - CASES.keys() == {"co_alerting_groups"}


def test_hosts_sharing_two_alert_windows_form_connected_components(spark, tables):
    windows = {1: [0, 1], 2: [0, 1], 3: [0, 1, 2, 3], 4: [2, 3], 5: [3, 3], 6: [0, 1]}
    tables.fill(
        "host_inventory", [{"host_id": h, "rack": "ab"[h == 6]} for h in windows]
    )
    tables.fill(
        "alert_log", [alert(CPU, "A", 40 * n, h) for h in windows for n in windows[h]]
    )
    groups = collect_sorted_rows(PLANS["co_alerting_groups"].run(spark, tables.folder))
    connected_hosts = [(1, 1, 4, 2), (2, 1, 4, 2), (3, 1, 4, 3), (4, 1, 4, 1)]
    assert groups == [*connected_hosts, (5, 5, 1, 0), (6, 6, 1, 0)]


def test_message_rate_decreases_for_idle_topic(tables):
    log_df = tables.fill(
        "metric_log", [make_record(None, t=t) for t in (DAY - 180, DAY - 120)]
    )
    timeline_df = log_health.throughput_timeline(log_df).drop("topic")
    assert collect_sorted_rows(timeline_df) == [
        (at(DAY - 120), 1, 1 / 60, 60),
        (at(DAY - 60), 2, 2 / 120, 60),
        (at(DAY), 2, 2 / 180, 120),
    ]
    traffic_df = log_health.compute_traffic_stats(
        log_df, start=F.lit(at(DAY - 150)), as_of=F.lit(at(DAY + 50))
    )
    assert collect_sorted_rows(traffic_df, "n_messages", "msgs_per_s") == [(1, 1 / 200)]


def twice(rows):
    """Duplicate each row to simulate a retry at a later offset or a second incident report."""
    id_column = "seq" if "seq" in rows[0] else "incident_id"
    return rows + [row | {id_column: row[id_column] + 2**55} for row in rows]


def backwards(rows):
    return [row | {"seq": -row["seq"]} for row in reversed(rows)]


def hours_later(rows):
    return [row | {"event_ts": row["event_ts"] + timedelta(hours=5)} for row in rows]


def raised(rows):
    return [
        row | {"value": None if row["value"] is None else row["value"] + 8}
        for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "table", "change", "affected"),
    [
        ("trailing_cpu_mean", "metric_samples", backwards, ["seq"]),
        ("time_weighted_usage", "metric_samples", twice, []),
        ("memory_leak_trend", "metric_samples", raised, ["avg_value"]),
        ("disk_full_forecast", "metric_samples", hours_later, []),
        ("fleet_utilisation", "metric_samples", twice, []),
        ("inventory_audit", "metric_samples", twice, []),
        ("reporting_coverage", "metric_samples", twice, []),
        ("lost_readings", "metric_samples", twice, []),
        ("alert_episodes", "alert_log", backwards, []),
        ("alert_precision", "incidents", twice, []),
        ("host_incident_time", "incidents", twice, ["n_incidents"]),
    ],
)
def test_result_is_invariant_under_input_transformation(
    spark, tables, awkward_rows, awkward_dir, name, table, change, affected
):
    for table_name, rows in awkward_rows.items():
        tables.fill(table_name, change(rows) if table_name == table else rows)
    before_df, after_df = (
        PLANS[name].run(spark, folder) for folder in (awkward_dir, tables.folder)
    )
    assert_same_rows(
        after_df.drop(*affected).toArrow(), before_df.drop(*affected).toArrow()
    )


@pytest.fixture
def run(spark, awkward_dir):
    """Return a function that runs a plan on the edge-case tables and collects the given columns."""
    return lambda name, *columns: collect_sorted_rows(
        PLANS[name].run(spark, awkward_dir), *columns
    )


def test_smoothed_load_is_independent_of_later_windows(
    spark, tables, awkward_rows, awkward_dir
):
    cutoff = at(93_200)
    samples = awkward_rows["metric_samples"]
    tables.fill("metric_samples", [row for row in samples if row["event_ts"] < cutoff])
    partial_df, full_df = (
        PLANS["smoothed_load"].run(spark, d) for d in (tables.folder, awkward_dir)
    )
    assert_same_rows(
        partial_df.toArrow(), full_df.filter(F.col("window_start") < cutoff).toArrow()
    )


def test_overload_spells_are_disjoint_and_non_adjacent(run):
    intervals = run("overload_spells", "host_id", "started_at", "ended_at")
    assert all(
        prev[0] != curr[0] or prev[2] < curr[1] for prev, curr in pairwise(intervals)
    )


def test_percentiles_are_monotonic_and_hourly_coverage_is_at_most_one_hour(run):
    assert all(
        p50 <= p95 <= p99
        for p50, p95, p99 in run("daily_percentiles", "p50", "p95", "p99")
    )
    assert max(run("time_weighted_usage", "covered_ms")) <= (HOUR * 1000,)


def test_heatmap_shares_sum_to_one(run):
    totals = Counter()
    for hour, resource, share in run(
        "usage_heatmap", "hour_start", "resource", "share"
    ):
        totals[hour, resource] += share
    assert list(totals.values()) == pytest.approx([1] * len(totals))


def test_alert_totals_match_source_count(spark, awkward_dir, run):
    totals = Counter(
        cooldown=sum(
            n_suppressed + 1 for (n_suppressed,) in run("alert_cooldown", "n_held")
        ),
        episodes=sum(n for (n,) in run("alert_episodes", "n_alerts")),
    )
    for level, n in run("daily_alert_report", "level", "n_alerts"):
        totals[level] += n
    n_alerts = labelled_alerts(read_table(spark, awkward_dir, "alert_log")).count()
    assert list(totals.values()) == [n_alerts] * 6
