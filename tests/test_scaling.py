"""Scalability tests: pruned scans, bounded shuffles, no Cartesian joins and no task skew."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import series, snapshots
from fleetgauge.plans.catalog import all_plans
from fleetgauge.primitives import crowding, joins, scans
from tests.support import (
    alert,
    assert_same_rows,
    logged_events,
    metric,
    query,
    collect_sorted_rows,
    sample,
    session_settings,
    make_snapshot,
    get_task_metrics,
)

PLANS = all_plans()

# Expected (input scans, shuffles) for each core plan, after any small lookup is materialized.
BUDGETS = {
    "unpivot_snapshots": (1, 0),
    "parse_metrics_lenient": (1, 0),
    "add_static_field": (1, 0),
    "instant_alerts": (1, 0),
    "window_stats": (1, 1),
    "hourly_mean": (1, 1),
    "window_alerts": (1, 1),
    "configured_alerts": (1, 2),
    "recent_samples": (1, 1),
    "drop_late": (1, 0),
    "closed_windows": (1, 1),
    "replay_alerts": (2, 1),
    "grace_sweep": (1, 2),
}


@pytest.fixture
def physical_plan(spark, awkward_dir, capsys):
    def explain(name):
        result = PLANS[name].run(spark, awkward_dir)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (Scan parquet|\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", BUDGETS)
def test_core_plans_meet_scan_and_shuffle_budgets_without_python_udfs(
    physical_plan, name
):
    operators = extract_plan_operators(physical_plan(name))
    assert (operators.count("Scan parquet"), operators.count("Exchange")) == BUDGETS[
        name
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_rules_use_predicate_pushdown_and_column_pruning(physical_plan):
    plan = physical_plan("cpu_overload_alerts")
    assert "EqualTo(key,CPU_TOTAL)" in plan
    assert (
        "ReadSchema: struct<host_id:bigint,key:string,event_ts:timestamp,value:double>"
        in plan
    )
    assert "GreaterThan(value,95.0)" in physical_plan("instant_alerts")


def test_record_counts_prune_payload_column(physical_plan):
    assert "payload" not in physical_plan("log_health") + physical_plan("consumer_lag")


def test_payload_is_parsed_once_for_multiple_field_references(physical_plan):
    assert physical_plan("alert_episodes").count("from_json") == 1


def test_recent_samples_applies_group_limit_before_shuffle(physical_plan):
    operators = extract_plan_operators(physical_plan("recent_samples"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.fixture
def plain_session(spark):
    """Return a session without this package's settings, like one supplied by an application."""
    return spark.newSession()


@pytest.mark.parametrize(
    ("name", "n_writes"), [("monitor_end_to_end", 5), ("parse_metrics", 1)]
)
def test_records_are_written_without_sorting(
    plain_session, tables, tmp_path, name, n_writes
):
    tables.fill("host_snapshots", [make_snapshot(0, disk=99.0), make_snapshot(1)])
    tables.fill("metric_log", [metric("DISK", 99.0)])
    with logged_events(plain_session, tmp_path / "events") as events:
        result = PLANS[name].run(plain_session, tables.folder)
    assert collect_sorted_rows(result, "host_id", "component_id") == [(1, "DISK")]

    plans = [
        e["physicalPlanDescription"]
        for e in events
        if e["Event"].endswith("ExecutionStart")
    ]
    write_plans = [
        extract_plan_operators(plan) for plan in plans if "WriteFiles" in plan
    ]
    assert [operators.count("Sort") for operators in write_plans] == [0] * n_writes


def test_resampling_shuffles_samples_before_grid_expansion(spark, tables, tmp_path):
    event_times = [n * 47.5 for n in range(1_000)] + [
        -60,
        -0.001,
        3540,
        3599.999,
        3600,
        3600,
    ]
    tables.fill(
        "metric_samples", [sample("RAM", n / 11, t) for n, t in enumerate(event_times)]
    )
    plan = PLANS["resample_gauges"]
    with logged_events(spark, tmp_path / "events") as events:
        actual = plan.run(spark, tables.folder).toArrow()
    assert_same_rows(actual, query(plan.sql, tables.folder))
    shuffle_write_counts = get_task_metrics(
        events, "Shuffle Write Metrics", "Shuffle Records Written"
    )
    assert len(event_times) <= sum(shuffle_write_counts) < 1.1 * len(event_times)


def max_buffered_task_rows(events):
    """Return the largest input or shuffle-read row count among tasks that sorted or hashed."""
    tasks = [
        e for e in events if e.get("Task Metrics", {}).get("Peak Execution Memory")
    ]
    input_counts = get_task_metrics(tasks, "Input Metrics", "Records Read")
    shuffle_read_counts = get_task_metrics(
        tasks, "Shuffle Read Metrics", "Total Records Read"
    )
    return max(input_counts + shuffle_read_counts)


@pytest.mark.parametrize("n_resent", [0, 3_000])
@pytest.mark.parametrize("name", ["sample_quality", "recent_samples"])
def test_large_file_is_not_buffered_in_single_task(
    spark, tables, tmp_path, monkeypatch, name, n_resent
):
    monkeypatch.setattr(crowding, "MAX_PIECE_ROWS", 500)
    keys = ["RAM", "DISK", None]
    rows = [sample(keys[n % 3], n / 7, n, host=n % 50) for n in range(6_000)]
    tables.fill(
        "metric_samples", rows + [sample("RAM", n % 2) for n in range(n_resent)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = PLANS[name].run(spark, tables.folder)
        with logged_events(spark, tmp_path / "events") as events:
            actual = result.toArrow()
    assert_same_rows(actual, query(PLANS[name].sql, tables.folder))
    assert max_buffered_task_rows(events) <= 1_000


def test_chart_backlog_is_not_sorted_in_single_task(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(crowding, "MAX_PIECE_ROWS", 500)
    rows = [sample("RAM", n / 7, n, host=n % 100 if n % 3 else 0) for n in range(9_000)]
    tables.fill("metric_samples", rows)
    plan = PLANS["stream_recent_samples"]
    with logged_events(spark, tmp_path / "events") as events:
        charts = plan.run(spark, tables.folder)
    assert_same_rows(charts.toArrow(), query(plan.sql, tables.folder))
    assert (
        max_buffered_task_rows(
            [e for e in events if "sort time" in str(e.get("Task Info"))]
        )
        <= 1_000
    )


def test_alert_context_shuffles_samples_once(spark, tables, tmp_path):
    tables.fill("metric_samples", [sample("RAM", n / 31, n * 5) for n in range(3_000)])
    tables.fill("alert_log", [alert("RAM", "WARNING", n * 300) for n in range(50)])
    plan = PLANS["alert_context"]
    with logged_events(spark, tmp_path / "events") as events:
        actual = plan.run(spark, tables.folder).toArrow()
    assert_same_rows(actual, query(plan.sql, tables.folder))
    assert (
        sum(
            get_task_metrics(events, "Shuffle Write Metrics", "Shuffle Records Written")
        )
        < 4_000
    )


def test_sample_burst_before_alert_is_not_sorted_in_single_task(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(scans, "STRETCH_ROWS", 500)
    tables.fill("metric_samples", [sample("RAM", n / 61, n / 20) for n in range(6_000)])
    tables.fill(
        "alert_log", [alert("RAM", "WARNING", t, n) for t in (9, 299) for n in (1, 2)]
    )
    plan = PLANS["alert_context"]
    with (
        session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
        logged_events(spark, tmp_path / "events") as events,
    ):
        actual = plan.run(spark, tables.folder).toArrow()
    assert_same_rows(actual, query(plan.sql, tables.folder))
    assert (
        max(get_task_metrics(events, "Shuffle Read Metrics", "Total Records Read"))
        < 3_000
    )


def test_trailing_mean_uses_skew_join_for_hot_timestamp(spark, tables, capsys):
    rows = [sample("CPU_TOTAL", n / 7, n if n % 10 == 0 else 0) for n in range(20_000)]
    samples = tables.fill("metric_samples", rows).repartition(8, F.col("seq"))
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_settings):
        means = series.trailing_mean(samples)
        assert len(means.collect()) == len(rows)
        means.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "alert_context",
        "alert_cooldown",
        "closed_windows",
        "configured_alerts",
        "consumer_lag",
        "core_oscillations",
        "live_alert_feed",
        "live_dashboard",
        "merge_metric_history",
        "pivot_snapshots",
        "recent_alerts",
        "replay_alerts",
        "resample_gauges",
        "sample_quality",
        "snapshot_anomalies",
        "stream_alert_lifecycle",
        "stream_recent_samples",
        "time_weighted_usage",
    ],
)
def test_large_input_code_paths_match_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(crowding, "MAX_PIECE_ROWS", 5)
    monkeypatch.setattr(snapshots, "MAX_TICK_ROWS", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    actual = PLANS[name].run(spark, awkward_dir).toArrow()
    assert_same_rows(actual, query(PLANS[name].sql, awkward_dir))
