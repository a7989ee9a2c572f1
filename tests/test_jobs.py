"""Test that batch jobs are idempotent and can be rerun after a failure at any write."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge import schemas
from fleetgauge.jobs import backfill, history, loading, publishing, readers
from fleetgauge.jobs.monitor import run_monitor
from fleetgauge.jobs.publishing import publish_alerts, publish_snapshots
from fleetgauge.jobs.retention import apply_retention
from fleetgauge.operators.records import parse_metrics
from fleetgauge.operators.rules import alerts_with_lineage
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.logs import WRITER_ID, read_log
from fleetgauge.sources.segments import read_files
from fleetgauge.sources.stored import StoredTable
from tests.support import (
    at,
    logged_events,
    metric,
    make_record,
    collect_sorted_rows,
    sample,
    make_snapshot,
    get_task_metrics,
)

HOUR = 3600
DAY = 24 * HOUR


@contextmanager
def dying_at(location, after=0):
    """Inject a write failure at ``location`` once ``after`` writes to it have succeeded."""
    original_publish = Folder.publish
    attempted_writes = []

    def publish_or_fail(folder, staged, name):
        if folder.location == location:
            attempted_writes.append(name)
            if len(attempted_writes) > after:
                raise RuntimeError("made-up crash")
        original_publish(folder, staged, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_loaders_quarantine_invalid_records(tables, out):
    log_df = tables.fill("metric_log", [metric("RAM", 1), make_record("made-up junk")])
    accepted_df, quarantined_df = loading.load_metrics(log_df, f"{out}/metrics")
    assert collect_sorted_rows(accepted_df, "value") == [(1.0,)]
    assert collect_sorted_rows(quarantined_df, "payload", "reason") == [
        ("made-up junk", "not_object")
    ]
    assert loading.load_alerts(log_df, f"{out}/alerts").quarantined.count() == 2

    snapshots_df = tables.fill(
        "host_snapshots", [make_snapshot(0), make_snapshot(1, cores=[])]
    )
    load_result = loading.load_snapshots(snapshots_df, f"{out}/snapshots")
    assert [collect_sorted_rows(df, "verdict") for df in load_result] == [
        [("ok",)],
        [("no_cores",)],
    ]


def test_backfill_rerun_overwrites_previous_output(tables, out):
    initial_rows = [sample("DISK", 99), sample("DISK", 98, DAY)]
    backfill.backfill_alerts(tables.fill("metric_samples", initial_rows), out)
    alerts_df = backfill.backfill_alerts(
        tables.fill("metric_samples", [sample("DISK", 97)]), out
    )
    assert collect_sorted_rows(alerts_df, "observed") == [(97.0,)]


@pytest.fixture
def aging_log(tables):
    times = [-DAY, HOUR - 1e-6, HOUR, DAY, 2 * DAY]
    return tables.fill(
        "metric_log", [metric("RAM", 1, t, seq=i) for i, t in enumerate(times)]
    )


def test_retention_removes_expired_records_from_storage(spark, aging_log, out):
    result = apply_retention(spark, out, as_of=at(DAY + HOUR), log=aging_log)

    arrow_tables = [
        pq.ParquetFile(file).read() for file in Path(out).rglob("*.parquet")
    ]
    seqs_on_disk = sorted(
        seq for table in arrow_tables for seq in table["seq"].to_pylist()
    )
    assert (
        seqs_on_disk
        == [seq for (seq,) in collect_sorted_rows(result.records, "seq")]
        == [2, 3, 4]
    )
    assert result.retired_folders == []
    assert aging_log.count() == 5


def test_retention_is_restartable_and_idempotent(spark, aging_log, out):
    with dying_at(out, after=1):
        apply_retention(spark, out, as_of=at(DAY + HOUR), log=aging_log)
    for _ in range(2):
        result = apply_retention(spark, out, as_of=at(DAY + HOUR), log=aging_log)
        assert collect_sorted_rows(result.records, "seq") == [(2,), (3,), (4,)]

    retained_df, retired_folders = apply_retention(
        spark, out, as_of=at(2 * DAY), keep=timedelta(hours=1)
    )
    assert collect_sorted_rows(retained_df, "seq") == [(4,)]
    assert retired_folders
    assert not any(
        folder in file
        for folder in retired_folders
        for file in retained_df.inputFiles()
    )


def test_subsequent_retention_lists_retired_folders_without_rewriting_files(
    spark, aging_log, out
):
    first_run = apply_retention(spark, out, as_of=at(0), log=aging_log)
    second_run = apply_retention(spark, out, as_of=at(DAY))
    assert (first_run.is_complete, second_run.is_complete) == (True, False)
    assert set(second_run.records.inputFiles()) < set(first_run.records.inputFiles())
    [manifest] = Path(out).glob("_retired-*")
    assert manifest.read_text().split() == second_run.retired_folders


def test_retention_ingests_new_records_without_restoring_expired_records(
    spark, tables, out
):
    rows = [metric("RAM", 1, t, seq=i) for i, t in enumerate([0, 2 * DAY, 2 * DAY, 1])]
    apply_retention(spark, out, at(2 * DAY), log=tables.fill("metric_log", rows[:2]))
    log_df = tables.fill("metric_log", rows)
    result = apply_retention(spark, out, at(2 * DAY), timedelta(days=9), log_df)
    assert collect_sorted_rows(result.records, "seq") == [(1,), (2,), (3,)]


def test_merge_is_restartable_idempotent_and_incremental(spark, tables, out):
    existing = [sample("RAM", 1), sample("RAM", 2), sample("RAM", 3, DAY)]
    incoming = [
        metric("RAM", 4),
        metric("RAM", 5),
        metric("DISK", 6),
        make_record("made-up junk"),
    ]
    history.init_readings_table(tables.fill("metric_samples", existing), out)

    def merge(rows):
        merged_df = history.merge_log(
            tables.fill("metric_log", rows), out, f"{out}-rejects"
        )
        return collect_sorted_rows(merged_df, "value", "origin")

    with dying_at(out):
        merge(incoming)
    assert (
        merge(incoming)
        == merge(incoming)
        == [(3.0, "kept"), (5.0, "updated"), (6.0, "inserted")]
    )
    assert merge([*incoming, metric("DISK", 7)])[-1] == (7.0, "inserted")
    assert collect_sorted_rows(
        StoredTable(spark, f"{out}-rejects").read(), "payload"
    ) == [("made-up junk",)]


def test_merge_scans_log_and_each_updated_partition_once(spark, tables, out, tmp_path):
    existing = [sample("RAM", 1, day * DAY + n) for day in range(3) for n in range(500)]
    incoming = [metric("RAM", 2, t) for t in (0, DAY, *range(3 * DAY, 3 * DAY + 500))]
    history.init_readings_table(tables.fill("metric_samples", existing), out)
    with logged_events(spark, tmp_path / "events") as events:
        merged_df = history.merge_log(
            tables.fill("metric_log", incoming), out, f"{out}-rejects"
        )

    origin_counts = dict(merged_df.groupBy("origin").count().collect())
    assert origin_counts == {"kept": 1_498, "updated": 2, "inserted": 500}
    assert sum(get_task_metrics(events, "Input Metrics", "Records Read")) < 1.05 * (
        1_000 + 502
    )


def test_merge_handles_duplicates_nulls_and_empty_log(tables, out):
    existing = [
        sample("RAM", 1),
        sample("RAM", 2, 1, unit=None),
        sample("RAM", 3, host=None),
    ]
    existing += [sample(None, 9), sample("DISK", None)]
    incoming = [metric("RAM", 4), metric("DISK", 5, host=None), metric("RAM", 6, DAY)]
    incoming += [
        metric("RAM", 9, event_ts=None),
        metric("RAM", 9, 2, seq=None),
        make_record(None),
    ]
    history.init_readings_table(tables.fill("metric_samples", existing * 2), out)

    def merge(rows):
        merged_df = history.merge_log(
            tables.fill("metric_log", rows), out, f"{out}-rejects"
        )
        return collect_sorted_rows(merged_df, "value", "origin")

    unchanged = [(2.0, "kept"), (3.0, "kept")]
    assert merge([]) == [(1.0, "kept"), *unchanged]
    assert merge(incoming * 2) == [
        *unchanged,
        (4.0, "updated"),
        (5.0, "inserted"),
        (6.0, "inserted"),
    ]


def test_hourly_refresh_does_not_double_count_records(tables, out):
    history.init_hourly_table(tables.fill("metric_samples", [sample("RAM", 10)]), out)
    tables.fill("metric_samples", [])
    incoming = [metric("RAM", 50, DAY), metric("RAM", 20)]

    def refresh(rows):
        hourly_df = history.refresh_hourly(tables.fill("metric_log", rows), out)
        return collect_sorted_rows(hourly_df, "avg_value", "n", "n_new")

    with dying_at(out):
        refresh(incoming)
    assert refresh(incoming) == refresh(incoming) == [(15.0, 2, 1), (50.0, 1, 1)]
    new_partition_record = metric("RAM", 30, part_id=1, seq=0)
    assert refresh([*incoming, new_partition_record]) == [(20.0, 3, 2), (50.0, 1, 1)]


def test_rollup_overwrites_matching_buckets_and_preserves_older_buckets(tables, out):
    history.roll_up(
        tables.fill("metric_samples", [sample("RAM", 1), sample("RAM", 2, DAY)]), out
    )
    second_day_df = tables.fill("metric_samples", [sample("RAM", 3, DAY)])
    rollup_df = history.roll_up(second_day_df, out)
    assert (
        collect_sorted_rows(rollup_df, "avg_value", "n")
        == [(1.0, 1)] * 3 + [(3.0, 1)] * 3
    )
    with pytest.raises(ValueError, match="divide"):
        history.roll_up(second_day_df, out, tiers_s=(40, 300))


def test_partial_day_input_preserves_existing_history(spark, tables, out):
    expired = [
        sample("RAM", 10),
        sample("RAM", 20, DAY - 9, host=2),
        sample("RAM", 30, DAY - 9),
    ]
    retained = [sample("RAM", 40, DAY - 5)]
    incoming = [sample("RAM", 50, DAY)]
    for rows in (expired + retained, retained + incoming):
        samples_df = tables.fill("metric_samples", rows)
        incremental_df = history.roll_up(samples_df, f"{out}/tiers")
        history.compress_history(samples_df, f"{out}/kept")

    full_refresh_df = history.roll_up(
        tables.fill("metric_samples", expired + retained + incoming), f"{out}/all"
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(full_refresh_df)
    compressed_df = StoredTable(spark, f"{out}/kept").read()
    assert [value for (value,) in collect_sorted_rows(compressed_df, "value")] == [
        10,
        20,
        30,
        40,
        50,
    ]


@pytest.mark.parametrize("task_snapshots", [10, 5_000])
def test_publish_snapshots_is_ordered_and_idempotent(
    spark, tables, out, monkeypatch, task_snapshots
):
    monkeypatch.setattr("fleetgauge.jobs.publishing.MIN_TASK_SNAPSHOTS", task_snapshots)
    for times in (range(59, -1, -1), range(60, 100), range(60)):
        tables.fill("host_snapshots", [make_snapshot(t, ram=float(t)) for t in times])
        publish_snapshots(spark, tables.path("host_snapshots"), out)

    published = collect_sorted_rows(
        parse_metrics(read_log(spark, out)), "seq", "key", "value"
    )
    assert [seq for seq, _, _ in published] == list(range(500))
    assert [value for _, key, value in published if key == "RAM"] == list(range(100))


def test_publish_snapshots_caps_task_size_for_hosts_with_many_cores(
    spark, tables, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "MAX_TASK_READINGS", 1_000)
    snapshots = [
        make_snapshot(t, cores=[50.0] * 97, ram=float(t)) for t in reversed(range(100))
    ]
    tables.fill(
        "host_snapshots", [*snapshots, make_snapshot(100, cores=None, ram=100.0)]
    )
    with logged_events(spark, tmp_path / "events") as events:
        publish_snapshots(spark, tables.path("host_snapshots"), out)
    assert max(get_task_metrics(events, "Output Metrics", "Records Written")) <= 1_000

    published = collect_sorted_rows(
        parse_metrics(read_log(spark, out)), "seq", "key", "value"
    )
    assert [seq for seq, _, _ in published] == list(range(10_003))
    assert [value for _, key, value in published if key == "RAM"] == list(range(101))


def test_publish_alerts_is_idempotent_and_rejects_streaming_logs(spark, tables, out):
    first = sample("DISK", 98)
    second = sample("DISK", 99)
    for row in (first, second, first):
        alerts_df = alerts_with_lineage(tables.fill("metric_samples", [row]))
        publish_alerts(alerts_df, out)
    published_df = read_log(spark, out, schemas.RAISED_ALERTS)
    assert collect_sorted_rows(published_df, "seq", "observed") == [(0, 98), (1, 99)]

    Folder(spark, out).write_text(WRITER_ID, "made up")
    with pytest.raises(ValueError, match="streaming job"):
        publish_alerts(alerts_df, out)


@pytest.mark.parametrize(
    ("reader", "first_delivery"),
    [(readers.ALERT_ENGINE, [5, 20]), (readers.DASHBOARD, [20])],
)
def test_reader_receives_each_record_exactly_once(
    spark, tables, out, reader, first_delivery
):
    commit = {
        "group_id": reader.group_id,
        "topic": reader.topic,
        "part_id": 0,
        "next_seq": 15,
    }
    commits_df = tables.fill("consumer_offsets", [commit | {"committed_at": at(0)}])
    partition_offsets = [(0, 10), (0, 20), (1, 5), (0, 30), (1, 6)]
    rows = [
        metric("RAM", 1, part_id=part_id, seq=seq) for part_id, seq in partition_offsets
    ]

    def deliver(n_records):
        log_df = tables.fill("metric_log", rows[:n_records])
        delivered_df = readers.deliver(
            log_df, commits_df, reader, out, f"{out}-positions"
        )
        return [seq for (seq,) in collect_sorted_rows(delivered_df, "seq")]

    with dying_at(f"{out}-positions"):
        deliver(3)
    assert [deliver(4), deliver(5), deliver(5)] == [first_delivery, [6, 30], []]
    assert read_files(spark, out, schemas.LOG).count() == len(first_delivery) + 2


def test_monitor_pipeline_recovers_from_failure_at_every_stage(spark, tables, out):
    tables.fill(
        "host_snapshots", [make_snapshot(0, cpu=99.0, cores=[99.0, 5.0], disk=96.0)] * 2
    )

    def run_pipeline():
        summary_df = run_monitor(
            spark, tables.path("host_snapshots"), out, source="lab"
        )
        return collect_sorted_rows(summary_df, "component_id", "source", "n_alerts")

    for stage in (
        "metric_log",
        "metrics",
        "alert_log",
        "archive/lines",
        "archive/set_aside",
    ):
        with dying_at(f"{out}/{stage}"):
            run_pipeline()
    expected = [("CPU_0", "lab", 1), ("CPU_TOTAL", "lab", 1), ("DISK", "lab", 2)]
    assert run_pipeline() == run_pipeline() == expected
    assert read_files(spark, f"{out}/metric_log", schemas.LOG).count() == 10

    tables.fill("host_snapshots", [make_snapshot(100, disk=97.0)])
    assert run_pipeline() == [*expected[:2], ("DISK", "lab", 3)]
