"""Streaming jobs across batches, restarts and crashes."""

import json
import time
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest

from fleetgauge import schemas
from fleetgauge.functions.times import HOUR_WINDOW
from fleetgauge.operators.records import parse_metrics, with_alert_fields
from fleetgauge.plans.catalog import all_plans
from fleetgauge.sources.segments import Segments, read_files
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.tables import read_table
from fleetgauge.streaming import intake, views, watchers, windows
from fleetgauge.streaming.archiver import run_archiver
from fleetgauge.streaming.engine import run_alert_engine
from fleetgauge.streaming.exact_engine import run_exact_engine
from fleetgauge.streaming.monitor import run_live_monitor
from fleetgauge.streaming.rule_reload import run_rule_engine
from fleetgauge.streaming.runner import STATE_SETTINGS, Pace
from fleetgauge.streaming.text_archive import run_text_archive
from tests.support import (
    alert,
    assert_same_rows,
    at,
    metric,
    query,
    make_record,
    collect_sorted_rows,
    rule,
    sample,
    make_snapshot,
)

BY_TIME = itemgetter("event_ts", "seq", "part_id")
BY_OFFSET = itemgetter("seq")
PROCESSING_TIME_TRIGGER = Pace(every="50 milliseconds")


def any_order(row):
    return row.get("seq", row.get("line_no")) * 7919 % 101


# The plan whose SQL states the result: its job, its input, and the order that the job may rely on.
JOBS = {
    "stream_publish_metrics": (
        intake.run_publisher,
        "host_snapshots",
        itemgetter("host_id"),
    ),
    "stream_log_health": (views.run_log_health, "metric_log", any_order),
    "stream_alerts": (run_alert_engine, "metric_log", BY_TIME),
    "stream_exact_alerts": (run_exact_engine, "metric_log", BY_OFFSET),
    "archive_alerts": (run_archiver, "alert_log", any_order),
    "stream_dedupe_metrics": (intake.run_dedupe, "metric_log", any_order),
    "stream_late_records": (intake.run_late_records, "metric_log", BY_OFFSET),
    "tail_archive": (intake.run_line_copy, "archive_lines", any_order),
    "stream_window_stats": (windows.run_window_stats, "metric_samples", BY_TIME),
    "stream_hourly_mean": (
        partial(windows.run_window_stats, window=HOUR_WINDOW),
        "metric_samples",
        BY_TIME,
    ),
    "stream_site_load": (windows.run_site_load, "metric_samples", BY_TIME),
    "stream_alert_evidence": (windows.run_alert_evidence, "metric_samples", BY_TIME),
    "stream_silence_alerts": (watchers.run_silence_alerts, "metric_log", BY_TIME),
    "stream_alert_lifecycle": (watchers.run_alert_lifecycle, "metric_samples", BY_TIME),
    "stream_rule_reload": (run_rule_engine, "metric_log", BY_TIME),
    "live_dashboard": (views.run_dashboard, "metric_log", any_order),
    "live_alert_feed": (views.run_alert_feed, "archive_lines", any_order),
    "stream_recent_samples": (views.run_charts, "metric_samples", any_order),
    "stream_live_summary": (views.run_summary, "metric_log", any_order),
    "stream_latest_state": (views.run_latest_state, "metric_log", any_order),
    "stream_rack_alerts": (views.run_rack_alerts, "alert_log", any_order),
}


@pytest.mark.parametrize("name", JOBS)
def test_batches_restarts_and_a_crash_change_nothing(
    spark, feed, awkward_rows, awkward_dir, name
):
    job, table, order = JOBS[name]
    if name in ("stream_site_load", "stream_rack_alerts"):
        job = partial(job, inventory=read_table(spark, awkward_dir, "host_inventory"))
    if name == "stream_rule_reload":
        job = partial(job, rules=f"{awkward_dir}/alert_rules.parquet")
    if name in ("stream_log_health", "stream_alert_evidence"):
        job = partial(job, alert_log=f"{awkward_dir}/alert_log.parquet")
    rows = sorted(awkward_rows[table], key=order)
    stream, third = feed(table), len(rows) // 3

    stream.step(job, *rows[:third])
    stream.step_and_crash(job, *rows[third : 2 * third])
    result = stream.step(job, *rows[2 * third :])

    expected = query(all_plans()[name].sql, awkward_dir)
    if name in ("stream_alerts", "stream_exact_alerts"):
        result = with_alert_fields(result)
    if name == "stream_publish_metrics":
        result = parse_metrics(result)
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)


def test_a_window_takes_stragglers_until_it_closes_and_is_emitted_once(feed):
    stream = feed("metric_samples")

    def step(*readings):
        rows = [sample("RAM", value, t) for t, value in readings]
        closed = stream.step(windows.run_window_stats, *rows)
        return collect_sorted_rows(closed, "window_start", "n", "sum_value")

    assert step((0, 90), (54.999, 10)) == []
    assert step((20, 90), (55, 10)) == [(at(0), 2, 180.0)]
    assert step((30, 0), (35, 0), (56, 0)) == [(at(0), 2, 180.0)]


@pytest.mark.parametrize(
    ("job", "table", "make", "mean"),
    [
        (windows.run_window_stats, "metric_samples", sample, "avg_value"),
        (run_alert_engine, "metric_log", metric, "observed"),
    ],
)
def test_a_window_is_closed_to_the_very_next_batch_of_a_backlog(
    feed, job, table, make, mean
):
    stream = feed(table)
    stream.add(make("CPU_TOTAL", 90, 0), make("CPU_TOTAL", 1, 55))
    stream.add(make("CPU_TOTAL", 100, 30))
    assert collect_sorted_rows(
        stream.step(job, pace=Pace(files_per_batch=1)), mean
    ) == [(90.0,)]


def test_a_crash_in_the_last_batch_still_closes_its_windows(feed):
    stream = feed("metric_samples")
    stream.step_and_crash(
        windows.run_window_stats, sample("RAM", 1), sample("RAM", 1, 55)
    )
    assert collect_sorted_rows(
        stream.step(windows.run_window_stats), "window_start"
    ) == [(at(0),)]


def test_the_engine_gives_each_window_its_own_grace_on_one_clock(spark, feed):
    stream = feed("metric_log")

    def step(*rows):
        return collect_sorted_rows(
            stream.step(run_alert_engine, *rows), "rule", "observed"
        )

    overload = ("cpu_overload", 93.0)
    leak = ("ram_hourly", 88.0)
    full = ("instant", 99.0)
    invalid_from_the_future = make_record("made-up junk", t=9999)
    assert (
        step(metric("RAM", 88), metric("CPU_TOTAL", 90, 3599), invalid_from_the_future)
        == []
    )
    # A key that no window rule watches still moves the clock.
    assert step(metric("DISK", 1, 3601)) == [leak]
    late_for_its_hour = metric("RAM", 99, 3599)
    in_time = metric("CPU_TOTAL", 96, 3598)
    unkeyed = metric("DISK", 1, 3615, key=None)
    assert step(late_for_its_hour, in_time, unkeyed) == [overload, full, leak]
    assert step(metric("CPU_TOTAL", 100, 3597), metric("DISK", 1, 9000)) == [
        overload,
        full,
        leak,
    ]

    rejects = read_files(
        spark, f"{stream.state}/rejects", "payload string, reason string"
    )
    assert collect_sorted_rows(rejects) == [("made-up junk", "not_object")]


@pytest.mark.parametrize("batch_size", [2, 8])
def test_the_exact_engine_keeps_a_clock_per_partition_whatever_the_batches(
    feed, batch_size
):
    stream = feed("metric_log")
    arrivals = [
        metric("CPU_TOTAL", 90, 0),
        metric("DISK", 1, 9000, part_id=1),
        make_record("made-up junk", t=9000),
        metric("DISK", 1, 54.999),
        metric("CPU_TOTAL", 96, 20),
        metric("DISK", 1, 55),
        metric("CPU_TOTAL", 0, 30),
        metric("DISK", 99, 1),
    ]
    for start in range(0, len(arrivals), batch_size):
        stream.add(*arrivals[start : start + batch_size])
    alerts = stream.step(run_exact_engine, pace=Pace(files_per_batch=1))
    assert collect_sorted_rows(alerts, "rule", "observed") == [
        ("cpu_overload", 93.0),
        ("instant", 99.0),
    ]


def test_the_engine_publishes_four_fields_under_the_record_key(feed):
    alerts = feed("metric_log").step(run_alert_engine, metric("DISK", 96, key="other"))
    [(topic, key, payload)] = collect_sorted_rows(alerts, "topic", "key", "payload")
    fields = json.loads(payload)
    assert (topic, key) == (schemas.ALERT_TOPIC, "other")
    assert fields.pop("timestamp") > at(0).timestamp() * 1000
    message = "DISK is nearly full: 96.0% in use"
    assert fields == {
        "component_id": "DISK",
        "severity": "CRITICAL",
        "message": message,
    }


def test_dedupe_keeps_a_record_from_a_clock_that_was_never_set(feed):
    at_the_epoch = [make_record("made up", t=-at(0).timestamp()) for _ in range(2)]
    clean = feed("metric_log").step(intake.run_dedupe, *at_the_epoch)
    assert collect_sorted_rows(clean, "payload") == [("made up",)]


def test_dedupe_has_no_horizon(feed):
    stream, nine_days = feed("metric_log"), 9 * 86_400
    stream.step(intake.run_dedupe, make_record("old"), make_record("new", t=nine_days))
    clean = stream.step(
        intake.run_dedupe, make_record("old"), make_record("late"), make_record("late")
    )
    assert collect_sorted_rows(clean, "payload") == [("late",), ("new",), ("old",)]


def test_jobs_follow_the_clean_log_as_if_nothing_had_been_retried(
    spark, feed, tmp_path
):
    readings = [
        ("RAM", 90, 0),
        ("CPU_TOTAL", 99, 1),
        ("CPU_TOTAL", 80, 2),
        ("RAM", 10, 60),
    ]
    stream = feed("metric_log")
    stream.step(
        intake.run_dedupe, *(metric(*readings[n]) for n in (0, 1, 2, 2, 2, 3, 0))
    )

    def after_dedupe(job):
        folder = tmp_path / job.__name__
        return job(spark, stream.output, f"{folder}/out", f"{folder}/state").result()

    for engine in (run_alert_engine, run_exact_engine):
        assert collect_sorted_rows(after_dedupe(engine), "rule", "observed") == [
            ("cpu_overload", 89.5)
        ]
    assert collect_sorted_rows(
        after_dedupe(views.run_dashboard), "n_messages", "ram"
    ) == [(4, 10.0)]


def test_a_snapshot_in_milliseconds_costs_no_other_host_an_alert(spark, feed, tmp_path):
    stream = feed("host_snapshots")
    broken = make_snapshot(0, host=2, timestamp=at(0).timestamp() * 1000)
    for rows in (
        [make_snapshot(0), broken],
        [broken],
        [make_snapshot(40, cpu=99.0), make_snapshot(100)],
    ):
        stream.step(intake.run_publisher, *rows)
        engine = run_alert_engine(
            spark, stream.output, f"{tmp_path}/out", f"{tmp_path}/state"
        )
    assert collect_sorted_rows(engine.result(), "host_id", "rule") == [
        (1, "cpu_overload")
    ]


@pytest.mark.parametrize(
    ("job", "table", "make", "column", "seconds"),
    [
        (
            windows.run_window_stats,
            "metric_samples",
            sample,
            "window_start",
            [-800, -400, 0],
        ),
        (run_alert_engine, "metric_log", metric, "event_ts", [-760, -360, 40]),
        (
            watchers.run_silence_alerts,
            "metric_log",
            metric,
            "alert_ts",
            [-500, -100, 300],
        ),
    ],
)
def test_records_from_before_1970_count(feed, job, table, make, column, seconds):
    epoch = -at(0).timestamp()
    found = feed(table).step(
        job, *(make("CPU_TOTAL", 99, epoch + t) for t in (-800, -400, 0, 400))
    )
    assert collect_sorted_rows(found, column) == [(at(epoch + t),) for t in seconds]


def test_samples_of_one_instant_may_come_in_any_order_across_batches(spark, feed):
    stream = feed("metric_samples")
    job = watchers.run_alert_lifecycle
    high, low = sample("RAM", 99), sample("RAM", 10)
    assert stream.step(job, low).isEmpty()
    expected = [(1, "firing"), (1, "resolved")]
    assert (
        collect_sorted_rows(stream.step(job, high), "episode", "transition") == expected
    )
    assert (
        collect_sorted_rows(
            stream.step(job, sample("RAM", 10, 1)), "episode", "transition"
        )
        == expected
    )
    written = read_files(spark, stream.output, "episode bigint, transition string")
    assert collect_sorted_rows(written) == expected


def test_silence_is_noticed_without_the_host_coming_back(feed):
    stream = feed("metric_log")

    def step(*signs_of_life):
        rows = [make_record(None, None, t, host) for host, t in signs_of_life]
        return collect_sorted_rows(stream.step(watchers.run_silence_alerts, *rows))

    assert step((1, 0), (2, 300)) == []
    assert step((1, 300), (2, 600)) == []
    assert step((2, 600.001)) == [(1, at(300), at(600))]


def test_evidence_waits_for_the_slower_stream(feed):
    samples = feed("metric_samples")
    alerts = feed("alert_log")
    run = samples.start(
        windows.run_alert_evidence,
        pace=PROCESSING_TIME_TRIGGER,
        alert_log=alerts.source,
    )

    def step(stream, *rows):
        stream.add(*rows)
        run.query.processAllAvailable()
        return collect_sorted_rows(run.result(), "n_alerts", "n_samples", "avg_value")

    try:
        assert (
            step(samples, sample("RAM", 96), sample("RAM", 98), sample("RAM", 1, 9000))
            == []
        )
        assert (
            step(alerts, alert("RAM", "CRITICAL", 5), alert("RAM", "CRITICAL", 54))
            == []
        )
        closing = [alert("RAM", "CRITICAL", 6), alert("DISK", "CRITICAL", 55)]
        assert step(alerts, *closing) == [(2, 2, 97.0)]
    finally:
        run.query.stop()


@pytest.mark.parametrize("samples_ahead", [True, False])
def test_evidence_keeps_the_clock_of_the_faster_stream_across_a_restart(
    feed, samples_ahead
):
    samples = feed("metric_samples")
    alerts = feed("alert_log")
    job = partial(windows.run_alert_evidence, alert_log=alerts.source)
    samples.add(sample("RAM", 96))
    alerts.add(alert("RAM", "CRITICAL", 5))
    closing = [
        (alerts, alert("DISK", "CRITICAL", 55)),
        (samples, sample("DISK", 1, 55)),
    ]
    found = []
    for stream, row in reversed(closing) if samples_ahead else closing:
        stream.add(row)
        found.append(
            collect_sorted_rows(samples.step(job), "n_alerts", "n_samples", "avg_value")
        )
    assert found == [[], [(1, 1, 96.0)]]


@pytest.mark.parametrize(
    ("before_s", "after_s", "judged"),
    [
        (3600, 1800, [(0, 3), (1800, 1), (3600, 1)]),
        (1800, 3600, [(0, 2), (1800, 1), (3600, 1)]),
    ],
)
def test_a_change_of_length_leaves_no_time_unjudged(
    feed, tables, before_s, after_s, judged
):
    stream = feed("metric_log")
    job = partial(run_rule_engine, rules=tables.path("alert_rules"))
    tables.fill("alert_rules", [rule(1, "RAM", "mean", 90.0, before_s)])
    stream.step(job, metric("RAM", 99, 600))
    tables.fill("alert_rules", [rule(1, "RAM", "mean", 90.0, after_s)])
    stream.step(job, metric("RAM", 99, 700), metric("RAM", 99, 2000))
    alerts = stream.step(job, metric("RAM", 99, 4000), metric("DISK", 1, 9000))
    assert collect_sorted_rows(alerts, "window_start", "n") == [
        (at(t), n) for t, n in judged
    ]


def test_rule_edits_reach_the_open_windows_of_a_running_engine(
    spark, feed, tables, tmp_path
):
    stream = feed("metric_log")
    location = str(tmp_path / "rules")
    rule_table = StoredTable(spark, location)
    at_first = [rule(1, "RAM", "mean", 99.0), rule(2, "RAM", "max", 0.0)]
    rule_table.replace(tables.fill("alert_rules", at_first))
    run = stream.start(run_rule_engine, pace=PROCESSING_TIME_TRIGGER, rules=location)
    try:
        stream.add(metric("RAM", 60, 1), metric("DISK", 70, 2))
        run.query.processAllAvailable()
        lowered = rule(1, "RAM", "mean", 50.0)
        added = rule(3, "DISK", "max", 50.0)
        new_length = rule(4, "RAM", "min", 0.0, window_s=60)
        rule_table.replace(tables.fill("alert_rules", [lowered, added, new_length]))
        stream.add(metric("RAM", 80, 3), metric("RAM", 10, 61), metric("SWAP", 1, 500))
        run.query.processAllAvailable()
    finally:
        run.query.stop()
    assert collect_sorted_rows(
        run.result(), "rule_id", "window_start", "n", "observed"
    ) == [
        (1, at(0), 2, 70.0),
        (3, at(0), 1, 70.0),
        (4, at(60), 1, 10.0),
    ]


def test_a_dashboard_from_the_end_keeps_its_start_across_restarts(feed):
    stream = feed("metric_log")
    job = partial(views.run_dashboard, from_end=True)
    assert stream.step(job, metric("DISK", 1)).isEmpty()
    view = stream.step(job, metric("RAM", 70, 4), metric("RAM", 60, 0))
    assert collect_sorted_rows(view) == [(1, 2, 0.5, 60.0, 0.0, [])]


def test_a_missing_archive_gives_an_empty_feed(spark, tmp_path):
    run = views.run_alert_feed(
        spark, *(f"{tmp_path}/{name}" for name in ("none", "out", "state"))
    )
    assert run.result().columns == ["file_id", "pos", "line_no", "host_id", "line"]
    assert run.result().isEmpty()


def test_a_view_writes_what_its_batch_holds_and_folds_its_layers(
    spark, feed, monkeypatch
):
    monkeypatch.setattr("fleetgauge.streaming.runner.FOLD_SPANS", (3, 9))
    stream, layers = feed("metric_log"), []
    run = stream.start(views.run_summary, pace=PROCESSING_TIME_TRIGGER)
    try:
        for number in range(9):
            stream.add(
                *(
                    metric("RAM", number, host=host)
                    for host in range(2 if number else 500)
                )
            )
            run.query.processAllAvailable()
            stored = StoredTable(spark, stream.output).read()
            layers.append(dict(collect_sorted_rows(stored.groupBy("layer").count())))
    finally:
        run.stop()
    assert (layers[1], layers[6], layers[8]) == (
        {0: 500, 1: 2},
        {2: 500, 5: 2, 6: 2},
        {8: 500},
    )
    assert collect_sorted_rows(
        run.result().filter("host_id in (1, 2)"), "value", "n"
    ) == [(0, 1), (8, 9)]


@pytest.mark.parametrize("job", [intake.run_line_copy, run_text_archive])
def test_a_missing_archive_has_no_lines(spark, tmp_path, job):
    run = job(spark, *(f"{tmp_path}/{name}" for name in ("none", "out", "state")))
    assert run.result().isEmpty()


@pytest.mark.parametrize("chunk_bytes", [3, 2**20])
def test_text_files_are_followed_wherever_the_appends_fall(
    feed, monkeypatch, chunk_bytes
):
    monkeypatch.setattr("fleetgauge.sources.text_files.CHUNK_BYTES", chunk_bytes)
    stream = feed("archive_lines")
    text = " one\r\n\n\u3000\ntwö\rtwö\t\nunended".encode()

    def append(name, data):
        with Path(stream.source, name).open("ab") as file:
            file.write(data)

    append("7.log", text[:5])
    assert collect_sorted_rows(stream.step(run_text_archive), "line") == [("one",)]
    append("7.log", text[5:19])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        # A made-up crash between saving the positions and storing the lines.
        patch.setattr(Segments, "append", lambda *_: 1 / 0)
        stream.step(run_text_archive)
    append("7.log", text[19:])
    append("8.log", b"new\n")
    expected = [(7, 0, "one"), (7, 11, "twö"), (7, 16, "twö"), (8, 0, "new")]
    assert (
        collect_sorted_rows(
            stream.step(run_text_archive), "file_id", "start_byte", "line"
        )
        == expected
    )

    Path(stream.source, "8.log").write_bytes(b"OLD\nmore\n")
    found = collect_sorted_rows(
        stream.step(run_text_archive), "file_id", "start_byte", "line"
    )
    assert found == [*expected, (8, 4, "more")]


def test_a_running_follower_picks_up_a_new_text_file(feed):
    stream = feed("archive_lines")
    run = stream.start(run_text_archive, pace=PROCESSING_TIME_TRIGGER)
    deadline = time.monotonic() + 120
    try:
        Path(stream.source, "host_id=4").mkdir()
        Path(stream.source, "host_id=4", "old alerts.log").write_text("made up\n")
        while (
            run.result().isEmpty()
            and run.query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        run.stop()
    assert collect_sorted_rows(run.result(), "host_id", "line") == [(4, "made up")]


def test_the_archiver_keeps_one_line_per_id_with_the_chosen_fields(
    spark, feed, monkeypatch
):
    monkeypatch.setitem(schemas.TABLES, "alert_log", schemas.IDENTIFIED_LOG)
    stream = feed("alert_log")
    job = partial(run_archiver, add={"site": "lab"}, drop=["message"], may_resend=True)

    def sent(*ids):
        return [alert("RAM", "CRITICAL", alert_id=alert_id) for alert_id in ids]

    stream.step(job, *sent("a", "a", None))
    stream.step_and_crash(job, *sent("a", "b"))
    archived = stream.step(job, *sent("b", "c", None))
    assert collect_sorted_rows(archived, "alert_id") == [
        (None,),
        (None,),
        ("a",),
        ("b",),
        ("c",),
    ]
    line = (
        read_files(spark, f"{stream.output}/lines", "line string", "text").first().line
    )
    assert list(json.loads(line)["alert"]) == [
        "timestamp",
        "component_id",
        "severity",
        "site",
    ]


def test_the_archiver_sets_aside_what_is_not_an_object(spark, feed):
    stream = feed("alert_log")
    archived = stream.step(
        run_archiver,
        make_record("{}"),
        make_record("[]"),
        make_record(None),
        label="lab",
    )
    assert collect_sorted_rows(archived, "component_id", "source") == [(None, "lab")]
    set_aside = read_files(spark, f"{stream.output}/set_aside", "payload string")
    assert collect_sorted_rows(set_aside) == [(None,), ("[]",)]


def test_running_jobs_feed_each_other_from_snapshot_to_panels(feed):
    stream = feed("host_snapshots")
    runs = stream.start(run_live_monitor, pace=PROCESSING_TIME_TRIGGER)
    try:
        for t, disk in enumerate([96.0, 97.0]):
            stream.add(make_snapshot(t, cpu=float(t), disk=disk))
            for run in runs.values():
                run.query.processAllAvailable()
    finally:
        for run in runs.values():
            run.stop()
    shown = [
        json.loads(line)["alert"]
        for _, line in collect_sorted_rows(runs["feed"].result(), "pos", "line")
    ]
    assert [entry["message"] for entry in shown] == [
        "DISK is nearly full: 97.0% in use",
        "DISK is nearly full: 96.0% in use",
    ]
    assert collect_sorted_rows(runs["dashboard"].result(), "disk", "cpu_history") == [
        (97.0, [0.0, 1.0])
    ]
    assert collect_sorted_rows(runs["health"].result(), "topic", "n_messages") == [
        (schemas.ALERT_TOPIC, 2),
        (schemas.METRIC_TOPIC, 10),
    ]


def test_a_backlog_reaches_the_panels_in_the_order_of_sampling(feed):
    stream = feed("host_snapshots")
    for part in range(3):
        ticks = [
            make_snapshot(t, cpu=float(t), disk=96 + t / 100)
            for t in range(part, 90, 3)
        ]
        stream.add(*reversed(ticks))
    runs = stream.start(run_live_monitor)

    assert collect_sorted_rows(runs["dashboard"].result(), "cpu_history") == [
        (list(range(30, 90)),)
    ]
    [(newest,)] = collect_sorted_rows(runs["feed"].result().filter("pos = 1"), "line")
    assert "96.89%" in newest


@pytest.mark.parametrize("job", [intake.run_log_copy, views.run_summary])
def test_an_output_refuses_a_job_that_has_lost_its_state(feed, job):
    stream = feed("metric_log")
    stream.step(job, metric("RAM", 1))
    stream.state += "-new"
    with pytest.raises(ValueError, match="other state"):
        stream.step(job, metric("RAM", 2))


def test_a_job_leaves_the_session_settings_alone(spark, feed):
    feed("metric_log").step(intake.run_log_copy, metric("RAM", 1))
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )
