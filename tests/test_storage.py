"""Tests that table and log writes are atomic and never delete other writers' files."""

import os
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.operators.records import parse_alert_id, encode_alerts
from fleetgauge.operators.rules import alerts_with_lineage
from fleetgauge.sources import kafka, workspace
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.logs import (
    append_records,
    is_after_offsets,
    get_latest_offsets,
    read_log,
)
from fleetgauge.sources.segments import Segments
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.text_files import read_numbered_lines
from tests.support import at, metric, collect_sorted_rows, sample, session_settings


def ids(df):
    return [row[0] for row in collect_sorted_rows(df, "id")]


def make_failing_dataframe(spark):
    """Return a DataFrame whose last task fails when evaluated."""
    id_or_error = F.when(F.col("id") < 29, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(30, numPartitions=3).select(id_or_error.alias("id"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(
        spark, str(tmp_path / "table"), F.floor(F.col("id") / 10)
    )


def test_only_affected_partitions_are_rewritten(spark, open_table):
    table = open_table()
    table.replace(spark.range(5, 25, 5))
    unaffected_files = table.read([0, 2]).inputFiles()

    table.upsert(spark.range(14, 16), merge=lambda df: df.distinct())
    assert ids(table.read()) == [5, 10, 14, 15, 20]
    assert sorted(table.read([0, 2]).inputFiles()) == sorted(unaffected_files)

    assert table.replace_partitions(spark.range(11, 12), emptied=[0]) == [1]
    assert ids(open_table().read()) == [11, 20]


def test_upsert_merges_only_changed_rows_in_partitions_with_few_updates(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr("fleetgauge.primitives.joins.BROADCAST_BYTES", 40)
    table, merged_ids = open_table(), set()
    table.replace(spark.range(0, 20, 2))

    def merge(df):
        merged_ids.update(ids(df))
        return df.distinct()

    table.upsert(spark.range(3, 5).union(spark.range(16, 22)), merge, keys=["id"])
    assert ids(table.read()) == [0, 2, 3, 4, 6, 8, 10, 12, 14, *range(16, 22)]
    assert merged_ids == {3, 4, 10, 12, 14, *range(16, 20)}


def test_upsert_is_atomic_and_cleans_up_staged_rows(spark, open_table):
    table = open_table()
    changes = spark.range(8, 12).union(spark.range(8, 9))
    table.replace(spark.range(0, 10, 2))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(changes, lambda df: make_failing_dataframe(spark), keys=["id"])
    assert ids(table.read()) == [0, 2, 4, 6, 8]

    assert table.upsert(changes, lambda df: df, keys=["id"]) == [0, 1]
    assert ids(table.read()) == [0, 2, 4, 6, 8, 8, 8, 9, 10, 11]
    data_dir = Path(table.location, Path(table.read().inputFiles()[0]).parts[-3])
    assert sorted(folder.name for folder in data_dir.glob("_part=*")) == [
        "_part=0",
        "_part=1",
    ]


def test_failed_write_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.replace(spark.range(3), progress={"batch": 0})
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_dataframe(spark), progress={"batch": 1})
    assert (ids(table.read()), table.progress()) == ([0, 1, 2], {"batch": 0})


def test_empty_overwrite_preserves_schema(spark, open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().replace(spark.range(3))
    open_table().replace(spark.range(0))
    assert ids(open_table().read()) == []


def test_writer_deletes_own_old_versions_and_reports_those_of_other_writers(
    spark, open_table
):
    open_table().replace(spark.range(1))
    previous_run_df = open_table().read()
    table, version_paths = open_table(), []
    for n in (2, 3, 4):
        table.replace(spark.range(n))
        version_paths.append(Path(table.read().inputFiles()[0].removeprefix("file://")))

    assert [path.exists() for path in version_paths] == [False, True, True]
    [unreferenced_dir] = table.vacuum()
    assert [path.exists() for path in version_paths] == [False, False, True]
    assert unreferenced_dir in previous_run_df.inputFiles()[0]
    assert ids(previous_run_df) == [0]


def test_folder_rejects_deleting_or_overwriting_unowned_paths(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    for name in ("precious", "", f"{folder.fresh_name('own-')}/../precious"):
        with pytest.raises(PermissionError):
            folder.discard(name)
    with pytest.raises(OSError, match="could not publish"):
        folder.write_text("precious", "lost")
    assert folder.read_text("precious") == "kept"


def test_segment_append_is_atomic_and_idempotent(spark, tmp_path):
    segments = Segments(spark, str(tmp_path / "segments"))
    assert (segments.last(), ids(segments.read("id long"))) == (None, [])
    segments.append(spark.range(2), 0)
    segments.append(spark.range(9), 0)
    with pytest.raises(Exception, match="made-up failure"):
        segments.append(make_failing_dataframe(spark), 1)
    segments.append(spark.range(2, 3), 1)
    assert (segments.last(), ids(segments.read("id long"))) == (1, [0, 1, 2])


def test_offsets_increase_across_batches(spark, tables, tmp_path):
    location = str(tmp_path / "log")
    records = tables.fill("metric_log", [metric("RAM", n) for n in range(6)]).drop(
        "seq"
    )
    for batch_id, batch_size in [(0, 6), (0, 6), (1, 0), (2, 6), (1, 6)]:
        batch_df = (
            records.limit(batch_size)
            .repartition(3)
            .withColumn("host_id", F.lit(batch_id).cast("long"))
        )
        append_records(batch_df, location, batch_id)

    written_rows = collect_sorted_rows(read_log(spark, location), "seq", "host_id")
    assert [batch_id for _, batch_id in written_rows] == [0] * 6 + [2] * 6
    assert [seq for seq, _ in written_rows] == list(range(12))


def test_filters_records_after_partition_offsets(tables):
    rows = [metric("RAM", 1, part_id=p, seq=s) for p in (0, 1, 2) for s in (3, 2**40)]
    log = tables.fill("metric_log", rows)
    assert get_latest_offsets(log) == {"0": 2**40, "1": 2**40, "2": 2**40}
    unread_df = log.filter(is_after_offsets({"0": 3, "1": 2**40}))
    assert collect_sorted_rows(unread_df, "part_id", "seq") == [
        (0, 2**40),
        (2, 3),
        (2, 2**40),
    ]


def test_scratch_paths_use_cluster_checkpoint_dir():
    def make_fake_session(master, settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        context.setCheckpointDir = lambda _: None
        return SimpleNamespace(sparkContext=context, conf=settings)

    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_scratch_path(configured_session, "job").startswith(
        "hdfs:///shared/fleetgauge/job-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.new_scratch_path(make_fake_session(master, {}), "job")


def test_parses_kafka_uris():
    topic = kafka.Topic.at("kafka://one.invalid:9092,two.invalid:9092/system_metrics")
    assert topic == kafka.Topic("one.invalid:9092,two.invalid:9092", "system_metrics")
    options = topic.read_options(cores=400, from_end=True)
    assert (options["startingOffsets"], options["minPartitions"]) == ("latest", "400")
    assert kafka.Topic.at(os.getcwd()) is None
    with pytest.raises(ValueError, match="BROKERS/TOPIC"):
        kafka.Topic.at("kafka://one.invalid:9092")


def test_records_round_trip_through_kafka_message_format(tables):
    log = tables.fill(
        "metric_log", [metric("負荷", 1, host=7), metric(None, 1, payload=None)]
    )
    broker_columns = {
        "topic": F.lit(schemas.METRIC_TOPIC),
        "partition": F.lit(0),
        "offset": F.lit(5).cast("long"),
        "timestamp": F.lit(at(9)),
    }
    messages = kafka.to_messages(log).withColumns(broker_columns)

    decoded_df = kafka.from_messages(messages)
    assert decoded_df.dtypes == log.dtypes
    assert collect_sorted_rows(decoded_df.drop("seq")) == collect_sorted_rows(
        log.drop("seq")
    )
    headerless_messages = messages.withColumn(
        "headers", F.lit(None).cast(messages.schema["headers"].dataType)
    )
    defaults = collect_sorted_rows(
        kafka.from_messages(headerless_messages), "host_id", "event_ts"
    )
    assert defaults == [(schemas.DEFAULT_HOST_ID, at(9))] * 2


def test_alert_id_header_is_stable_across_resends_and_unique_per_occurrence(tables):
    samples = [
        sample("DISK", 99),
        sample("DISK", 99),
        sample("CPU_0", 5),
        sample("CPU_0", 99),
    ]
    alerts = alerts_with_lineage(tables.fill("metric_samples", samples))
    broker_columns = dict.fromkeys(
        ["topic", "partition", "offset", "timestamp"], F.lit(None)
    )

    def round_trip_alerts(send_time_s):
        messages = kafka.to_messages(encode_alerts(alerts, F.lit(at(send_time_s))))
        return kafka.from_messages(
            messages.withColumns(broker_columns), schemas.IDENTIFIED_LOG
        )

    assert collect_sorted_rows(round_trip_alerts(1), "payload") != collect_sorted_rows(
        round_trip_alerts(2), "payload"
    )
    assert collect_sorted_rows(round_trip_alerts(1), "alert_id") == collect_sorted_rows(
        round_trip_alerts(2), "alert_id"
    )
    assert collect_sorted_rows(
        round_trip_alerts(1).withColumns(parse_alert_id()), "rule", "event_ts", "seq"
    ) == [
        ("core_flapping", at(40), None),
        *[("instant", at(0), row["seq"]) for row in samples[:2]],
    ]


def test_text_lines_are_numbered_in_order_across_file_splits(
    spark, tmp_path, small_pieces
):
    long_file_lines = [f"made-up line {n} é" if n % 7 else "" for n in range(1, 500)]
    files = {
        "host_id=7/a.log": long_file_lines,
        "host_id=7/b.log": ["x"],
        "c.log": [" y\t", "z"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    rows_by_file = [
        [row[1:] for row in rows] for _, rows in groupby(actual, key=itemgetter(0))
    ]
    hosts = [7, 7, schemas.DEFAULT_HOST_ID]
    assert sorted(rows_by_file) == sorted(
        [(line_no, host, line) for line_no, line in enumerate(lines, start=1)]
        for host, lines in zip(hosts, files.values())
    )
