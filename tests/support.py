"""Helpers for building small test inputs and comparing results. All rows built here are synthetic."""

import json
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.sources.tables import read_table, table_path

# Use midnight so that windows of every size align with the start time.
START = datetime(2024, 1, 1, tzinfo=UTC)

_UTC_MICROS = pa.timestamp("us", "UTC")
_offsets = count(1)


def at(seconds):
    return START + timedelta(seconds=seconds)


def sample(key, value, t=0, host=1, **others):
    """Build a typed metric sample. Offsets increase in row creation order."""
    row = {
        "host_id": host,
        "part_id": 0,
        "seq": next(_offsets),
        "key": key,
        "event_ts": at(t),
    }
    fields = {
        "timestamp": at(t).timestamp(),
        "component_id": key,
        "value": value,
        "unit": "%",
    }
    return row | fields | others


def make_record(payload, key="RAM", t=0, host=1, **others):
    """Build a raw log record."""
    row = {
        "host_id": host,
        "topic": schemas.METRIC_TOPIC,
        "part_id": 0,
        "seq": next(_offsets),
    }
    return row | {"key": key, "event_ts": at(t), "payload": payload} | others


def metric(component, value, t=0, host=1, **others):
    """Build a well-formed metric record."""
    fields = {"timestamp": at(t).timestamp(), "component_id": component, "value": value}
    return make_record(json.dumps(fields | {"unit": "%"}), component, t, host) | others


def alert(component, severity, t=0, host=1, message="made up", **others):
    """Build a well-formed alert record."""
    fields = {"timestamp": int(at(t).timestamp() * 1000), "component_id": component}
    fields |= {"severity": severity, "message": message}
    payload = json.dumps(fields, separators=(",", ":"))
    return make_record(payload, component, t, host, topic=schemas.ALERT_TOPIC) | others


def make_incident(start, end, host=1, kind="overload"):
    row = {"incident_id": next(_offsets), "host_id": host, "kind": kind}
    return row | {"started_at": at(start), "ended_at": None if end is None else at(end)}


def make_snapshot(
    t, cpu=50.0, cores=(50.0, 50.0), ram=60.0, disk=70.0, host=1, **others
):
    row = {
        "host_id": host,
        "timestamp": at(t).timestamp(),
        "cpu_total": cpu,
        "cpu_cores": cores,
    }
    return row | {"ram": ram, "disk": disk} | others


def rule(rule_id, key_pattern, statistic, threshold, window_s=40, **others):
    row = {
        "rule_id": rule_id,
        "rule_name": f"rule {rule_id}",
        "key_pattern": key_pattern,
    }
    row |= {"is_prefix": False, "window_s": window_s, "statistic": statistic}
    return (
        row | {"threshold": threshold, "severity": "WARNING", "enabled": True} | others
    )


def write_rows(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[table]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


class TableFixture:
    """A data directory of initially empty tables for a test to populate."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        for name in schemas.TABLES:
            write_rows(self.path(name), name, [])

    def path(self, name):
        return table_path(self.folder, name)

    def fill(self, name, rows):
        write_rows(self.path(name), name, rows)
        return read_table(self.spark, self.folder, name)


class StreamFixture:
    """A folder that grows file by file, with the locations for one streaming job."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.table = table
        self.source, self.output, self.state = (
            f"{folder}/{n}" for n in ("in", "out", "state")
        )
        os.makedirs(self.source)

    def add(self, *rows):
        file_index = len(os.listdir(self.source))
        staging_path = f"{self.source}/.draft"
        write_rows(staging_path, self.table, rows)
        # The file source orders files by modification time, so each file needs a distinct one.
        os.utime(staging_path, (START.timestamp() + file_index,) * 2)
        os.rename(staging_path, f"{self.source}/{file_index:04d}.parquet")

    def start(self, job, **options):
        return job(self.spark, self.source, self.output, self.state, **options)

    def step(self, job, *rows, **options):
        """Append the rows, run the job from its checkpoint, and return its full output."""
        if rows:
            self.add(*rows)
        return self.start(job, **options).result()

    def step_and_crash(self, job, *rows):
        """Run ``step`` with a failure after the batch is written but before Spark commits it."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_and_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise RuntimeError("made-up crash")

            return original_foreach_batch(writer, process_and_fail)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.step(job, *rows)


@contextmanager
def session_settings(spark, settings):
    """Temporarily set Spark config options, resetting them to defaults (not prior values) on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def logged_events(spark, folder):
    """Yield a list that is populated on exit with the Spark events logged inside the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    events = []
    folder.mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_text().splitlines()))


def get_task_metrics(events, group, name):
    """Return the named metric for each task captured by ``logged_events``."""
    return [
        event["Task Metrics"][group][name]
        for event in events
        if "Task Metrics" in event
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _to_sorted_tuples(table, table.column_names)


def query(sql, data_dir):
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            # Materialize instead of using a view: pushdown on Parquet statistics can miss NaN.
            connection.register("incoming", pq.read_table(table_path(data_dir, name)))
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        return connection.sql(sql).to_arrow_table()


def query_rows(sql, data_dir):
    """Return the result of ``query`` as sorted tuples, with timestamps in UTC."""
    table = query(sql, data_dir)
    return _to_sorted_tuples(table, table.column_names)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match within float tolerance, ignoring row and column order."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    # Sort by non-float columns first so that rounding errors can't change the order.
    names = sorted(
        actual.column_names, key=lambda n: pa.types.is_floating(actual[n].type)
    )
    actual_rows, expected_rows = (
        _to_sorted_tuples(table, names, pa.int64()) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert is_close(left, right), f"{names}: found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _to_sorted_tuples(table, names, timestamp_type=_UTC_MICROS):
    def to_python_values(column):
        if pa.types.is_timestamp(column.type):
            column = column.cast(_UTC_MICROS).cast(timestamp_type)
        return column.to_pylist()

    def to_sort_keys(column):
        is_sortable = all(
            type(value) in (int, str, float) and value == value for value in column
        )
        return column if is_sortable else map(_sort_key, column)

    columns = [to_python_values(table[name]) for name in names]
    keyed_rows = zip(zip(*map(to_sort_keys, columns)), zip(*columns))
    return [row for _, row in sorted(keyed_rows, key=itemgetter(0))]


def _sort_key(value):
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def is_close(left, right):
    """Return whether two values or nested sequences are equal within float tolerance."""
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return left == right or (
            len(left) == len(right) and all(map(is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right
