"""Tests that sketches and lossy compression stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from fleetgauge.jobs.history import compress_history
from fleetgauge.plans import dashboards, storage
from fleetgauge.plans.shared_sql import SAMPLES
from fleetgauge.sources.stored import StoredTable
from fleetgauge.streaming.views import run_heavy_senders
from tests.support import (
    assert_same_rows,
    query,
    query_rows,
    make_record,
    collect_sorted_rows,
    sample,
)


@pytest.fixture(params=["awkward", "given"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def check_percentiles(spark, data_dir):
    values = defaultdict(list)
    for key, event_ts, value in query_rows(
        f"SELECT key, event_ts, value FROM {SAMPLES}", data_dir
    ):
        for period in (event_ts.date().isoformat(), "all"):
            values[key, period].append(value)

    actual = collect_sorted_rows(storage.approx_usage_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(values)
    for key, period, n, *estimates in actual:
        sorted_values = sorted(values[key, period])
        assert n == len(sorted_values)
        for permille, estimate in zip((500, 950, 990), estimates):
            low, high = (
                sorted_values[math.ceil(n * (permille + d) / 1000) - 1] for d in (-5, 5)
            )
            assert low <= estimate <= high


def check_activity(spark, data_dir):
    sql = "SELECT event_ts, host_id, key FROM metric_samples WHERE key IS NOT NULL"
    rows = query_rows(sql, data_dir)
    first_day = rows[0][0].replace(hour=0, minute=0, second=0, microsecond=0)
    series_by_period = defaultdict(list)
    for event_ts, host, key in rows:
        hour = event_ts.replace(minute=0, second=0, microsecond=0)
        for period in (
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("all", first_day),
        ):
            series_by_period[period].append((host, key))

    actual = collect_sorted_rows(storage.approx_active_series(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(series_by_period)
    for level, start, n_rows, n_hosts, n_series in actual:
        series_keys = series_by_period[level, start]
        assert n_rows == len(series_keys)
        assert n_hosts == pytest.approx(len(dict(series_keys)), rel=0.05, abs=2)
        assert n_series == pytest.approx(len(set(series_keys)), rel=0.05, abs=2)


def check_heavy_hitters(actual, counts):
    n = counts.total()
    assert {host for host in counts if counts[host] >= n / 100} <= {
        row[0] for row in actual
    }
    for host, estimate, n_total in actual:
        assert n_total == n
        assert counts[host] >= 0.009 * n
        assert abs(estimate - counts[host]) <= 0.001 * n


def test_sketches_on_stored_history(spark, data_dir):
    check_percentiles(spark, data_dir)
    check_activity(spark, data_dir)


def test_sketches_on_input_exceeding_sketch_capacity(spark, tables):
    rng = random.Random(2)
    times = [0, 3600, 86_400]
    rows = [
        sample("RAM", rng.expovariate(1), rng.choice(times), n // 2)
        for n in range(120_000)
    ]
    tables.fill("metric_samples", rows)
    check_percentiles(spark, tables.folder)
    check_activity(spark, tables.folder)


def test_heavy_hitters_on_stored_log(spark, data_dir):
    counts = Counter(
        host for (host,) in query_rows("SELECT host_id FROM metric_log", data_dir)
    )
    check_heavy_hitters(
        collect_sorted_rows(dashboards.approx_heavy_senders(spark, data_dir)), counts
    )


def test_streaming_heavy_hitters_with_more_hosts_than_counters(spark, feed):
    counts = Counter(
        {-1: 20_000, -2: 600, -3: 539, -4: 861} | dict.fromkeys(range(9500), 4)
    )
    hosts = list(counts.elements())
    random.Random(4).shuffle(hosts)
    batches = [[make_record(None, host=host) for host in hosts[n::3]] for n in range(3)]
    stream = feed("metric_log")

    stream.step(run_heavy_senders, *batches[0])
    stream.step_and_crash(run_heavy_senders, *batches[1])
    check_heavy_hitters(
        collect_sorted_rows(stream.step(run_heavy_senders, *batches[2])), counts
    )
    assert StoredTable(spark, stream.output).read().count() <= 2000


def test_compression_error_is_at_most_one_percentage_point(spark, data_dir):
    result_df = storage.compress_series(spark, data_dir)
    input_columns = ["host_id", "key", "event_ts", "seq", "part_id", "value"]
    expected = query(f"SELECT {', '.join(input_columns)} FROM {SAMPLES}", data_dir)
    assert_same_rows(result_df.select(*input_columns).toArrow(), expected)

    rows = collect_sorted_rows(result_df, *input_columns, "kept", "restored")
    for _, hour_rows in groupby(
        rows, key=lambda row: (*row[:2], row[2].date(), row[2].hour)
    ):
        last_retained = math.inf
        for *_, value, is_retained, restored in hour_rows:
            assert is_retained == (abs(value - last_retained) > 1 + 1e-10)
            last_retained = value if is_retained else last_retained
            assert restored == last_retained


def test_constant_series_compresses_to_one_row_per_hour(spark, tables, tmp_path):
    samples_df = tables.fill(
        "metric_samples", [sample("DISK", 40, t) for t in range(0, 7200, 60)]
    )
    compress_history(samples_df, str(tmp_path / "out"))
    assert StoredTable(spark, str(tmp_path / "out")).read().count() == 2
