"""Test primitives against brute force, with thresholds lowered to exercise the hot-key paths."""

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.operators.racks import co_alerting_groups
from fleetgauge.plans.on_call_sql import CO_ALERTING_GROUPS
from fleetgauge.primitives.crowding import (
    CHUNK_COLUMN,
    split_skewed_groups,
    with_lead,
    with_lag,
    with_rank,
)
from fleetgauge.primitives.deadband import deadband, compute_anchor_transitions
from fleetgauge.primitives.graphs import component_roots
from fleetgauge.primitives.joins import join_lookup, prefilter_by_spans, size_in_bytes
from fleetgauge.primitives.quantiles import medians, percentile_rank, values_at_ranks
from fleetgauge.primitives.ranking import last_rows
from fleetgauge.primitives.scans import (
    largest,
    with_running_aggregates,
    min_measure,
    total,
    trailing_aggregates,
)
from tests.support import (
    alert,
    assert_same_rows,
    at,
    make_incident,
    query,
    collect_sorted_rows,
    sample,
)

KEYS = ["hot"] * 4 + ["a", "b"]


@pytest.fixture
def rng():
    return random.Random(11)


def compute_deadband_anchors(values, threshold, anchor=math.nan):
    for value in values:
        anchor = anchor if abs(value - anchor) < threshold else value
        yield anchor


@pytest.mark.parametrize("block_sizes", [(), (7,), (4, 5)])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, rng, block_sizes, include_current):
    rows = [
        (rng.choice(KEYS), p, rng.choice([None, *range(-9, 99)]))
        for p in range(-300, 300, 3)
    ]
    measures = {"sum": total("x"), "max": largest("x"), "min": min_measure("x")}
    df = spark.createDataFrame(rows, "k string, p long, x long")

    expected = []
    for key, position, x in rows:
        window_end = position if include_current else position - 1
        window_values = [
            y for k, p, y in rows if k == key and p <= window_end and y is not None
        ]
        expected.append(
            (
                key,
                position,
                x,
                *(
                    agg(window_values) if window_values else None
                    for agg in (sum, max, min)
                ),
            )
        )
    actual_df = with_running_aggregates(
        df, ["k"], F.col("p"), measures, block_sizes, include_current
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize("span", [1, 10, 37])
def test_trailing_aggregates(spark, rng, span, monkeypatch):
    monkeypatch.setattr("fleetgauge.primitives.scans.SLICE_US", 3)
    rows = [
        (rng.choice(KEYS), rng.randrange(-100, 100), rng.randrange(99))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, t long, x long")

    expected = set()
    for key, window_end, _ in rows:
        window_values = [
            x for k, t, x in rows if k == key and window_end - span < t <= window_end
        ]
        expected.add((key, window_end, sum(window_values), max(window_values)))
    events_df = df.withColumn("event_ts", F.timestamp_micros("t"))
    actual_df = trailing_aggregates(
        events_df, ["k"], span, {"sum": total("x"), "max": largest("x")}
    )
    assert collect_sorted_rows(
        actual_df, "k", F.unix_micros("event_ts"), "sum", "max"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("span", "stretch_rows"), [(1, 1_000), (3, 1_000), (3, 60), (37, 60)]
)
def test_chunked_trailing_aggregates_match_unchunked(
    spark, rng, span, stretch_rows, monkeypatch
):
    monkeypatch.setattr("fleetgauge.primitives.scans.SLICE_US", 2)
    monkeypatch.setattr("fleetgauge.primitives.scans.STRETCH_ROWS", stretch_rows)
    times = [None, *range(-100, 100)]
    values = [None] * 50 + [*range(99)]
    rows = [
        (rng.choice([*KEYS, None]), rng.choice(times), rng.choice(values))
        for _ in range(400)
    ]
    rows += rows[:50] + [("hot", 0, 1)] * 70
    events_df = spark.createDataFrame(rows, "k string, t long, x long")
    events_df = events_df.withColumn("event_ts", F.timestamp_micros("t"))

    expected = set()
    for key, window_end, value in rows:
        if key is not None and window_end is not None and value is None:
            window_times = range(window_end - span + 1, window_end + 1)
            window_values = [
                x
                for k, t, x in rows
                if k == key and t in window_times and x is not None
            ]
            expected.add(
                (
                    key,
                    window_end,
                    *(
                        agg(window_values) if window_values else None
                        for agg in (sum, max)
                    ),
                )
            )

    def collect_aggregates(df, chunked):
        measures = {"sum": total("x"), "max": largest("x")}
        actual_df = trailing_aggregates(
            df, ["k"], span, measures, F.col("x").isNull(), chunked
        )
        return collect_sorted_rows(
            actual_df, "k", F.unix_micros("event_ts"), "sum", "max"
        )

    assert (
        collect_aggregates(events_df, chunked=True)
        == collect_aggregates(events_df, chunked=False)
        == sorted(expected)
    )
    assert collect_aggregates(events_df.limit(0), chunked=True) == []


@pytest.mark.parametrize("crowded", [[], ["hot"], ["hot", None]])
def test_chunked_last_rows_preserves_null_keys_and_duplicates(
    spark, rng, small_pieces, crowded
):
    keys = [None, *"abcdefghij"] * 8 + crowded * 100 + ["short"]
    rows = [(key, rng.randrange(30)) for key in keys] * 2
    df = spark.createDataFrame(rows, "k string, p long").coalesce(1)

    expected = set()
    for key in set(keys):
        latest_positions = sorted((p for k, p in rows if k == key), reverse=True)[:5]
        expected.update((key, p, rank) for rank, p in enumerate(latest_positions, 1))
    actual = collect_sorted_rows(last_rows(df, ["k"], ["p"], 5))
    assert (len(actual), set(actual)) == (len(expected), expected)


def test_chunked_lag_lead_and_rank_match_brute_force(spark, rng, small_pieces):
    sizes = {"hot": 300, "warm": 21, "calm": 20, "single": 1}
    groups = {
        key: [rng.randrange(9) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [
        (key, i // 50, i, x)
        for key, values in groups.items()
        for i, x in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "k string, t long, i long, x long"
    )

    def build_expected(window_fn):
        return sorted(
            (key, t, i, x, window_fn([*groups[key], None], i)) for key, t, i, x in rows
        )

    order_cols = ["t", "i"]
    assert collect_sorted_rows(with_lag(df, ["k"], order_cols, "x")) == build_expected(
        lambda xs, i: xs[i - 1]
    )
    assert collect_sorted_rows(with_lead(df, ["k"], order_cols, "x")) == build_expected(
        lambda xs, i: xs[i + 1]
    )
    assert collect_sorted_rows(with_rank(df, ["k"], order_cols)) == build_expected(
        lambda xs, i: i + 1
    )


def test_hot_key_with_identical_timestamps_splits_into_balanced_chunks(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS k", "0 AS t", "id")
    unskewed_df, chunked_df = split_skewed_groups(
        df, ["k"], ["t", "id"], piece_rows=100
    )
    chunk_sizes = [
        size
        for (size,) in collect_sorted_rows(
            chunked_df.groupBy(CHUNK_COLUMN).count(), "count"
        )
    ]
    assert (unskewed_df.count(), sum(chunk_sizes)) == (2000, 1000)
    assert max(chunk_sizes) <= 150


def test_prefilter_by_spans_returns_each_matching_row_once(spark, tables):
    rows = [sample("RAM", 1, t, host) for t in (299, 300, 600, 900) for host in (1, 2)]
    spans_df = tables.fill(
        "incidents", [make_incident(300, 600), make_incident(310, 320)]
    )
    filtered_df = prefilter_by_spans(
        tables.fill("metric_samples", rows), spans_df, "started_at", "ended_at"
    )
    assert collect_sorted_rows(filtered_df, "host_id", "event_ts") == [
        (1, at(300)),
        (1, at(600)),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, rng, monkeypatch, how):
    monkeypatch.setattr("fleetgauge.primitives.joins.BROADCAST_BYTES", 10)
    monkeypatch.setattr("fleetgauge.primitives.joins.ROWS_PER_SALT", 20)
    rows = [(rng.choice([*KEYS, None]), i % 150) for i in range(300)]
    rows = spark.createDataFrame(rows, "k string, x long")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4)], "k string, y long"
    )

    salted_df = join_lookup(rows, lookup_df, ["k"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        rows.join(lookup_df, "k", how)
    )


def test_size_in_bytes_counts_string_bytes_and_rejects_arrays(spark):
    assert (
        size_in_bytes(spark.createDataFrame([("é" * 5000,), (None,)], "k string"))
        > 10_000
    )
    with pytest.raises(TypeError):
        size_in_bytes(spark.createDataFrame([], "k array<long>"))


@pytest.mark.parametrize("sortable_rows", [3, 10_000])
def test_order_statistics_are_exact_across_value_distributions(
    spark, rng, sortable_rows
):
    groups = {
        "single": [4.0],
        "equal": [7.0] * 40,
        "zeros": [0.0, -0.0, 1e-320, -1e-320, 0.0],
        "tight": [50 + rng.random() * 1e-9 for _ in range(500)] + [50.01],
        "wide": [
            rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 308) for _ in range(200)
        ],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "k string, x double")
    percentiles = (0, 50, 95, 100)

    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    assert collect_sorted_rows(
        values_at_ranks(df, ["k"], "x", ranks, sortable_rows)
    ) == sorted(
        (
            key,
            len(xs),
            *(
                sorted(xs)[max(math.ceil(len(xs) * p / 100), 1) - 1]
                for p in percentiles
            ),
        )
        for key, xs in groups.items()
    )


def test_median_of_even_sized_group_averages_middle_values(spark):
    groups = {"odd": [9.0, 1.0, 2.0], "even": [1.0, 2.0, 4.0, 9.0]}
    df = spark.createDataFrame(
        [(k, x) for k in groups for x in groups[k]], "k string, x double"
    )
    expected = sorted(
        (key, statistics.median(values)) for key, values in groups.items()
    )
    assert collect_sorted_rows(medians(df, ["k"], "x"), "k", "median") == expected


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.integers(-9, 9), min_size=1), st.integers(1, 8), st.integers(-12, 12)
)
def test_anchor_transitions_predict_final_anchor(values, threshold, initial_anchor):
    transitions = compute_anchor_transitions(values, threshold)
    final_anchors = (
        anchor
        for low, high, anchor in transitions
        if max(initial_anchor - low, high - initial_anchor) >= threshold
    )
    assert (
        next(final_anchors, initial_anchor)
        == list(compute_deadband_anchors(values, threshold, initial_anchor))[-1]
    )


@pytest.mark.parametrize("piece_rows", [30, 400, 10_000])
def test_chunked_deadband_filter_matches_brute_force(
    spark, rng, piece_rows, monkeypatch
):
    monkeypatch.setattr("fleetgauge.primitives.deadband.LOCKSTEP_ROWS", 450)
    groups = {
        **{
            f"short {n}": [rng.randrange(5) / 2 for _ in range(n % 12)]
            for n in range(900)
        },
        "noise": [round(rng.gauss(0, 0.5), 1) for _ in range(600)],
        "ramp": [i / 70 for i in range(500)],
        "flat": [3.0] * 200,
        "single": [3.0],
    }
    rows = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "k string, i long, x double"
    )

    expected = []
    for key, values in groups.items():
        anchors = list(compute_deadband_anchors(values, 1.0))
        expected += [
            (key, i, not i or anchor != anchors[i - 1], anchor)
            for i, anchor in enumerate(anchors)
        ]
    actual_df = deadband(df, ["k"], ["i"], "x", 1.0, piece_rows)
    assert collect_sorted_rows(actual_df, "k", "i", "kept", "anchor") == sorted(
        expected
    )


def test_connected_components_of_chain_star_and_clique(spark, rng):
    nodes = rng.sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    clique = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *combinations(clique, 2),
    ]

    roots_df = component_roots(spark.createDataFrame(edges, "node long, other long"))
    expected = [
        (node, min(component))
        for component in (chain, star, clique)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected)


@pytest.mark.parametrize("tile_hosts", [4, 63])
def test_co_alerting_groups_span_tiles_in_large_rack(tables, rng, tile_hosts):
    hosts_by_rack = defaultdict(list)
    for host in rng.sample(range(-(2**45), 2**45), 200):
        hosts_by_rack[rng.choice(["large"] * 6 + ["small", None])].append(host)
    inventory = [
        {"host_id": host, "rack": rack}
        for rack in hosts_by_rack
        for host in hosts_by_rack[rack]
    ]
    alerts = []
    for burst_index in range(110):
        hosts = [row["host_id"] for row in rng.sample(inventory, 3)]
        times = [
            burst_index * 200 + t for t in rng.choice([(0, 1), (0, 40), (0, 40, 80)])
        ]
        alerts += [
            alert("CPU_TOTAL", "CRITICAL", t, host) for host in hosts for t in times
        ]

    groups = co_alerting_groups(
        tables.fill("alert_log", alerts),
        tables.fill("host_inventory", inventory),
        tile_hosts,
    ).toArrow()
    assert max(groups["group_size"].to_pylist()) > 10
    assert_same_rows(groups, query(CO_ALERTING_GROUPS, tables.folder))
