"""Test ML jobs against brute force where an exact answer exists, otherwise on held-out accuracy."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from fleetgauge.learning.baselines import compute_clipped_baselines
from fleetgauge.learning.root_cause import rank_root_causes
from fleetgauge.operators.records import labelled_alerts
from fleetgauge.plans import models
from fleetgauge.plans.models_sql import CLIPPED_BASELINES
from fleetgauge.plans.shared_sql import INCIDENTS, SAMPLES, bucket, day
from fleetgauge.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    make_incident,
    query,
    query_rows,
    collect_sorted_rows,
    sample,
)

DAY = 86_400
PERCENTAGE_SAMPLES_SQL = "(SELECT * FROM metric_samples WHERE value BETWEEN 0 AND 100)"


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def segment_by_brute_force(points):
    def cost(segment):
        return np.var([value for _, value in segment]) * len(segment)

    candidate_splits = range(2, len(points) - 1)
    gains = {
        i: cost(points) - cost(points[:i]) - cost(points[i:]) for i in candidate_splits
    }
    if not gains or max(gains.values()) <= 100 + 1e-6:
        return [points]
    best_split = min(
        i for i, gain in gains.items() if gain >= max(gains.values()) - 1e-6
    )
    return segment_by_brute_force(points[:best_split]) + segment_by_brute_force(
        points[best_split:]
    )


def test_level_shifts_match_brute_force(spark, tables, awkward_dir, data_root):
    host_series = [
        [10, 10, 20, 20],
        [10, 10, 90],
        [0, 0, 50, 0, 0],
        [0, 0, 60, 60, 0, 0],
        [7],
    ]
    rows = [
        sample("RAM", level, 900 * i, host)
        for host, levels in enumerate(host_series)
        for i, level in enumerate(levels)
    ]
    tables.fill("metric_samples", rows)
    sql = f"""SELECT host_id, {bucket("event_ts", 300)}, avg(value)
        FROM {PERCENTAGE_SAMPLES_SQL} WHERE key = 'RAM' GROUP BY ALL"""

    for data_dir in (tables.folder, awkward_dir, f"{data_root}/sf0.01"):
        expected = [
            (
                host,
                segment[0][0],
                segment[-1][0],
                len(segment),
                pytest.approx(np.mean([x for _, x in segment])),
            )
            for host, points in groupby(
                query_rows(sql, data_dir), key=lambda row: row[0]
            )
            for segment in segment_by_brute_force([point[1:] for point in points])
        ]
        assert collect_sorted_rows(models.ram_level_shifts(spark, data_dir)) == expected


@pytest.mark.parametrize("local_values", [1, 10_000])
def test_single_task_and_multi_pass_clipping_match_reference_sql(tables, local_values):
    rng = random.Random(8)
    series = {
        "constant": [0.1] * 30,
        "one spike": [0.1] * 30 + [1e12],
        "noise": [rng.gauss(50, 5) for _ in range(2000)],
        "endless tail": [0.0] * 100 + [3.0**n for n in range(25)],
    }
    rows = [sample(key, value) for key, values in series.items() for value in values]
    samples_df = tables.fill("metric_samples", rows)
    actual = compute_clipped_baselines(samples_df, local_values=local_values).toArrow()
    assert max(actual["rounds"].to_pylist()) == 10
    assert_same_rows(actual, query(CLIPPED_BASELINES, tables.folder))


def test_window_labels_match_reported_incidents(spark, awkward_dir):
    sql = f"""
        SELECT host_id, window_start, EXISTS (
            SELECT 1 FROM {INCIDENTS} AS i WHERE i.host_id = w.host_id
            AND greatest(started_at, window_start)
                < least(ended_at, window_start + INTERVAL 40 SECOND)
        ) AS label
        FROM (SELECT DISTINCT host_id, {bucket("event_ts", 40)} AS window_start FROM {SAMPLES}) AS w
        WHERE {day("window_start")} = (SELECT max({day("event_ts")}) FROM {SAMPLES})"""
    predictions = models.incident_classifier(spark, awkward_dir).toArrow()
    assert_same_rows(predictions.drop_columns("score"), query(sql, awkward_dir))
    assert all(0 <= score <= 1 for score in predictions["score"].to_pylist())


def test_incident_classifier_meets_holdout_auc_threshold(spark, large_dir):
    predictions = models.incident_classifier(spark, large_dir).toArrow().to_pandas()
    n_positive = predictions.label.sum()
    n_negative = (~predictions.label).sum()
    auc = (
        predictions.score.rank()[predictions.label].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert auc >= 0.8


def test_scores_do_not_leak_holdout_labels_or_future_samples(spark, tables):
    rows = [sample("RAM", 99 if t % DAY < 400 else 9, t) for t in range(0, 800, 40)]
    rows += [sample("RAM", 99, DAY), sample("RAM", 9, DAY + 40)]

    def compute_scores(extra_samples, extra_incidents):
        tables.fill("metric_samples", rows + extra_samples)
        tables.fill("incidents", [make_incident(0, 400), *extra_incidents])
        predictions_df = models.incident_classifier(spark, tables.folder)
        return [
            score
            for _, score in collect_sorted_rows(predictions_df, "window_start", "score")
        ][:2]

    baseline_scores = compute_scores([], [])
    assert baseline_scores[0] > baseline_scores[1]
    assert (
        compute_scores([sample("RAM", 50, DAY + 80)], [make_incident(DAY + 40, None)])
        == baseline_scores
    )


def test_kind_classifier_meets_holdout_accuracy_threshold(spark, large_dir):
    predictions = models.incident_kind_classifier(spark, large_dir).toArrow()
    sql = f"""SELECT incident_id, host_id, kind FROM incidents
        WHERE kind IS NULL
            OR {day("started_at")} = (SELECT max({day("started_at")}) FROM incidents)"""
    assert_same_rows(predictions.drop_columns("predicted_kind"), query(sql, large_dir))
    labelled = predictions.to_pandas().dropna(subset="kind")
    assert (labelled.kind == labelled.predicted_kind).mean() >= 0.8


@pytest.mark.parametrize("earlier_kind", ["leak", None])
def test_kind_classifier_requires_training_labels_but_not_samples(
    spark, tables, earlier_kind
):
    tables.fill(
        "incidents",
        [
            make_incident(0, 5, kind=earlier_kind),
            make_incident(DAY, DAY, kind="unseen"),
        ],
    )
    predictions = collect_sorted_rows(
        models.incident_kind_classifier(spark, tables.folder), "predicted_kind"
    )
    assert set(predictions) == {(earlier_kind,)}


def test_kind_classifier_matches_samples_to_incidents_with_far_future_end_times(
    spark, tables
):
    kind_by_key = {"RAM": "leak", "DISK": "disk_full"}
    host_keys = list(enumerate([*kind_by_key] * 10))
    tables.fill(
        "metric_samples", [sample(key, 99, DAY, host) for host, key in host_keys]
    )
    training_incidents = [
        make_incident(0, 2 * DAY, host, kind_by_key[key]) for host, key in host_keys
    ]
    long_incidents = [
        make_incident(DAY, 2_000_000 * DAY, host, None) for host in (0, 1)
    ]
    tables.fill("incidents", training_incidents + long_incidents)
    predictions_df = models.incident_kind_classifier(spark, tables.folder)
    assert collect_sorted_rows(predictions_df, "host_id", "predicted_kind") == [
        (0, "leak"),
        (1, "disk_full"),
    ]


def test_forecast_outperforms_global_mean_baseline(spark, large_dir):
    sql = f"""SELECT host_id, {bucket("event_ts", 3600)} AS hour_start, avg(value) AS actual
        FROM {PERCENTAGE_SAMPLES_SQL} WHERE key = 'CPU_TOTAL' GROUP BY ALL"""
    is_last_day = f"{day('hour_start')} = max({day('hour_start')}) OVER ()"
    result = models.cpu_forecast(spark, large_dir).toArrow()
    holdout = query(f"SELECT * FROM ({sql}) QUALIFY {is_last_day}", large_dir)
    assert_same_rows(result.drop_columns("forecast"), holdout)

    train = query(
        f"SELECT * FROM ({sql}) QUALIFY NOT {is_last_day}", large_dir
    ).to_pandas()
    predictions = result.to_pandas()
    baseline_mae = (predictions.actual - train.actual.mean()).abs().mean()
    assert (
        predictions.actual - predictions.forecast
    ).abs().mean() <= 0.6 * baseline_mae


def test_forecast_covers_new_hosts_without_data_leakage(spark, tables):
    holdout = [sample("CPU_TOTAL", 100, DAY), sample("CPU_TOTAL", 0, DAY, host=2)]
    tables.fill("metric_samples", [sample("CPU_TOTAL", 30), *holdout])
    assert (
        collect_sorted_rows(models.cpu_forecast(spark, tables.folder), "forecast")
        == [(30.0,)] * 2
    )
    tables.fill("metric_samples", holdout)
    assert (
        collect_sorted_rows(models.cpu_forecast(spark, tables.folder), "forecast")
        == [(50.0,)] * 2
    )


def test_hosts_are_assigned_to_nearest_centroid(spark, large_dir):
    actual = models.host_usage_clusters(spark, large_dir).toArrow()
    sql = f"""SELECT host_id, avg(value) FILTER (key = 'CPU_TOTAL') AS avg_cpu,
            avg(value) FILTER (key = 'RAM') AS avg_ram, avg(value) FILTER (key = 'DISK') AS avg_disk
        FROM {PERCENTAGE_SAMPLES_SQL} GROUP BY ALL HAVING avg_cpu + avg_ram + avg_disk IS NOT NULL"""
    assert_same_rows(actual.drop_columns("cluster"), query(sql, large_dir))

    hosts = actual.to_pandas()
    features = hosts[["avg_cpu", "avg_ram", "avg_disk"]]
    centroids = features.groupby(hosts.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == hosts.cluster).all()
    assert squared_distances.min(axis=1).mean() <= features.var(ddof=0).sum() / 2


@pytest.mark.parametrize("levels", [[5], [5, 5, 5], [5, 5, 80]])
def test_identical_hosts_share_cluster_in_small_datasets(spark, tables, levels):
    keys = ("CPU_TOTAL", "RAM", "DISK")
    rows = [
        sample(key, level, host=host)
        for host, level in enumerate(levels)
        for key in keys
    ]
    tables.fill("metric_samples", [*rows, sample("RAM", 1, host=99)])
    actual = collect_sorted_rows(
        models.host_usage_clusters(spark, tables.folder), "avg_cpu", "cluster"
    )
    assert len(actual) == len(levels)
    assert (
        len(set(actual)) == len({cluster for _, cluster in actual}) == len(set(levels))
    )


def test_top_root_cause_usually_matches_incident_kind(spark, large_dir):
    key_prefix_by_kind = defaultdict(
        lambda: "CPU_", {"memory_leak": "RAM", "disk_full": "DISK"}
    )
    top_ranked_df = models.root_cause_ranking(spark, large_dir).where(
        "coalesce(pos, 1) = 1"
    )
    candidates = collect_sorted_rows(
        top_ranked_df.dropna(subset="kind"), "kind", "suspect_key"
    )
    matches = [
        (key or "").startswith(key_prefix_by_kind[kind]) for kind, key in candidates
    ]
    assert np.mean(matches) >= 0.7


def test_finds_injected_root_cause_on_another_host_in_same_rack(spark, tables):
    rack_by_host = {1: "a", 2: "a", 3: "b"}
    tables.fill(
        "host_inventory",
        [{"host_id": host, "rack": rack} for host, rack in rack_by_host.items()],
    )
    tables.fill(
        "incidents", [make_incident(3000, 3300), make_incident(3000, 3300, host=4)]
    )
    tables.fill(
        "metric_samples",
        [
            sample(key, 99 if (key, t) == ("DISK", 2880) and host > 1 else 20, t, host)
            for host in rack_by_host
            for key in ("RAM", "DISK")
            for t in range(0, 3600, 60)
        ],
    )
    ranking_df = models.root_cause_ranking(spark, tables.folder)
    assert collect_sorted_rows(
        ranking_df, "host_id", "pos", "suspect_host_id", "suspect_key"
    ) == [
        (1, 1, 2, "DISK"),
        (1, 2, 1, "DISK"),
        (1, 3, 1, "RAM"),
        (1, 4, 2, "RAM"),
        (4, None, None, None),
    ]
    assert collect_sorted_rows(
        ranking_df.where("score > 0"), "pos", "lead_minutes"
    ) == [(1, 2)]


def test_ranks_all_candidates_and_scores_reviews_by_rank(spark, tables):
    incidents = [make_incident(60, 120) for _ in range(4)]
    tables.fill("incidents", incidents)
    tables.fill("metric_samples", [sample(f"CPU_{n:02d}", 20, 60) for n in range(20)])
    reviewed_causes = zip(incidents, ["CPU_00", "CPU_19", "RAM", None])
    tables.fill(
        "incident_reviews",
        [incident | {"key": key} for incident, key in reviewed_causes],
    )

    assert models.root_cause_ranking(spark, tables.folder).count() == 4 * 20
    [agreement] = collect_sorted_rows(models.root_cause_agreement(spark, tables.folder))
    assert agreement == ("overload", 3, 2, 1, 1, pytest.approx((1 + 1 / 20) / 3))


def test_root_cause_ranking_meets_top_five_accuracy_threshold(spark, large_dir):
    counts = collect_sorted_rows(
        models.root_cause_agreement(spark, large_dir), "n_top_five", "n_reviewed"
    )
    n_top_five, n_reviewed = np.sum(counts, axis=0)
    assert n_top_five >= 0.7 * n_reviewed


def test_top_n_root_causes_match_prefix_of_full_ranking(spark, awkward_dir):
    incidents_df, samples_df, log_df, inventory_df = read_tables(
        spark, awkward_dir, "incidents", "metric_samples", "alert_log", "host_inventory"
    )
    top_n_df, full_ranking_df = (
        rank_root_causes(
            incidents_df, samples_df, labelled_alerts(log_df), inventory_df, n
        ).where("pos <= 3")
        for n in (3, 1000)
    )
    assert_same_rows(top_n_df.toArrow(), full_ranking_df.toArrow())
