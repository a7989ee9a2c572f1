"""Random forest classifiers trained on operator-reported incidents."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.components import get_resource_type
from fleetgauge.functions.numbers import floor_div
from fleetgauge.functions.times import (
    MICROS_PER_SECOND,
    SHORT_WINDOW,
    bucket_number,
    add_seconds,
)
from fleetgauge.learning.holdout import split_last_day
from fleetgauge.operators.incidents import (
    filter_positive_duration_incidents,
    fill_missing_end_time,
    with_incident_flag,
)
from fleetgauge.operators.windows import keyed_samples
from fleetgauge.primitives.joins import prefilter_by_spans
from fleetgauge.schemas import SERIES, TIME_ORDER
from fleetgauge.sources.workspace import materialize

SEED = 7

_RESOURCES = ("cpu", "core", "ram", "disk")
# Real features are never negative, so trees can split on this sentinel like any other value.
_MISSING_FEATURE_VALUE = -1.0
_N_FEATURES = 2 * len(_RESOURCES) + 2
_JOIN_BUCKET_S = 300


def score_windows(samples: DataFrame, incidents: DataFrame) -> DataFrame:
    """Predict the incident probability for each host's short windows on the last day.

    The model is trained on earlier days. A window's features come from its own samples only.
    ``label`` indicates whether operators reported an incident.
    """
    group_keys = ["host_id", "window_start"]
    windows = keyed_samples(samples).withColumn("window_start", SHORT_WINDOW.start())
    features = materialize(
        _build_features(_compute_moments(windows, group_keys), group_keys)
    )
    labelled = with_incident_flag(
        features, incidents, "window_start", SHORT_WINDOW.size_s * MICROS_PER_SECOND
    )
    examples = materialize(labelled).withColumns(
        {
            "label": F.col("in_incident").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    training, holdout = split_last_day(examples, "window_start")
    if training.isEmpty():
        scored = holdout.withColumn("score", F.lit(0.0))
    else:
        model = RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED).fit(training)
        # A model trained without positive examples has only one class.
        incident_probability = F.coalesce(
            F.get(vector_to_array("probability"), 1), F.lit(0.0)
        )
        scored = model.transform(holdout).withColumn("score", incident_probability)
    return scored.select(*group_keys, F.col("in_incident").alias("label"), "score")


def predict_incident_kinds(incidents: DataFrame, samples: DataFrame) -> DataFrame:
    """Predict ``kind`` for the last day's incidents and for earlier unlabelled incidents."""
    features = _build_features(
        _compute_incident_moments(incidents, samples), ["incident_id"]
    )
    default_features = F.lit([_MISSING_FEATURE_VALUE] * _N_FEATURES)
    examples = materialize(incidents.join(features, "incident_id", "left")).withColumn(
        "features", array_to_vector(F.coalesce("features", default_features))
    )
    history, holdout = split_last_day(examples, "started_at")
    training = history.filter(F.col("kind").isNotNull())
    to_predict = holdout.unionByName(history.filter(F.col("kind").isNull()))
    if training.isEmpty():
        predictions = to_predict.withColumn(
            "predicted_kind", F.lit(None).cast("string")
        )
    else:
        indexer = StringIndexer(inputCol="kind", outputCol="label").fit(training)
        classifier = RandomForestClassifier(numTrees=50, maxDepth=6, seed=SEED)
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_kind", labels=indexer.labels
        )
        predictions = label_decoder.transform(
            classifier.fit(indexer.transform(training)).transform(to_predict)
        )
    return predictions.select("incident_id", "host_id", "kind", "predicted_kind")


def _compute_incident_moments(incidents: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute each series' moments over the whole seconds within each incident.

    Samples are pre-aggregated per second before the join, so the cost scales with incident
    duration rather than with the host's sample rate.
    """
    second = F.col("second")
    # Clamp incidents to the sample time range so a bad timestamp can't explode into centuries
    # of buckets.
    first_us, last_us = samples.agg(
        *[F.unix_micros(f("event_ts")) for f in (F.min, F.max)]
    ).first()
    first_ts, last_ts = (
        F.timestamp_micros(F.lit(us or 0)) for us in (first_us, last_us)
    )
    clamped_bounds = {
        "started_at": F.greatest("started_at", add_seconds(first_ts, -1)),
        "ended_at": F.least("ended_at", add_seconds(last_ts, 1)),
    }
    incident_spans = filter_positive_duration_incidents(
        fill_missing_end_time(incidents).withColumns(clamped_bounds)
    )
    readings = keyed_samples(samples).select(*SERIES, *TIME_ORDER, "value")
    candidates = prefilter_by_spans(
        readings, incident_spans, "started_at", "ended_at", _JOIN_BUCKET_S
    )
    by_second = candidates.withColumn("second", F.unix_seconds("event_ts"))
    per_second_moments = _compute_moments(by_second, ["host_id", "second"]).withColumn(
        "bucket", floor_div(second, _JOIN_BUCKET_S)
    )
    buckets = F.sequence(
        *[bucket_number(t, _JOIN_BUCKET_S) for t in ("started_at", "ended_at")]
    )
    return (
        incident_spans.withColumn("bucket", F.explode(buckets))
        .join(per_second_moments, ["host_id", "bucket"])
        .filter(F.timestamp_seconds(second) >= F.col("started_at"))
        .filter(F.timestamp_seconds(second + 1) <= F.col("ended_at"))
        .groupBy("incident_id", "key")
        .agg(*[F.sum(name).alias(name) for name in ("n", "sum", "squares")])
    )


def _compute_moments(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = F.greatest(F.least("value", F.lit(100.0)), F.lit(0.0))
    return samples.groupBy(*keys, "key").agg(
        F.count("*").alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    )


def _build_features(moments: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build a feature array from each series' mean and standard deviation.

    For both statistics, the features are the maximum per resource and the range across cores.
    """
    mean = F.col("sum") / F.col("n")
    stddev = F.sqrt(F.greatest(F.col("squares") / F.col("n") - mean**2, F.lit(0.0)))

    def get_resource_stat(resource: str, stat: str) -> Column:
        return F.when(F.col("resource") == resource, F.col(stat))

    features = []
    for stat in ("level", "unrest"):
        features += [
            F.max(get_resource_stat(resource, stat)) for resource in _RESOURCES
        ]
        features.append(
            F.max(get_resource_stat("core", stat))
            - F.min(get_resource_stat("core", stat))
        )
    return (
        moments.withColumns(
            {"resource": get_resource_type("key"), "level": mean, "unrest": stddev}
        )
        .groupBy(*group_keys)
        .agg(
            F.array(
                *[F.coalesce(f, F.lit(_MISSING_FEATURE_VALUE)) for f in features]
            ).alias("features")
        )
    )
