"""Host usage models: CPU load forecasting and clustering by resource usage."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.components import CPU_TOTAL, DISK, RAM
from fleetgauge.functions.numbers import is_percentage
from fleetgauge.functions.times import utc_hour_of_day
from fleetgauge.learning.holdout import split_last_day
from fleetgauge.operators.inventory import with_host_labels
from fleetgauge.operators.windows import hourly_mean, keyed_samples
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

_PRIOR_LOAD = 50.0
_USAGE_FEATURES = {"avg_cpu": CPU_TOTAL, "avg_ram": RAM, "avg_disk": DISK}


def cpu_forecast(
    samples: DataFrame,
    inventory: DataFrame,
    host_prior: float = 1.0,
    hour_prior: float = 5.0,
) -> DataFrame:
    """Forecast the last day's hourly CPU means from earlier days, alongside the actual values.

    The model is additive: a role effect, a per-host offset and the role's daily seasonality.
    Offsets and seasonality are shrunk towards zero using ``host_prior`` and ``hour_prior`` as
    pseudo-counts, so hosts with little data stay close to their role's forecast.
    """
    means = hourly_mean(
        keyed_samples(samples, CPU_TOTAL).filter(is_percentage("value"))
    )
    examples = with_host_labels(means, inventory, "host_role").select(
        "host_id",
        "host_role",
        F.col("window_start").alias("hour_start"),
        utc_hour_of_day("window_start").alias("hour_of_day"),
        F.col("avg_value").alias("actual"),
    )
    history, holdout = split_last_day(materialize(examples), "hour_start")
    global_mean = history.agg(F.coalesce(F.avg("actual"), F.lit(_PRIOR_LOAD))).first()[
        0
    ]
    history, holdout = (
        df.withColumn("forecast", F.lit(global_mean)) for df in (history, holdout)
    )

    forecast = F.col("forecast")
    terms = [
        (["host_role"], 0.0),
        (["host_id"], host_prior),
        (["host_role", "hour_of_day"], hour_prior),
    ]
    for keys, prior in terms:
        effect = F.sum(F.col("actual") - forecast) / (F.count("*") + prior)
        effects = materialize(history.groupBy(*keys).agg(effect.alias("effect")))
        history, holdout = (
            join_lookup(df, effects, keys, "left")
            .withColumn("forecast", forecast + F.coalesce("effect", F.lit(0.0)))
            .drop("effect")
            for df in (history, holdout)
        )
    clamped_forecast = F.greatest(F.least(forecast, F.lit(100.0)), F.lit(0.0))
    return holdout.select(
        "host_id", "hour_start", "actual", clamped_forecast.alias("forecast")
    )


def host_usage_clusters(
    samples: DataFrame, k: int = 5, max_attempts: int = 5
) -> DataFrame:
    """Cluster hosts by their mean CPU, RAM and disk usage with k-means."""
    means = [
        F.avg(F.when(F.col("key") == key, F.col("value"))).alias(name)
        for name, key in _USAGE_FEATURES.items()
    ]
    valid_samples = keyed_samples(samples, *_USAGE_FEATURES.values()).filter(
        is_percentage("value")
    )
    hosts = materialize(valid_samples.groupBy("host_id").agg(*means).dropna())
    points = hosts.withColumn("features", array_to_vector(F.array(*_USAGE_FEATURES)))
    n_points, total_sum_of_squares = hosts.agg(
        F.count_distinct(*_USAGE_FEATURES),
        F.count("*") * sum(F.var_pop(name) for name in _USAGE_FEATURES),
    ).first()
    if n_points < 2:
        return hosts.withColumn("cluster", F.lit(0))
    model = _fit_k_means(
        points, min(k, n_points), total_sum_of_squares / 2, max_attempts
    )
    return model.transform(points).drop("features")


def _fit_k_means(
    points: DataFrame, k: int, target_cost: float, max_attempts: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed on empty clusters or a cost above ``target_cost``.

    If no attempt qualifies, return the model with the fewest empty clusters, then the lowest cost.
    """

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return k - n_non_empty, model.summary.trainingCost

    models = []
    for seed in range(max_attempts):
        model = KMeans(
            k=k, seed=seed, maxIter=200, tol=1e-9, predictionCol="cluster"
        ).fit(points)
        n_empty, cost = evaluate_model(model)
        if not n_empty and cost <= target_cost:
            return model
        models.append(model)
    return min(models, key=evaluate_model)
