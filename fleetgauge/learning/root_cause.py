"""Rank root cause candidates per incident and evaluate the ranking against operator reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.components import is_cpu_total
from fleetgauge.functions.numbers import is_percentage
from fleetgauge.functions.times import MINUTE_S, bucket_number
from fleetgauge.operators.incidents import fill_missing_end_time
from fleetgauge.operators.windows import keyed_samples
from fleetgauge.primitives.joins import join_salted
from fleetgauge.primitives.ranking import top_rows
from fleetgauge.schemas import SERIES
from fleetgauge.sources.workspace import materialize

# Floor on the standard deviation, in percentage points, so that noise in a low-variance series
# doesn't produce a high z-score.
_MIN_SPREAD = 3.0
# An alert contributes the equivalent of this many standard deviations.
_ALERT_WEIGHT = 2.0
# Total CPU is derived from the cores, so it is more often a symptom than a cause.
_TOTAL_WEIGHT = 0.5


def rank_root_causes(
    incidents: DataFrame,
    samples: DataFrame,
    alerts: DataFrame,
    inventory: DataFrame,
    n: int | None = None,
    radius_minutes: int = 15,
    half_life_minutes: float = 5.0,
    neighbour_weight: float = 0.4,
) -> DataFrame:
    """Rank the series on each incident's host and rack as root cause candidates.

    Each minute of a series is scored by how far its mean or range exceeds the series' baseline,
    and by whether it raised an alert. Scores decay with time from the incident's start and are
    down-weighted for other hosts in the rack. A series takes its highest per-minute score. Every
    series with a reading or an alert near the incident is ranked, even if it scores zero. An
    incident with no candidates yields one row with null suspect columns.

    ``n`` limits the result to the top ranks. A series outside the top ``n`` of its rack and host
    in a minute can't reach those ranks through that minute, so it is pruned before the join.
    """
    racks = inventory.select("host_id", "rack")
    signals = materialize(
        _compute_anomaly_signals(samples, alerts).join(racks, "host_id", "left")
    )
    start = bucket_number("started_at", MINUTE_S)
    end = F.least(
        start + radius_minutes, F.greatest(bucket_number("ended_at", MINUTE_S), start)
    )
    incident_minutes = (
        fill_missing_end_time(incidents)
        .join(racks, "host_id", "left")
        .withColumn("minute", F.explode(F.sequence(start - radius_minutes, end)))
        .withColumn("lead_minutes", start - F.col("minute"))
    )

    def score_candidates(join_key: str, weight: float) -> DataFrame:
        keyed_signals = signals.filter(F.col(join_key).isNotNull())
        if n is not None:
            keyed_signals = top_rows(
                keyed_signals, [join_key, "minute"], [F.desc("strength"), *SERIES], n
            )
        time_decay = F.pow(0.5, F.abs("lead_minutes") / half_life_minutes)
        score = (F.col("strength") * time_decay * weight).alias("score")
        keyed_minutes = incident_minutes.select(
            "incident_id", join_key, "minute", "lead_minutes"
        ).dropna(subset=join_key)
        return join_salted(keyed_minutes, keyed_signals, [join_key, "minute"]).select(
            "incident_id",
            F.col("host_id").alias("suspect_host_id"),
            F.col("key").alias("suspect_key"),
            F.struct(score, "lead_minutes", "departure", "n_alerts").alias("case"),
        )

    candidates = (
        score_candidates("host_id", 1.0)
        .unionByName(score_candidates("rack", neighbour_weight))
        .groupBy("incident_id", "suspect_host_id", "suspect_key")
        .agg(F.max("case").alias("case"))
    )
    order = [F.desc("case.score"), "suspect_host_id", "suspect_key"]
    rank = F.row_number().over(Window.partitionBy("incident_id").orderBy(*order))
    ranked = candidates.withColumn("pos", rank)
    if n is not None:
        ranked = ranked.filter(F.col("pos") <= n)
    return incidents.join(ranked, "incident_id", "left").select(
        "incident_id",
        "host_id",
        "kind",
        "pos",
        "suspect_host_id",
        "suspect_key",
        "case.*",
    )


def evaluate_ranking(ranking: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute top-k hits and mean reciprocal rank per incident kind against operator reviews."""
    ground_truth = reviews.filter(F.col("key").isNotNull()).select(
        "incident_id", F.col("host_id").alias("blamed_host_id"), "key"
    )
    is_root_cause = (F.col("suspect_host_id") == F.col("blamed_host_id")) & (
        F.col("suspect_key") == F.col("key")
    )
    rank = F.col("pos")
    return (
        ranking.join(ground_truth, "incident_id")
        .groupBy("incident_id", "kind")
        .agg(F.min(F.when(is_root_cause, rank)).alias("pos"))
        .groupBy("kind")
        .agg(
            F.count("*").alias("n_reviewed"),
            F.count(rank).alias("n_ranked"),
            F.count_if(rank == 1).alias("n_first"),
            F.count_if(rank <= 5).alias("n_top_five"),
            F.avg(F.coalesce(1 / rank, F.lit(0.0))).alias("mean_reciprocal_rank"),
        )
    )


def _compute_anomaly_signals(samples: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute an anomaly ``strength`` per series and minute from z-scores and alerts."""

    def compute_z_score(column: str) -> Column:
        series_window = Window.partitionBy(*SERIES)
        stddev = F.greatest(
            F.stddev_pop(column).over(series_window), F.lit(_MIN_SPREAD)
        )
        return (F.col(column) - F.avg(column).over(series_window)) / stddev

    readings = keyed_samples(samples).filter(is_percentage("value"))
    alert_events = alerts.select(
        "host_id", F.col("component_id").alias("key"), "event_ts", "severity"
    )
    max_z_score = F.greatest(
        compute_z_score("level"), compute_z_score("swing"), F.lit(0.0)
    )
    anomaly_score = F.col("departure") + _ALERT_WEIGHT * F.signum("n_alerts")
    weight = F.when(is_cpu_total("key"), _TOTAL_WEIGHT).otherwise(1.0)
    return (
        readings.unionByName(alert_events, allowMissingColumns=True)
        .groupBy(*SERIES, bucket_number("event_ts", MINUTE_S).alias("minute"))
        .agg(
            F.avg("value").alias("level"),
            (F.max("value") - F.min("value")).alias("swing"),
            F.count("severity").alias("n_alerts"),
        )
        # Round so that floating-point summation order can't break ties between candidates.
        .select(
            *SERIES, "minute", "n_alerts", F.round(max_z_score, 6).alias("departure")
        )
        .withColumn("strength", weight * anomaly_score)
    )
