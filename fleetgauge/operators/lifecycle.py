"""Firing and resolved events for the RAM and disk gauges, with hysteresis to prevent flapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_div, is_finite
from fleetgauge.functions.times import HOUR_S, bucket_number
from fleetgauge.operators.rules import INSTANT
from fleetgauge.primitives.crowding import with_lag, with_rank
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.schemas import HOST_COMPONENT, TIME_ORDER
from fleetgauge.sources.workspace import materialize

FIRING = "firing"
RESOLVED = "resolved"
TRANSITIONS_SCHEMA = (
    "host_id bigint, component_id string, episode bigint, transition string, "
    "part_id bigint, seq bigint, event_ts timestamp, value double"
)


def filter_outside_deadband(
    samples: DataFrame, fire_above: float = INSTANT.threshold, clear_below: float = 90.0
) -> DataFrame:
    """Return samples outside the deadband, flagging those above it as ``high``.

    Samples inside the deadband never change state, so a gauge is firing if and only if its latest
    sample outside the deadband was high.
    """
    value = F.col("value")
    return samples.filter(
        F.col("component_id").isin(*INSTANT.components)
        & is_finite(value)
        & ((value > fire_above) | (value < clear_below))
    ).select(*HOST_COMPONENT, *TIME_ORDER, value, (value > fire_above).alias("high"))


def detect_transitions(samples: DataFrame, states: DataFrame) -> DataFrame:
    """Detect gauge state transitions in samples outside the deadband.

    Resumes from the prior ``states``, as returned by ``compute_gauge_states``.
    """
    is_high = F.col("high")
    n_prior_changes = F.coalesce("n_changes", F.lit(0))
    # Pre-filter within each hour so that few rows need sorting across a gauge's full history.
    with_hour = samples.withColumn("hour", bucket_number("event_ts", HOUR_S))
    crossings = _find_threshold_crossings(
        materialize(_find_threshold_crossings(with_hour, "hour").drop("previous"))
    )
    is_change = is_high != F.coalesce("previous", n_prior_changes % 2 == 1)
    changes = materialize(
        join_lookup(crossings, states, HOST_COMPONENT, "left").filter(is_change)
    )
    return with_rank(changes, HOST_COMPONENT, TIME_ORDER).select(
        *HOST_COMPONENT,
        floor_div(n_prior_changes + F.col("rank") + 1, 2).alias("episode"),
        F.when(is_high, FIRING).otherwise(RESOLVED).alias("transition"),
        *("part_id", "seq", "event_ts", "value"),
    )


def compute_gauge_states(events: DataFrame) -> DataFrame:
    """Count each gauge's transitions. They alternate, so an odd ``n_changes`` means firing."""
    return merge_states(events.withColumn("n_changes", F.lit(1)))


def merge_states(states: DataFrame) -> DataFrame:
    """Sum transition counts into one state row per gauge."""
    return states.groupBy(*HOST_COMPONENT).agg(F.sum("n_changes").alias("n_changes"))


def _find_threshold_crossings(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep each group's first sample and those whose ``high`` flag differs from ``previous``."""
    lagged = with_lag(samples, [*extra_keys, *HOST_COMPONENT], TIME_ORDER, "high")
    return lagged.filter(~F.col("high").eqNullSafe(F.col("previous")))
