"""Built-in alert rules, defined declaratively and shared by backfill, replay and streaming."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.components import GAUGES, is_core, is_cpu_total, is_ram
from fleetgauge.functions.numbers import TOLERANCE, exceeds, is_finite
from fleetgauge.functions.times import (
    HOUR_WINDOW,
    SHORT_WINDOW,
    TumblingWindow,
    add_seconds,
)
from fleetgauge.operators.windows import finite_samples, multi_window_stats

CRITICAL = "CRITICAL"
WARNING = "WARNING"

ALERT_COLUMNS = (
    "rule",
    "key",
    "component_id",
    "severity",
    "event_ts",
    "observed",
    "message",
)
SAMPLE_SCOPE = ("host_id", "part_id", "seq")

# Statistics a window rule can compare with its threshold, as SQL over the window's aggregates.
STATISTICS = {
    "mean": "avg_value",
    "min": "min_value",
    "max": "max_value",
    "range": "max_value - min_value",
}


@dataclass(frozen=True)
class SampleRule:
    """A rule that alerts on each sample of the given payload components above the threshold.

    ``wording`` is a ``printf`` message template that takes the component and the value.
    """

    name: str
    components: tuple[str, ...]
    threshold: float
    severity: str
    wording: str

    def fires(self) -> Column:
        """Return a predicate that is true for samples that trigger the rule."""
        # The plain comparison is pushed down to the Parquet scan; the tolerance check can't be.
        is_breach = (F.col("value") > self.threshold) & exceeds("value", self.threshold)
        return F.col("component_id").isin(*self.components) & is_breach

    def alert_columns(self) -> dict[str, Column]:
        """Return the alert columns to add to a sample that triggers the rule."""
        return {
            "rule": F.lit(self.name),
            "severity": F.lit(self.severity),
            "observed": F.col("value"),
            "message": F.format_string(self.wording, "component_id", "value"),
        }


@dataclass(frozen=True)
class WindowRule:
    """A rule that alerts when a window statistic for a matching record key exceeds the threshold.

    ``wording`` is a ``printf`` message template that takes the key, the statistic, the window size
    in seconds, and the window's minimum and maximum values.
    """

    name: str
    matches: Callable[[Column], Column]
    window: TumblingWindow
    statistic: str
    threshold: float
    severity: str
    wording: str


@dataclass(frozen=True)
class RuleSet:
    """The rules an engine evaluates. Rules with the same window size must share a grace period."""

    sample_rule: SampleRule
    window_rules: tuple[WindowRule, ...]

    def __post_init__(self) -> None:
        if not self.windows or len({window.size_s for window in self.windows}) < len(
            self.windows
        ):
            raise ValueError(
                "expected window rules, with one grace period per window length"
            )

    @property
    def windows(self) -> list[TumblingWindow]:
        """The distinct window definitions used by the rules."""
        return list(dict.fromkeys(rule.window for rule in self.window_rules))

    def with_limits(self, **limits: float) -> "RuleSet":
        """Return a copy with thresholds overridden by rule name."""
        rules = [self.sample_rule, *self.window_rules]
        if unknown := limits.keys() - {rule.name for rule in rules}:
            raise ValueError(f"no such rule: {', '.join(sorted(unknown))}")
        first, *rest = (
            replace(r, threshold=limits.get(r.name, r.threshold)) for r in rules
        )
        return RuleSet(first, tuple(rest))


# Default thresholds (in percent) and severities.
INSTANT = SampleRule(
    name="instant",
    components=GAUGES,
    threshold=95.0,
    severity=CRITICAL,
    wording="%s is nearly full: %s%% in use",
)
CPU_OVERLOAD = WindowRule(
    name="cpu_overload",
    matches=is_cpu_total,
    window=SHORT_WINDOW,
    statistic="mean",
    threshold=85.0,
    severity=CRITICAL,
    wording="%s averaged %s%% over %s s: the host is overloaded",
)
CORE_SATURATION = WindowRule(
    name="core_saturation",
    matches=is_core,
    window=SHORT_WINDOW,
    statistic="mean",
    threshold=90.0,
    severity=WARNING,
    wording="%s averaged %s%% over %s s: a thread may be stuck",
)
CORE_FLAPPING = WindowRule(
    name="core_flapping",
    matches=is_core,
    window=SHORT_WINDOW,
    statistic="range",
    threshold=80.0,
    severity=WARNING,
    wording="%s swung by %s points within %s s, between %s%% and %s%%",
)
RAM_HOURLY = WindowRule(
    name="ram_hourly",
    matches=is_ram,
    window=HOUR_WINDOW,
    statistic="mean",
    threshold=80.0,
    severity=WARNING,
    wording="%s averaged %s%% over %s s: memory may be leaking",
)

CPU_RULES = (CPU_OVERLOAD, CORE_SATURATION, CORE_FLAPPING)
STANDARD_RULES = RuleSet(INSTANT, (*CPU_RULES, RAM_HOURLY))


def all_alerts(samples: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Evaluate all rules over stored samples, closing every window at the end of the input."""
    instant = sample_alerts(finite_samples(samples), rules.sample_rule)
    return instant.unionByName(window_alerts(samples, rules.window_rules))


def alerts_with_lineage(
    samples: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return ``all_alerts`` with the source ``part_id`` and ``seq`` (null for window alerts)."""
    instant = sample_alerts(finite_samples(samples), rules.sample_rule, SAMPLE_SCOPE)
    return instant.unionByName(
        window_alerts(samples, rules.window_rules), allowMissingColumns=True
    )


def sample_alerts(
    samples: DataFrame, rule: SampleRule = INSTANT, scope: Sequence[str] = ("host_id",)
) -> DataFrame:
    """Return one alert per sample that triggers the rule, regardless of its record key."""
    alerts = samples.filter(rule.fires()).withColumns(rule.alert_columns())
    return alerts.select(*scope, *ALERT_COLUMNS)


def window_alerts(samples: DataFrame, rules: Sequence[WindowRule]) -> DataFrame:
    """Evaluate any number of window rules with a single scan and a single shuffle."""
    return evaluate_window_rules(
        multi_window_stats(with_rule_windows(samples, rules)), rules
    )


def rule_windows(rules: Sequence[WindowRule]) -> Column:
    """Build an array with one ``(window_s, grace_s)`` struct per window definition.

    An element is null if no rule using that window matches the row's key.
    """
    window_structs = [
        F.when(
            _matches_any_rule([r for r in rules if r.window == window]),
            window.as_struct(),
        )
        for window in dict.fromkeys(rule.window for rule in rules)
    ]
    return F.array(*window_structs)


def with_rule_windows(samples: DataFrame, rules: Sequence[WindowRule]) -> DataFrame:
    """Explode finite samples into one row per applicable (``window_s``, ``grace_s``) pair."""
    return (
        samples.filter(_matches_any_rule(rules) & is_finite("value"))
        .select("*", F.inline(rule_windows(rules)))
        .filter(F.col("window_s").isNotNull())
    )


def evaluate_window_rules(
    stats: DataFrame, rules: Sequence[WindowRule], scope: Sequence[str] = ("host_id",)
) -> DataFrame:
    """Return one alert per window and triggered rule, timestamped at the window end."""
    # Add the tolerance to avoid rounding ties, so the message doesn't depend on summation order.
    display_value = F.round(F.col("observed") + TOLERANCE, 6)
    message = F.printf(
        "wording", "key", display_value, "window_s", "min_value", "max_value"
    )
    return (
        compute_observed_values(stats, rules)
        .filter(exceeds("observed", F.col("threshold")))
        .withColumns(
            {
                "component_id": F.col("key"),
                "event_ts": add_seconds("window_start", F.col("window_s")),
                "message": message,
            }
        )
        .select(*scope, *ALERT_COLUMNS)
    )


def threshold_sweep(
    samples: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    lower: int = 50,
    upper: int = 100,
) -> DataFrame:
    """Count each rule's alerts and affected hosts at every integer threshold in the range.

    Each observation is counted once, under the highest threshold it exceeds, followed by a
    cumulative sum in descending threshold order. The cost therefore doesn't grow with the number
    of thresholds.
    """
    sample_rule = rules.sample_rule
    stats = multi_window_stats(with_rule_windows(samples, rules.window_rules))
    observations = (
        samples.filter(
            F.col("component_id").isin(*sample_rule.components) & is_finite("value")
        )
        .select(
            F.lit(sample_rule.name).alias("rule"),
            "host_id",
            F.col("value").alias("observed"),
        )
        .unionByName(
            compute_observed_values(stats, rules.window_rules).select(
                "rule", "host_id", "observed"
            )
        )
    )
    clamped = F.greatest(
        F.least(F.col("observed") - TOLERANCE, F.lit(upper + 1)), F.lit(lower)
    )
    host_peak = F.max("threshold").over(Window.partitionBy("rule", "host_id"))
    counts = (
        observations.groupBy(
            "rule", "host_id", (F.ceil(clamped) - 1).alias("threshold")
        )
        .agg(F.count("*").alias("n"))
        .withColumn("is_peak", F.col("threshold") == host_peak)
    )
    names = [rule.name for rule in (sample_rule, *rules.window_rules)]
    grid = samples.sparkSession.range(lower, upper + 1, numPartitions=1).select(
        F.explode(F.lit(names)).alias("rule"),
        F.col("id").alias("threshold"),
        F.lit(0).alias("n"),
    )
    by_rule = Window.partitionBy("rule")
    by_threshold_desc = by_rule.orderBy(F.desc("threshold"))
    return (
        counts.unionByName(grid, allowMissingColumns=True)
        .groupBy("rule", "threshold")
        .agg(F.sum("n").alias("n"), F.count_if("is_peak").alias("peaks"))
        .select(
            "rule",
            F.col("threshold").cast("int"),
            F.sum("n").over(by_rule).alias("n_judged"),
            F.sum("n").over(by_threshold_desc).alias("n_alerts"),
            F.sum("peaks").over(by_threshold_desc).alias("n_hosts"),
        )
        .filter(F.col("threshold") >= lower)
    )


def _matches_any_rule(rules: Sequence[WindowRule]) -> Column:
    return reduce(or_, [rule.matches(F.col("key")) for rule in rules])


def compute_observed_values(stats: DataFrame, rules: Sequence[WindowRule]) -> DataFrame:
    """Return one row per window and matching rule, with the rule's statistic as ``observed``."""
    rule_structs = [
        F.when(
            (F.col("window_s") == rule.window.size_s) & rule.matches(F.col("key")),
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.severity).alias("severity"),
                F.lit(rule.wording).alias("wording"),
                F.lit(float(rule.threshold)).alias("threshold"),
                F.expr(STATISTICS[rule.statistic]).alias("observed"),
            ),
        )
        for rule in rules
    ]
    return stats.select("*", F.inline(F.array(*rule_structs))).filter(
        F.col("rule").isNotNull()
    )
