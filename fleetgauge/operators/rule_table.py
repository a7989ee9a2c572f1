"""Table-driven window rules that users can update without code changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.numbers import exceeds, is_finite
from fleetgauge.operators.rules import STATISTICS
from fleetgauge.operators.windows import keyed_samples, multi_window_stats
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

CONFIGURED_ALERTS_SCHEMA = (
    "rule_id bigint, host_id bigint, key string, window_start timestamp, rule_name string, "
    "severity string, n bigint, observed double"
)


def with_validation_error(rules: DataFrame) -> DataFrame:
    """Add ``problem``: the rule's first validation error, or null if it is valid."""

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    return rules.withColumn(
        "problem",
        F.when(
            F.col("key_pattern").isNull() | F.col("is_prefix").isNull(), "no_pattern"
        )
        .when(is_false_or_null(F.col("window_s") > 0), "bad_window")
        .when(is_false_or_null(is_finite("threshold")), "bad_threshold")
        .when(
            is_false_or_null(F.col("statistic").isin(*STATISTICS)), "unknown_statistic"
        ),
    )


def active_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that are enabled and valid."""
    return (
        with_validation_error(rules)
        .filter(F.col("enabled") & F.col("problem").isNull())
        .drop("problem")
    )


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Return the enabled rules that fail validation, with the error in ``problem``."""
    return with_validation_error(rules).filter(
        F.col("enabled") & F.col("problem").isNotNull()
    )


def match_keys(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct ``key`` to its matching active rules and materialize the result."""
    rules = active_rules(rules)
    pattern_lengths = rules.agg(F.collect_set(F.length("key_pattern"))).scalar()
    return materialize(
        join_matching_rules(df.select("key").distinct(), rules, pattern_lengths)
    )


def join_matching_rules(
    df: DataFrame, rules: DataFrame, pattern_lengths: Column
) -> DataFrame:
    """Join rows to the rules matching their ``key``, using shared columns as extra join keys.

    Each key is truncated to every pattern length in use. This turns prefix matching into an
    equi-join and avoids a cross join of keys and rules.
    """
    key = F.col("key")
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left(key, length))
    )
    return (
        df.withColumn("lengths", pattern_lengths)
        .select(*df.columns, F.explode(prefixes).alias("key_pattern"))
        .join(
            rules,
            ["key_pattern", *(name for name in rules.columns if name in df.columns)],
        )
        .filter(F.col("is_prefix") | (key == F.col("key_pattern")))
        .filter(~key.eqNullSafe(F.col("key_except")))
        .drop("key_pattern", "is_prefix", "key_except", "enabled")
    )


def filter_threshold_breaches(
    matched_stats: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the (window, rule) pairs whose statistic exceeds the rule's threshold."""
    observed = F.coalesce(
        *[
            F.when(F.col("statistic") == name, F.expr(expr))
            for name, expr in STATISTICS.items()
        ]
    )
    return (
        matched_stats.withColumn("observed", observed)
        .filter(exceeds("observed", F.col("threshold")))
        .select(*StructType.fromDDL(CONFIGURED_ALERTS_SCHEMA).names, *extra_columns)
    )


def configured_alerts(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate the rule table. Rules with the same key and window size share their statistics."""
    return filter_threshold_breaches(_matched_window_stats(samples, rules))


def rule_versions(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Return all rule versions (SCD Type 2), effective from ``edited_at`` until ``replaced_at``.

    The original version has a null ``edit_id`` and ``edited_at``, and the latest has a null
    ``replaced_at``. Edits with the same timestamp are ordered by ascending ``edit_id``.
    """
    by_edit_order = Window.partitionBy("rule_id").orderBy("edited_at", "edit_id")
    versions = edits.unionByName(rules, allowMissingColumns=True)
    return versions.withColumn("replaced_at", F.lead("edited_at").over(by_edit_order))


def versioned_alerts(samples: DataFrame, versions: DataFrame) -> DataFrame:
    """Evaluate each window against the ``rule_versions`` in effect at the window start."""
    start = F.col("window_start")
    is_effective = (start >= F.coalesce("edited_at", start)) & F.coalesce(
        start < F.col("replaced_at"), F.lit(True)
    )
    return filter_threshold_breaches(
        _matched_window_stats(samples, versions).filter(is_effective), "edit_id"
    )


def _matched_window_stats(samples: DataFrame, rules: DataFrame) -> DataFrame:
    samples = keyed_samples(samples).select("host_id", "key", "event_ts", "value")
    matches = match_keys(samples, rules)
    window_sizes = matches.select("key", "window_s").distinct()
    stats = multi_window_stats(join_lookup(samples, window_sizes, ["key"]))
    return join_lookup(stats, matches, ["key", "window_s"])
