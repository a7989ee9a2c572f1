"""Streaming alert engine that hot-reloads its rule table."""

import json
import logging
import math
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.functions.times import (
    MIN_TIME_SENTINEL,
    HOUR_S,
    MICROS_PER_SECOND,
    bucket_start,
    is_window_closed,
)
from fleetgauge.operators import rule_table
from fleetgauge.operators.records import parse_metrics
from fleetgauge.operators.windows import keyed_samples, merged_statistics, statistics
from fleetgauge.schemas import SERIES
from fleetgauge.sources.logs import read_log_stream
from fleetgauge.sources.segments import Segments, read_files
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.workspace import materialize
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    for_each_batch,
    is_new_batch,
)

logger = logging.getLogger(__name__)

# Rules are persisted with each batch and sent to every task, so larger tables are rejected.
MAX_RULES = 100_000

Rule = dict[str, Any]


def run_rule_engine(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    *,
    rules: str,
    grace_s: int = 15,
) -> Run:
    """Evaluate the metric log against the latest rule table at ``rules`` as each window closes.

    The table (plain Parquet or a ``StoredTable``) is reloaded for every micro-batch. Open
    windows hold statistics for all series and depend on the rules only for their length, so a
    new or updated rule sees all data in those windows. A previously untracked window length takes
    effect from its first complete window. When a rule's length changes, its previous version
    still applies to old-length windows that start before then, leaving no gap in coverage.
    """
    alerts = Segments(spark, output)
    open_windows = StoredTable(spark, f"{state}/open_windows")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(open_windows, batch_id):
            return
        progress = open_windows.progress()
        prev_max_event_us = progress.get("clock_us", MIN_TIME_SENTINEL)
        previous_rules = progress.get("rules", [])
        current_rules = _read_rules(spark, rules, previous_rules)
        # Track window lengths for disabled and draft rules too, so enabling one misses no data.
        lengths = {
            rule["window_s"] for rule in current_rules if (rule["window_s"] or 0) > 0
        }
        tracked_since = {
            window_s: _next_window_start(prev_max_event_us, window_s)
            for window_s in lengths
        }
        tracked_since |= dict(progress.get("tracked_since_us", []))
        retired_rules = _get_retired_rules(
            previous_rules, current_rules, tracked_since, prev_max_event_us
        ) + progress.get("retired", [])
        tracked_since = {
            size: tracked_since[size]
            for size in lengths | {rule["window_s"] for rule in retired_rules}
        }

        partial_stats = _aggregate_window_slices(
            batch_df, tracked_since.keys() or [HOUR_S]
        )
        if open_windows.exists():
            partial_stats = partial_stats.unionByName(open_windows.read())
        windows = materialize(
            partial_stats.groupBy(*SERIES, "window_s", "window_start").agg(
                *merged_statistics(), F.max("newest_us").alias("newest_us")
            )
        )
        max_event_us = windows.agg(
            F.greatest(F.max("newest_us"), F.lit(prev_max_event_us))
        ).first()[0]
        window_s = F.col("window_s")
        start_us = F.unix_micros("window_start")
        tracked_since_map = F.from_json(
            F.lit(json.dumps(tracked_since)), "map<string, bigint>"
        )
        is_complete = start_us >= tracked_since_map[window_s.cast("string")]
        windows = windows.filter(
            is_complete & ~is_window_closed(window_s, grace_s, prev_max_event_us)
        )

        is_closed = is_window_closed(window_s, grace_s, max_event_us)
        effective_rules = [*filter(_is_active, current_rules), *retired_rules]
        alerts.append(
            _evaluate_rules(windows.filter(is_closed), effective_rules), batch_id
        )
        open_windows.replace(
            windows.filter(~is_closed),
            {
                "batch": batch_id,
                "clock_us": max_event_us,
                "rules": current_rules,
                "retired": [
                    version
                    for version in retired_rules
                    if version["until_us"] + grace_s * MICROS_PER_SECOND > max_event_us
                ],
                "tracked_since_us": list(tracked_since.items()),
            },
        )

    metrics = parse_metrics(read_log_stream(spark, source, pace.files_per_batch))
    samples = keyed_samples(metrics).select(*SERIES, "event_ts", "value")
    query = for_each_batch(samples, process_batch, output, state, pace)
    return Run(query, lambda: alerts.read(rule_table.CONFIGURED_ALERTS_SCHEMA))


def _read_rules(
    spark: SparkSession, path: str, previous_rules: list[Rule]
) -> list[Rule]:
    """Load and validate rules (see ``problem``). On a change, warn about invalid enabled rules."""
    table = StoredTable(spark, path)
    rules_df = (
        table.read() if table.exists() else read_files(spark, path, schemas.RULES)
    )
    rows = (
        rule_table.with_validation_error(rules_df)
        .orderBy("rule_id")
        .take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"{path} holds more than {MAX_RULES} rules")
    rules = [row.asDict() for row in rows]
    n_invalid = sum(bool(rule["enabled"] and rule["problem"]) for rule in rules)
    if n_invalid and json.dumps(rules) != json.dumps(previous_rules):
        logger.warning("%d enabled rules in %s can't be used", n_invalid, path)
    return rules


def _is_active(rule: Rule) -> bool:
    return bool(rule["enabled"]) and not rule["problem"]


def _next_window_start(timestamp_us: int, window_s: int) -> int:
    """Return the first window start strictly after ``timestamp_us``."""
    return (
        (timestamp_us // (window_s * MICROS_PER_SECOND) + 1)
        * window_s
        * MICROS_PER_SECOND
    )


def _get_retired_rules(
    previous_rules: list[Rule],
    current_rules: list[Rule],
    tracked_since: Mapping[int, int],
    max_event_us: int,
) -> list[Rule]:
    """Return the previous versions of rules whose window length just changed.

    Each has ``until_us`` set to the end of the last window it applies to.
    """
    new_lengths = {
        rule["rule_id"]: rule["window_s"] for rule in current_rules if _is_active(rule)
    }
    retired_rules = []
    for rule in filter(_is_active, previous_rules):
        new_length = new_lengths.get(rule["rule_id"], rule["window_s"])
        if new_length != rule["window_s"]:
            cutover_us = max(max_event_us, tracked_since[new_length] - 1)
            retired_rules.append(
                rule | {"until_us": _next_window_start(cutover_us, rule["window_s"])}
            )
    return retired_rules


def _aggregate_window_slices(samples: DataFrame, lengths: Collection[int]) -> DataFrame:
    """Pre-aggregate into panes sized to the GCD of ``lengths``, emitting each once per length."""
    pane_start = bucket_start("event_ts", math.gcd(*lengths)).alias("pane_start")
    return (
        samples.groupBy(*SERIES, pane_start)
        .agg(*statistics(), F.unix_micros(F.max("event_ts")).alias("newest_us"))
        .withColumn("window_s", F.explode(F.lit(sorted(lengths))))
        .withColumn("window_start", bucket_start("pane_start", F.col("window_s")))
        .drop("pane_start")
    )


def _evaluate_rules(windows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return triggered alerts. Rules are deduplicated by id and window length, keeping the first."""
    unique_rules = list(
        {(rule["rule_id"], rule["window_s"]): rule for rule in rules[::-1]}.values()
    )
    rules_array = F.from_json(
        F.lit(json.dumps(unique_rules)),
        f"array<struct<{schemas.RULES}, until_us bigint>>",
    )
    rules_df = windows.sparkSession.range(1, numPartitions=1).select(
        F.inline(rules_array)
    )
    pattern_lengths = F.lit(
        sorted({len(rule["key_pattern"]) for rule in unique_rules})
    ).cast("array<int>")
    matched_df = rule_table.join_matching_rules(
        windows, F.broadcast(rules_df), pattern_lengths
    )
    is_effective = F.coalesce(
        F.unix_micros("window_start") < F.col("until_us"), F.lit(True)
    )
    return rule_table.filter_threshold_breaches(matched_df.filter(is_effective))
