"""Batch replay of a stored log with the semantics of a record-at-a-time streaming engine.

The engine keeps one event-time clock per partition: the maximum event time seen so far. A window
closes when the clock reaches its deadline, the window end plus the grace period. Later arrivals
are dropped, and a window that never closes is never emitted.

A log has only a few partitions regardless of its size, so they are never scanned sequentially. A
window is closed by the first record whose event time reaches its deadline, and a record is late
if and only if its offset exceeds that closing offset. The closing offsets table grows with the
time range rather than the data volume, so the log is joined to it without a sort or a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import exceeds
from fleetgauge.functions.times import (
    HOUR_WINDOW,
    SHORT_WINDOW,
    TumblingWindow,
    bucket_start,
    add_seconds,
)
from fleetgauge.operators.rules import (
    STANDARD_RULES,
    RuleSet,
    evaluate_window_rules,
    compute_observed_values,
    sample_alerts,
    with_rule_windows,
)
from fleetgauge.operators.windows import (
    finite_samples,
    keyed_samples,
    merged_statistics,
    sample_statistics,
    statistics,
)
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.primitives.scans import largest, with_running_aggregates
from fleetgauge.schemas import SERIES
from fleetgauge.sources.workspace import materialize

GRACE_CHOICES_S = (0, 1, 5, 15, 60, 300, 3600)

# Schemas of the state needed to resume a replay.
CLOCKS_SCHEMA = "part_id bigint, clock_ts timestamp"
OPEN_WINDOWS_SCHEMA = (
    "part_id bigint, host_id bigint, key string, window_s int, window_start timestamp, "
    "n bigint, sum_value double, min_value double, max_value double"
)

_PARTITION_WINDOW = ("part_id", "window_s", "window_start")
_RECORDS_PER_BLOCK = 10_000
# Offsets are unique within a partition, so block width bounds the row count regardless of skew.
_MAX_BLOCK_WIDTH = 2**21
_SENTINEL_OFFSET = -(2**62)


def closing_offsets(log: DataFrame, windows: Sequence[TumblingWindow]) -> DataFrame:
    """Compute ``closed_by``, the offset of the record that closed each window (null if open).

    Returns one row for every ``part_id``, ``window_s``, ``grace_s`` and ``window_start`` that has
    at least one record.
    """
    by_partition = Window.partitionBy("part_id")
    arrivals = _first_offsets_per_slice(log, windows).withColumn(
        "previous_ts", F.lag("event_ts").over(by_partition.orderBy("event_ts"))
    )
    # Emit one deadline row per window, to be ordered by time with the partition's arrivals.
    new_windows = [
        F.when(
            ~window.start().eqNullSafe(window.start("previous_ts")), window.as_struct()
        )
        for window in windows
    ]
    is_arrival = F.col("pos") == 0
    deadline = add_seconds(
        "window_start", F.col("kind.window_s") + F.col("kind.grace_s")
    )
    by_time_desc = by_partition.orderBy(F.coalesce(deadline, "event_ts").desc())
    return (
        arrivals.select(
            "*", F.posexplode(F.array(F.lit(None), *new_windows)).alias("pos", "kind")
        )
        .filter(is_arrival | F.col("kind").isNotNull())
        .withColumn("window_start", bucket_start("event_ts", F.col("kind.window_s")))
        .withColumn(
            "closed_by", F.min(F.when(is_arrival, F.col("seq"))).over(by_time_desc)
        )
        .filter(~is_arrival)
        .select("part_id", "kind.*", "window_start", "closed_by")
    )


def drop_late(log: DataFrame, window: TumblingWindow = SHORT_WINDOW) -> DataFrame:
    """Drop records that arrived after their window closed."""
    return (
        _with_closing_offset(log, log, window).filter(~_is_late()).select(*log.columns)
    )


def closed_windows(
    samples: DataFrame, window: TumblingWindow = SHORT_WINDOW
) -> DataFrame:
    """Return each closed window's final statistics and its count of dropped late samples."""
    on_time_value = F.when(~_is_late(), F.col("value"))
    return (
        _with_closing_offset(keyed_samples(samples), samples, window)
        .filter(F.col("closed_by").isNotNull())
        .groupBy("part_id", "host_id", "key", "window_start")
        .agg(*statistics(on_time_value), F.count_if(_is_late()).alias("n_dropped"))
        .filter(F.col("n") > 0)
        .drop("sum_value")
    )


def replay_alerts(samples: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Return the alerts the streaming engine would raise. Only window rules ignore late samples."""
    scope = ("part_id", "host_id")
    closed_stats = replay_window_stats(samples, rules).filter("closed")
    instant = sample_alerts(finite_samples(samples), rules.sample_rule, scope)
    return instant.unionByName(
        evaluate_window_rules(closed_stats, rules.window_rules, scope)
    )


def replay_window_stats(
    samples: DataFrame,
    rules: RuleSet,
    clocks: DataFrame | None = None,
    open_windows: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the on-time samples in each rule window and flag whether it is ``closed``.

    To resume from an earlier batch, pass its ``final_clocks`` and the windows it left open.
    """
    arrivals = _prepend_clock_records(
        samples.select("part_id", "seq", "event_ts"), clocks
    )
    partial_stats = with_rule_windows(samples, rules.window_rules).select(
        "part_id",
        *SERIES,
        "window_s",
        bucket_start("event_ts", F.col("window_s")).alias("window_start"),
        *sample_statistics(),
        "seq",
    )
    if open_windows is not None:
        previous_stats = open_windows.withColumn("seq", F.lit(_SENTINEL_OFFSET))
        arrivals = arrivals.union(
            previous_stats.select("part_id", "seq", "window_start")
        )
        partial_stats = partial_stats.unionByName(previous_stats)
    offsets = materialize(closing_offsets(arrivals, rules.windows).drop("grace_s"))
    return (
        join_lookup(partial_stats, offsets, _PARTITION_WINDOW)
        .filter(~_is_late())
        .groupBy(
            *_PARTITION_WINDOW, *SERIES, F.col("closed_by").isNotNull().alias("closed")
        )
        .agg(*merged_statistics())
    )


def late_alert_repairs(
    samples: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return the window alerts to ``raise``, ``retract`` or ``revise`` given the late samples.

    A single aggregation computes each window's statistics with and without its late samples.
    """
    offsets = materialize(closing_offsets(samples, rules.windows).drop("grace_s"))
    windowed = with_rule_windows(samples, rules.window_rules).withColumn(
        "window_start", bucket_start("event_ts", F.col("window_s"))
    )
    stats_variants = F.array(
        F.struct(
            F.lit(True).alias("is_live"),
            *statistics(F.when(~_is_late(), F.col("value"))),
        ),
        F.struct(F.lit(False).alias("is_live"), *statistics()),
    )
    affected_windows = (
        join_lookup(windowed, offsets, _PARTITION_WINDOW)
        .groupBy(*_PARTITION_WINDOW, *SERIES)
        .agg(F.count_if(_is_late()).alias("n_late"), stats_variants.alias("views"))
        .filter(F.col("n_late") > 0)
        .select("*", F.inline("views"))
        .withColumn("window_end", add_seconds("window_start", F.col("window_s")))
    )
    is_live = F.col("is_live")
    observed = F.col("observed")
    fired_live, fires_now = (
        exceeds(c, F.col("threshold")) for c in ("live_observed", "observed")
    )
    action = (
        F.when(~fires_now, "retract")
        .when(fired_live, "revise")
        .otherwise("raise")
        .alias("action")
    )
    alert_keys = ("part_id", *SERIES, "rule", "window_end")
    return (
        compute_observed_values(affected_windows, rules.window_rules)
        .groupBy(*alert_keys, "n_late", "threshold")
        .agg(
            F.max(F.when(is_live, observed)).alias("live_observed"),
            F.max(F.when(~is_live, observed)).alias("observed"),
        )
        .filter(fired_live | fires_now)
        .select(*alert_keys, action, "n_late", "live_observed", "observed")
    )


def grace_sweep(
    log: DataFrame,
    sizes_s: Sequence[int] = (SHORT_WINDOW.size_s, HOUR_WINDOW.size_s),
    grace_periods_s: Sequence[int] = GRACE_CHOICES_S,
) -> DataFrame:
    """Count late records and affected hosts per partition, window size and grace period.

    Grace periods are pivoted into columns while counting, to avoid duplicating records for each.
    """
    windows = [
        TumblingWindow(size_s, grace_s)
        for size_s in sizes_s
        for grace_s in grace_periods_s
    ]
    grace_columns = {grace_s: f"grace_{grace_s}" for grace_s in grace_periods_s}
    pivot_aggs = [
        F.min(F.when(F.col("grace_s") == grace_s, F.col("closed_by"))).alias(name)
        for grace_s, name in grace_columns.items()
    ]
    offsets = materialize(
        closing_offsets(log, windows).groupBy(*_PARTITION_WINDOW).agg(*pivot_aggs)
    )
    windowed = log.withColumn("window_s", F.explode(F.lit(list(sizes_s)))).withColumn(
        "window_start", bucket_start("event_ts", F.col("window_s"))
    )
    late_counts = [
        F.count_if(_is_late(name)).alias(name) for name in grace_columns.values()
    ]
    counts_by_grace = [
        F.struct(F.lit(grace_s).alias("grace_s"), F.col(name).alias("n_late"))
        for grace_s, name in grace_columns.items()
    ]
    return (
        join_lookup(windowed, offsets, _PARTITION_WINDOW)
        .groupBy("part_id", "window_s", "host_id")
        .agg(F.count("*").alias("n_records"), *late_counts)
        .select("part_id", "window_s", "n_records", F.inline(F.array(*counts_by_grace)))
        .groupBy("part_id", "window_s", "grace_s")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_late").alias("n_late"),
            F.count_if(F.col("n_late") > 0).alias("n_hosts"),
        )
    )


def late_records(log: DataFrame, clocks: DataFrame | None = None) -> DataFrame:
    """Return records that were late for their short window, with the partition clock on arrival.

    ``missed_hour`` flags those that were also late for their hourly window. ``clocks`` holds the
    ``final_clocks`` of earlier batches. The clock is a running maximum over blocks of offsets.
    """
    block_widths = [_block_width(log), _MAX_BLOCK_WIDTH]
    clock_agg = {"clock_ts": largest("event_ts")}
    return (
        with_running_aggregates(
            _prepend_clock_records(log, clocks),
            ["part_id"],
            F.col("seq"),
            clock_agg,
            block_widths,
        )
        .filter(SHORT_WINDOW.is_closed("clock_ts"))
        .select(
            *log.columns,
            "clock_ts",
            HOUR_WINDOW.is_closed("clock_ts").alias("missed_hour"),
        )
    )


def final_clocks(log: DataFrame, clocks: DataFrame | None = None) -> DataFrame:
    """Return each partition's maximum event time, resuming from earlier ``clocks`` if given."""
    return (
        _prepend_clock_records(log, clocks)
        .groupBy("part_id")
        .agg(F.max("event_ts").alias("clock_ts"))
    )


def _prepend_clock_records(log: DataFrame, clocks: DataFrame | None) -> DataFrame:
    """Prepend a sentinel record that initializes each partition's clock and is never late."""
    if clocks is None:
        return log
    sentinels = clocks.select(
        "part_id",
        F.lit(_SENTINEL_OFFSET).alias("seq"),
        F.col("clock_ts").alias("event_ts"),
    )
    return log.unionByName(sentinels, allowMissingColumns=True)


def _first_offsets_per_slice(
    log: DataFrame, windows: Sequence[TumblingWindow]
) -> DataFrame:
    """Return the start and first offset of each time slice in each partition.

    Event time is sliced at every window boundary and deadline.
    """
    boundaries = {
        (w.size_s, lag_s % w.size_s) for w in windows for lag_s in (0, w.grace_s)
    }
    starts = [
        add_seconds(bucket_start(add_seconds("event_ts", -lag_s), size_s), lag_s)
        for size_s, lag_s in sorted(boundaries)
    ]
    slice_start = F.greatest(*starts) if len(starts) > 1 else starts[0]
    return log.groupBy("part_id", slice_start.alias("event_ts")).agg(
        F.min("seq").alias("seq")
    )


def _block_width(log: DataFrame) -> int:
    """Estimate how many offsets span ``_RECORDS_PER_BLOCK`` records, allowing for offset gaps."""
    span = F.max("seq").cast("double") - F.min("seq") + 1
    partition_stats = log.groupBy("part_id").agg(
        span.alias("span"), F.count("*").alias("n")
    )
    mean_gap = partition_stats.agg(F.sum("span") / F.sum("n")).first()[0] or 1
    return min(int(max(mean_gap, 1) * _RECORDS_PER_BLOCK), _MAX_BLOCK_WIDTH)


def _with_closing_offset(
    df: DataFrame, log: DataFrame, window: TumblingWindow
) -> DataFrame:
    offsets = materialize(closing_offsets(log, [window]).drop("window_s", "grace_s"))
    windowed = df.withColumn("window_start", window.start())
    return join_lookup(windowed, offsets, ["part_id", "window_start"])


def _is_late(closed_by: str = "closed_by") -> Column:
    return F.coalesce(F.col("seq") > F.col(closed_by), F.lit(False))
