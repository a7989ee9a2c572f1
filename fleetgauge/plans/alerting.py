"""Plans for batch, replay and streaming alert generation, and for rule tuning."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import backfill, loading, publishing
from fleetgauge.jobs.monitor import run_monitor
from fleetgauge.operators import records, replay, rule_table, rules
from fleetgauge.operators.windows import finite_samples
from fleetgauge.plans.locations import stream_locations
from fleetgauge.sources.logs import read_log
from fleetgauge.sources.tables import read_table, read_tables, table_path
from fleetgauge.sources.workspace import new_scratch_path
from fleetgauge.streaming import watchers
from fleetgauge.streaming.engine import run_alert_engine
from fleetgauge.streaming.exact_engine import run_exact_engine
from fleetgauge.streaming.rule_reload import run_rule_engine
from fleetgauge.streaming.runner import Run


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for all five rules from historical samples into one table.

    Use this after a rule change or an engine outage. Late readings are included, all windows close
    at the end of the input, and ``observed`` is the value that exceeded the threshold.
    """
    return backfill.backfill_alerts(
        _read_samples(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def instant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every stored RAM or disk reading above 95%.

    These are too urgent for windowing, so each reading raises its own critical alert. Readings are
    matched on the payload's component, not the record key.
    """
    return rules.sample_alerts(finite_samples(_read_samples(spark, data_dir)))


def cpu_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for 40-second windows in which a host's total CPU load averaged above 85%.

    Averaging prevents a short spike from triggering this critical alert.
    """
    return rules.window_alerts(_read_samples(spark, data_dir), [rules.CPU_OVERLOAD])


def core_saturation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for 40-second windows in which a core's load averaged above 90%.

    A single saturated core barely affects total load, but often indicates a thread stuck in a loop.
    """
    return rules.window_alerts(_read_samples(spark, data_dir), [rules.CORE_SATURATION])


def core_flapping_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for 40-second windows in which a core's load range exceeded 80 points.

    This detects unstable load, which a mean would hide.
    """
    return rules.window_alerts(_read_samples(spark, data_dir), [rules.CORE_FLAPPING])


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all three CPU rules in one pass; a window can trigger two of them.

    The rules share their window aggregates, so this costs about the same as a single rule.
    """
    return rules.window_alerts(_read_samples(spark, data_dir), rules.CPU_RULES)


def ram_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for clock hours in which a host's memory usage averaged above 80%.

    Sustained high usage suggests a leak. ``memory_leak_trend`` checks whether usage is growing.
    """
    return rules.window_alerts(_read_samples(spark, data_dir), [rules.RAM_HOURLY])


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical alerts to an alert log as keyed JSON, and read the log back.

    This delivers backfilled alerts to the same consumers as streaming alerts. Each alert is
    timestamped with the time its condition was observed.
    """
    log_path = new_scratch_path(spark, "alert-log")
    publishing.publish_alerts(
        rules.alerts_with_lineage(_read_samples(spark, data_dir)), log_path
    )
    return records.validate_alerts(read_log(spark, log_path)).select(
        "host_id",
        "key",
        "event_ts",
        "emitted_at",
        "component_id",
        "severity",
        "message",
    )


def replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay samples in arrival order and return the alerts a per-record engine would have raised.

    Use this to explain why an alert did or didn't fire. Stream time is tracked per partition.
    Samples arriving after a window's grace period are excluded from it, and open windows emit nothing.
    """
    return replay.replay_alerts(_read_samples(spark, data_dir)).drop("key", "message")


def repair_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window alerts to raise, retract or revise because of late-arriving readings.

    The streaming engine evaluated these windows on incomplete data. ``live_observed`` is the value
    it computed, and ``observed`` is the value recomputed from all samples.
    """
    return replay.late_alert_repairs(_read_samples(spark, data_dir))


def configured_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-defined rule table on historical samples, and report invalid rules.

    Users can add or edit a window rule without code changes. Returns one row per rule, series and
    window that exceeds the rule's threshold.
    """
    rules_df = read_table(spark, data_dir, "alert_rules")
    backfill.report_unusable_rules(rules_df, new_scratch_path(spark, "unusable-rules"))
    return rule_table.configured_alerts(_read_samples(spark, data_dir), rules_df)


def rule_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the metric log against the user-defined rules as of each window's start.

    This explains past alerts after a rule has been edited. ``edit_id`` identifies the rule version
    that fired, and is null for the original version.
    """
    log_df, rules_df, edits_df = read_tables(
        spark, data_dir, "metric_log", "alert_rules", "rule_edits"
    )
    metrics_df = loading.load_metrics(
        log_df, new_scratch_path(spark, "metrics")
    ).accepted
    return rule_table.versioned_alerts(
        metrics_df, rule_table.rule_versions(rules_df, edits_df)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each rule would raise at every threshold from 50 to 100.

    This backtest shows how noisy a threshold would be before it pages anyone.
    """
    return rules.threshold_sweep(_read_samples(spark, data_dir))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert engine on the metric log, and read back the resulting alert log.

    This is the streaming version of the five rules. A window is evaluated after its grace period,
    so the latest windows stay open. No alerts are lost or duplicated across restarts.
    """
    return _read_raised_alerts(
        run_alert_engine(spark, *stream_locations(spark, data_dir, "metric_log"))
    )


def stream_exact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the engine that evaluates lateness per record and partition, and read back its alerts.

    This is the streaming version of ``replay_alerts``, for when alerts must be reproducible: the
    same log always produces the same alerts, regardless of record lateness or batch boundaries.
    """
    return _read_raised_alerts(
        run_exact_engine(spark, *stream_locations(spark, data_dir, "metric_log"))
    )


def stream_rule_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the engine that reloads the user-defined window rules for every micro-batch.

    Edits take effect without a restart: a window is evaluated against the rules in effect when it
    closes, 15 seconds after its end.
    """
    locations = stream_locations(spark, data_dir, "metric_log")
    return run_rule_engine(
        spark, *locations, rules=table_path(data_dir, "alert_rules")
    ).result()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a previously active host sends no records for five minutes.

    A host that is down exceeds no threshold, so no other rule detects it. Any record counts as a
    heartbeat, and the timeout uses only event time.
    """
    locations = stream_locations(spark, data_dir, "metric_log")
    return watchers.run_silence_alerts(spark, *locations).result()


def stream_alert_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit RAM and disk alert events that fire above 95% and resolve below 90%.

    Each incident produces two events instead of one alert per reading, and the hysteresis between
    the thresholds prevents flapping. ``episode`` links the two events.
    """
    locations = stream_locations(spark, data_dir, "metric_samples")
    return watchers.run_alert_lifecycle(spark, *locations).result()


def monitor_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshots, raise and archive their alerts, and count the archived alerts.

    This runs the full pipeline. Each stage reads the persisted output of the previous stage, so a
    rerun resumes where an interrupted run stopped.
    """
    snapshots_path = table_path(data_dir, "host_snapshots")
    return run_monitor(spark, snapshots_path, new_scratch_path(spark, "monitor"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _read_raised_alerts(engine_run: Run) -> DataFrame:
    return records.with_alert_fields(engine_run.result()).select(
        "host_id", "rule", "component_id", "severity", "event_ts", "observed", "message"
    )
