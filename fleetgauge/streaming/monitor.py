"""Entry point for the full streaming pipeline, where each job consumes its upstream's output."""

from pyspark.sql import SparkSession

from fleetgauge.operators.archive import DEFAULT_SOURCE
from fleetgauge.operators.rules import STANDARD_RULES, RuleSet
from fleetgauge.streaming import views
from fleetgauge.streaming.archiver import run_archiver
from fleetgauge.streaming.engine import run_alert_engine
from fleetgauge.streaming.intake import run_publisher
from fleetgauge.streaming.runner import AVAILABLE_NOW, Pace, Run


def run_live_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    label: str = DEFAULT_SOURCE,
    rules: RuleSet = STANDARD_RULES,
) -> dict[str, Run]:
    """Publish incoming snapshots, raise and archive their alerts, and update all dashboard views.

    Returns each job's run, keyed by its subdirectory name in ``output``. Each job has its own
    state, so a slow or stopped job only blocks its downstream jobs.
    """
    metric_log = f"{output}/metric_log"
    alert_log = f"{output}/alert_log"
    jobs = {
        "metric_log": (run_publisher, source, {}),
        "alert_log": (run_alert_engine, metric_log, {"rules": rules}),
        "archive": (run_archiver, alert_log, {"label": label}),
        "dashboard": (views.run_dashboard, metric_log, {}),
        "health": (views.run_log_health, metric_log, {"alert_log": alert_log}),
        "feed": (views.run_alert_feed, f"{output}/archive", {"from_archiver": True}),
    }
    runs: dict[str, Run] = {}
    try:
        for name, (run_job, job_source, options) in jobs.items():
            runs[name] = run_job(
                spark,
                job_source,
                f"{output}/{name}",
                f"{state}/{name}",
                pace,
                **options,
            )
            # Apply files_per_batch to snapshots only: files within a published batch are unordered.
            pace = Pace(pace.every)
    except BaseException:
        for run in runs.values():
            run.stop()
        raise
    return runs
