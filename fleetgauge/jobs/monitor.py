"""End-to-end batch pipeline for a set of snapshots: publish, alert, archive and summarise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.functions.times import is_epoch_seconds
from fleetgauge.jobs.loading import load_metrics
from fleetgauge.jobs.publishing import publish_alerts, publish_snapshots
from fleetgauge.operators.archive import DEFAULT_SOURCE
from fleetgauge.operators.rules import STANDARD_RULES, RuleSet, alerts_with_lineage
from fleetgauge.sources.segments import Segments
from fleetgauge.streaming.archiver import run_archiver


def run_monitor(
    spark: SparkSession,
    snapshots_path: str,
    output_path: str,
    source: str = DEFAULT_SOURCE,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Run all stages, writing under ``output_path``, and return counts of archived alerts.

    Each stage reads the previous stage's output and is idempotent. A rerun skips completed stages,
    and new snapshots append to the archive. All windows close at the end of the input. Readings
    with implausible timestamps are published but raise no alerts.
    """
    metric_log = f"{output_path}/metric_log"
    alert_log = f"{output_path}/alert_log"
    tag = publish_snapshots(spark, snapshots_path, metric_log)
    metric_segment, alert_segment = (
        Segments(spark, path).number_of(tag) for path in (metric_log, alert_log)
    )
    if metric_segment is not None and alert_segment is None:
        records_df = Segments(spark, metric_log).read(schemas.LOG, metric_segment)
        metrics_df = load_metrics(records_df, f"{output_path}/metrics").accepted
        alerts_df = alerts_with_lineage(
            metrics_df.filter(is_epoch_seconds("timestamp")), rules
        )
        publish_alerts(alerts_df, alert_log, tag)
    Segments(spark, alert_log).create()
    archiver_run = run_archiver(
        spark, alert_log, f"{output_path}/archive", f"{output_path}/state", label=source
    )
    return (
        archiver_run.result()
        .groupBy("host_id", "component_id", "severity", "source")
        .agg(F.count("*").alias("n_alerts"))
    )
