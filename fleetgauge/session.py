"""SparkSession setup and default configuration for fleetgauge jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Partitioned writes apply these to any session and never reset them, as other jobs may be writing.
WRITE_SETTINGS = {
    # Avoid a sort in tasks that write to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

FILE_SETTINGS = {
    **WRITE_SETTINGS,
    # Logs compress about 10x, so even a 1 MB file justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
}

SQL_SETTINGS = {
    **FILE_SETTINGS,
    # Only affects timestamp display: buckets and days are computed in UTC in any session.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("fleetgauge")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SQL_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the SQL settings that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
