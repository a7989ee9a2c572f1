"""Plans for writing the alert archive and parsing legacy archives."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.loading import load_legacy_archive
from fleetgauge.operators import archive
from fleetgauge.plans.locations import stream_locations
from fleetgauge.sources.tables import read_table
from fleetgauge.sources.workspace import new_scratch_path
from fleetgauge.streaming.archiver import run_archiver
from fleetgauge.streaming.intake import run_line_copy


def archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archiver on the alert log, and read back the archived lines.

    The archive is retained longer than the log. Every alert, regardless of severity or other fields,
    is written as one line of text with a source label added and the timestamp removed.
    """
    archiver_run = run_archiver(spark, *stream_locations(spark, data_dir, "alert_log"))
    return archiver_run.result().drop("alert_id")


def add_static_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log with a source label set in every JSON object payload.

    The label identifies an alert's origin when several systems share an archive.
    """
    log_df = read_table(spark, data_dir, "alert_log")
    return archive.add_static_field(log_df, archive.DEFAULT_SOURCE)


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log with the timestamp removed from every JSON object payload.

    Consumers receive only the fields they need. The remaining fields are unchanged.
    """
    return archive.drop_fields(read_table(spark, data_dir, "alert_log"))


def tail_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines from the archive files, trimming whitespace and dropping blank lines.

    Each run reads incrementally, so consumers can tail a growing archive.
    """
    return run_line_copy(
        spark, *stream_locations(spark, data_dir, "archive_lines")
    ).result()


def parse_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text lines of legacy archives into an audit table.

    Auditors can then query by severity, component and source. Malformed lines are retained with
    ``parsed`` set to false.
    """
    lines_df = read_table(spark, data_dir, "archive_lines")
    return load_legacy_archive(lines_df, new_scratch_path(spark, "audit"))


def archive_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise legacy archives by alert template, derived by masking the numbers in each line.

    The lines have no rule field, but their text identifies the rule. Each template includes its
    first matching line as an example.
    """
    return archive.line_templates(read_table(spark, data_dir, "archive_lines"))
