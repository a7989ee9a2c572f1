"""Validate raw input, load it into typed tables and quarantine invalid records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import archive, records, snapshots
from fleetgauge.sources.stored import write_with_quarantine, write_table


class LoadResult(NamedTuple):
    """The accepted and quarantined rows of a load, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def load_metrics(log_df: DataFrame, path: str) -> LoadResult:
    """Write valid metrics as typed rows; quarantine the rest with their raw payload and reason."""
    valid_df, invalid_df = write_with_quarantine(
        records.validate_metrics(log_df), path, F.col("reason").isNull()
    )
    return LoadResult(
        valid_df.select(*records.METRIC_COLUMNS),
        invalid_df.select(*records.REJECT_COLUMNS),
    )


def load_alerts(log_df: DataFrame, path: str) -> LoadResult:
    """Write valid alerts as typed rows; quarantine the rest with their raw payload and reason."""
    valid_df, invalid_df = write_with_quarantine(
        records.validate_alerts(log_df), path, F.col("reason").isNull()
    )
    return LoadResult(
        valid_df.select(*records.ALERT_COLUMNS),
        invalid_df.select(*records.REJECT_COLUMNS),
    )


def load_snapshots(snapshots_df: DataFrame, path: str) -> LoadResult:
    """Write snapshots that are valid for publishing; quarantine the rest with their ``verdict``."""
    validated_df = snapshots.with_verdict(snapshots_df)
    return LoadResult(
        *write_with_quarantine(validated_df, path, F.col("verdict") == snapshots.OK)
    )


def load_legacy_archive(lines_df: DataFrame, path: str) -> DataFrame:
    """Parse the numbered lines of a legacy text archive and write them to an audit table."""
    return write_table(archive.parse_legacy_lines(lines_df), path)
