"""Record-level retention for a stored log, rewriting at most one partition."""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR_S, bucket_number
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.logs import get_new_records
from fleetgauge.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# Retention period for raw metric records.
RETENTION = timedelta(hours=24)

_PARTITION_S = 6 * HOUR_S


class RetentionResult(NamedTuple):
    """The retained records and the folders awaiting cleanup after a retention run."""

    records: DataFrame
    # Unreferenced folders from earlier runs, to be deleted by the storage owner.
    retired_folders: list[str]

    @property
    def is_complete(self) -> bool:
        """Whether the expired records have also been physically deleted."""
        return not self.retired_folders


def apply_retention(
    spark: SparkSession,
    location: str,
    as_of: datetime,
    keep: timedelta = RETENTION,
    log: DataFrame | None = None,
) -> RetentionResult:
    """Expire the table's records whose event time is before ``as_of - keep``.

    If ``log`` is given, its new records are ingested first. Fully expired partitions are dropped
    without being read, and only the partition containing the cutoff is rewritten. The change is
    committed before any file is deleted, so an interrupted run loses no live records.

    A run deletes only files that it wrote. Those from earlier runs are listed in a ``_retired-*``
    manifest in the table's folder, and retention is incomplete until their owner deletes them.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    if keep < timedelta(0):
        raise ValueError("the retention period can't be negative")
    table = StoredTable(spark, location, bucket_number("event_ts", _PARTITION_S))
    if log is not None:
        new_records, offsets = get_new_records(log, table.progress().get("offsets", {}))
        table.upsert(
            new_records, merge=lambda records: records, progress={"offsets": offsets}
        )

    cutoff = as_of - keep
    cutoff_partition = int(cutoff.timestamp() // _PARTITION_S)
    expired = [
        partition for partition in table.partitions() if partition < cutoff_partition
    ]
    boundary_df = table.read([cutoff_partition])
    is_live = F.col("event_ts") >= cutoff
    if not boundary_df.filter(~is_live).isEmpty():
        table.replace_partitions(
            boundary_df.filter(is_live), emptied=[*expired, cutoff_partition]
        )
    elif expired:
        table.replace_partitions(boundary_df.limit(0), emptied=expired)

    result = RetentionResult(table.read(), table.vacuum())
    if not result.is_complete:
        folder = Folder(spark, location)
        manifest_name = folder.fresh_name("_retired-")
        folder.write_text(
            manifest_name, "".join(f"{path}\n" for path in result.retired_folders)
        )
        logger.warning(
            "retention is incomplete: clear the folders in %s",
            folder.path(manifest_name),
        )
    return result
