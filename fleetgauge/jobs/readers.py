"""Consumer groups that read a log incrementally, each tracking its own offsets."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.operators.log_health import latest_committed_offsets
from fleetgauge.sources.logs import Offsets, is_after_offsets, get_latest_offsets
from fleetgauge.sources.segments import Segments


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer group and its starting position for partitions with no committed offset."""

    group_id: str
    from_end: bool
    topic: str = schemas.METRIC_TOPIC


# The alert engine must process every reading; the dashboard only needs new ones.
ALERT_ENGINE = ConsumerGroup("alert-engine", from_end=False)
DASHBOARD = ConsumerGroup("dashboard", from_end=True)


def get_resume_offsets(
    log: DataFrame, commits: DataFrame, group: ConsumerGroup
) -> Offsets:
    """Return the offsets after which the consumer group resumes reading."""
    group_commits = commits.filter(
        (F.col("group_id") == group.group_id) & (F.col("topic") == group.topic)
    )
    committed = {
        str(row.part_id): row.next_seq - 1
        for row in latest_committed_offsets(group_commits).collect()
    }
    return {**get_latest_offsets(log), **committed} if group.from_end else committed


def deliver(
    log: DataFrame,
    commits: DataFrame,
    group: ConsumerGroup,
    output_path: str,
    offsets_path: str,
) -> DataFrame:
    """Append the group's unread records to ``output_path``, commit offsets and return the batch.

    ``commits`` only sets the start of the first batch; later batches resume from ``offsets_path``.
    New offsets are derived from the records actually written, so a failure between the write and
    the commit neither duplicates nor skips a record.
    """
    spark = log.sparkSession
    output_store = Segments(spark, output_path)
    offset_store = Segments(spark, offsets_path)
    last_batch_id = offset_store.last()
    if last_batch_id is not None:
        commits = offset_store.read(schemas.COMMITS, last_batch_id)
    batch_id = 0 if last_batch_id is None else last_batch_id + 1

    start_offsets = get_resume_offsets(log, commits, group)
    output_store.append(log.filter(is_after_offsets(start_offsets)), batch_id)
    delivered = output_store.read(log.schema, batch_id)
    offset_store.append(
        _offsets_to_commits(
            spark, group, {**start_offsets, **get_latest_offsets(delivered)}
        ),
        batch_id,
    )
    return delivered


def _offsets_to_commits(
    spark: SparkSession, group: ConsumerGroup, offsets: Offsets
) -> DataFrame:
    columns = {
        "part_id": pa.array(map(int, offsets), pa.int64()),
        "next_seq": pa.array([seq + 1 for seq in offsets.values()], pa.int64()),
    }
    offsets_df = spark.createDataFrame(pa.table(columns)).coalesce(1)
    return offsets_df.select(
        F.lit(group.group_id).alias("group_id"),
        F.lit(group.topic).alias("topic"),
        *columns,
        F.current_timestamp().alias("committed_at"),
    )
