"""Partitioned logs of keyed records, backed by a Kafka topic or a directory of Parquet files."""

import json
import logging
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.sources import kafka
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.segments import Segments, read_file_stream, read_files
from fleetgauge.sources.workspace import materialize

logger = logging.getLogger(__name__)

# The highest offset seen per partition. Keys are strings so the mapping round-trips through JSON.
Offsets = Mapping[str, int]

# Marker file that a streaming job writes to its output directory.
WRITER_ID = "_writer_id"

_START_FILE = "start.json"
# monotonically_increasing_id() stores the row index within a Spark partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def read_log(
    spark: SparkSession, location: str, schema: str = schemas.LOG
) -> DataFrame:
    """Read all records currently in the log. Kafka supplies only ``IDENTIFIED_LOG`` columns."""
    if topic := kafka.Topic.at(location):
        options = topic.read_options(spark.sparkContext.defaultParallelism)
        return kafka.from_messages(spark.read.load(format="kafka", **options), schema)
    return read_files(spark, location, schema)


def read_log_stream(
    spark: SparkSession,
    location: str,
    files_per_batch: int | None = None,
    schema: str = schemas.LOG,
) -> DataFrame:
    """Stream the log from its earliest record."""
    if topic := kafka.Topic.at(location):
        return _read_topic_stream(spark, topic, schema, from_end=False)
    return read_file_stream(spark, location, schema, files_per_batch)


def read_log_stream_from_latest(
    spark: SparkSession,
    location: str,
    state_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the records added to the log since ``state_dir`` was first used."""
    if topic := kafka.Topic.at(location):
        return _read_topic_stream(spark, topic, schemas.LOG, from_end=True)
    state = Folder(spark, state_dir)
    if not state.exists(_START_FILE):
        state.write_text(
            _START_FILE, json.dumps(get_latest_offsets(read_log(spark, location)))
        )
    start_offsets = json.loads(state.read_text(_START_FILE))
    return read_log_stream(spark, location, files_per_batch).filter(
        is_after_offsets(start_offsets)
    )


def append_records(
    df: DataFrame,
    location: str,
    batch_id: int,
    encode: Callable[[DataFrame], DataFrame] = lambda records: records,
    tag: str | None = None,
) -> None:
    """Apply the row-wise ``encode`` transform and append the records, preserving row order.

    File-backed logs write each ``batch_id`` exactly once, continuing from the last offset.
    Kafka accepts a replayed batch again, so delivery there is at least once.
    """
    if topic := kafka.Topic.at(location):
        kafka.to_messages(encode(df)).write.save(
            format="kafka", **topic.write_options()
        )
        return
    log = Segments(df.sparkSession, location)
    last_id = log.last()
    if last_id is not None and batch_id <= last_id:
        logger.warning(
            "%s has reached batch %d; batch %d is skipped", location, last_id, batch_id
        )
        return
    # Materialize the input so the count and write passes see the same records in each partition.
    records = encode(materialize(df))
    task_id = F.spark_partition_id()
    counts = dict(
        records.select(task_id.alias("task")).groupBy("task").count().collect()
    )
    if not counts:
        log.create()
        return
    first_seq = (
        0
        if last_id is None
        else log.read(schemas.LOG, last_id).agg(F.max("seq") + 1).first()[0]
    )
    start_offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts))), initial=first_seq
    )
    task_offset = F.from_json(F.lit(json.dumps(list(start_offsets))), "array<bigint>")[
        task_id
    ]
    seq = task_offset + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    numbered_df = records.withColumns({"seq": seq, "partition": F.col("part_id")})
    log.append(numbered_df, batch_id, ["partition"], tag)


def resolve_batch_id(spark: SparkSession, location: str, tag: str) -> int | None:
    """Return the ID a batch job should append with, or None if ``tag`` is already in the log."""
    if kafka.Topic.at(location):
        return 0
    if Folder(spark, location).exists(WRITER_ID):
        raise ValueError(
            f"{location} belongs to a streaming job, which numbers its own batches"
        )
    log = Segments(spark, location)
    if log.number_of(tag) is not None:
        logger.info("%s holds this input already", location)
        return None
    last_id = log.last()
    return 0 if last_id is None else last_id + 1


def get_last_batch_time(spark: SparkSession, location: str) -> int | None:
    """Return the latest event time (epoch microseconds) in a file-backed log's last batch."""
    if (
        kafka.Topic.at(location)
        or (last_id := Segments(spark, location).last()) is None
    ):
        return None
    records = Segments(spark, location).read(schemas.LOG, last_id)
    return records.agg(F.unix_micros(F.max("event_ts"))).first()[0]


def get_latest_offsets(log_df: DataFrame) -> Offsets:
    """Collect the highest offset per partition. Logs have few partitions, so this is small."""
    max_offsets = log_df.groupBy("part_id").agg(F.max("seq")).collect()
    return {str(part_id): seq for part_id, seq in max_offsets}


def get_new_records(
    log_df: DataFrame, committed_offsets: Offsets
) -> tuple[DataFrame, Offsets]:
    """Return records after ``committed_offsets``, and the offsets to commit once they are stored.

    Records that arrive in the meantime are left for the next call.
    """
    new_df = log_df.filter(is_after_offsets(committed_offsets))
    end_offsets = {**committed_offsets, **get_latest_offsets(new_df)}
    return new_df.filter(~is_after_offsets(end_offsets)), end_offsets


def is_after_offsets(offsets: Offsets) -> Column:
    """Build a predicate matching records after ``offsets`` or in an unlisted partition."""
    if not offsets:
        return F.lit(True)
    partitions = F.lit([int(part_id) for part_id in offsets]).cast("array<bigint>")
    last_offset = F.map_from_arrays(partitions, F.lit(list(offsets.values())))[
        F.col("part_id")
    ]
    # This simple predicate can be pushed down to skip files that contain only older records.
    prefilter = (F.col("seq") > min(offsets.values())) | ~F.col("part_id").isin(
        *map(int, offsets)
    )
    return prefilter & F.coalesce(F.col("seq") > last_offset, F.lit(True))


def _read_topic_stream(
    spark: SparkSession, topic: kafka.Topic, schema: str, from_end: bool
) -> DataFrame:
    options = topic.read_options(spark.sparkContext.defaultParallelism, from_end)
    return kafka.from_messages(spark.readStream.load(format="kafka", **options), schema)
