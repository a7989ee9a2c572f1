"""Helpers for starting streaming queries and writing their output by append or merge."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.session import FILE_SETTINGS, set_defaults
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.kafka import Topic
from fleetgauge.sources.logs import WRITER_ID
from fleetgauge.sources.segments import Segments
from fleetgauge.sources.stored import MergeFunction, StoredTable
from fleetgauge.sources.workspace import is_local

# Applied to each query unless overridden in the session.
STATE_SETTINGS = {
    # Open-window state grows with the fleet, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each task before the shuffle to reduce skew from high-volume hosts.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
SINGLE_STATEFUL_OPERATOR_SETTINGS = {
    # To support chained stateful operators, Spark accepts late rows into a closed window for one
    # more batch. A query with a single stateful operator can drop them immediately.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
LOCAL_DISK_SETTINGS = {
    # On a local disk the default manager spawns several processes for every file that it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Compaction intervals for a view's layers, in batches. The last one triggers a full compaction.
FOLD_SPANS = (4, 16, 64)

_STATE_ID_FILE = "_state_id"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    With an ``every`` interval, such as ``"5 seconds"``, the job keeps running in the background.
    Otherwise it processes the available data and returns. ``files_per_batch`` splits a backlog
    into batches, which requires the files to have been written in record order.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Run:
    """Handle to a started job. ``result()`` reads the output written so far."""

    query: StreamingQuery | None
    result: Callable[[], DataFrame]

    def shown_as(self, transform: Callable[[DataFrame], DataFrame]) -> "Run":
        """Return a run for the same query with ``transform`` applied to its result."""
        return Run(self.query, lambda: transform(self.result()))

    def stop(self) -> None:
        """Stop the job if it is still running. An interrupted batch is replayed on restart."""
        if self.query:
            self.query.stop()


def append_to_table(
    stream_df: DataFrame, output: str, state: str, pace: Pace, chained: bool = False
) -> Run:
    """Append each row exactly once to a Parquet table.

    A replayed batch is read but not written. Spark's built-in file sink would skip it without
    reading it, losing that batch's watermark progress.
    """
    output_store = Segments(stream_df.sparkSession, output)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if output_store.holds(batch_id):
            batch.count()
        else:
            output_store.append(batch, batch_id)

    query = for_each_batch(stream_df, append_batch, output, state, pace, chained)
    return Run(query, lambda: output_store.read(stream_df.schema))


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    state: str,
    pace: Pace,
    chained: bool = False,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A restart may replay the last batch.

    The ``output`` directory exists when this returns, so downstream jobs can start reading it.
    Set ``chained`` if the query has more than one stateful operator.
    """
    spark = stream_df.sparkSession
    state_dir = Folder(stream_df.sparkSession, state)
    if not Topic.at(output):
        bind_output_to_state(Folder(spark, output), state_dir)
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _default_settings(spark, state_dir, chained):
        query = writer.start(
            queryName=state_dir.location,
            checkpointLocation=state_dir.path("checkpoint"),
        )
        if not pace.every:
            try:
                query.awaitTermination()
            finally:
                query.stop()
    return query


def maintain_view(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: MergeFunction,
    output: str,
    state: str,
    pace: Pace,
) -> Run:
    """Incrementally maintain a view of mergeable state. Cost scales with batch size, not view size.

    Each batch's aggregate is stored as a separate layer, and the layers are merged on read. Recent
    layers are compacted periodically, so there are never more than about ten.
    """
    table = StoredTable(stream_df.sparkSession, output, F.col("layer"))

    def read_view() -> DataFrame:
        if not (layers := table.partitions()):
            return aggregate(
                stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
            )
        stored_df = table.read().drop("layer")
        return merge(stored_df) if pace.every or len(layers) > 1 else stored_df

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, batch_id):
            return
        compaction_span = max(
            span for span in (1, *FOLD_SPANS) if (batch_id + 1) % span == 0
        )
        layers_to_compact = [
            layer
            for layer in table.partitions()
            if layer > batch_id - compaction_span or compaction_span == FOLD_SPANS[-1]
        ]
        layer_df = aggregate(batch)
        if layers_to_compact:
            layer_df = merge(
                layer_df.unionByName(table.read(layers_to_compact).drop("layer"))
            )
        output_df = layer_df.withColumn("layer", F.lit(batch_id))
        table.replace_partitions(
            output_df, emptied=layers_to_compact, progress={"batch": batch_id}
        )

    return Run(for_each_batch(stream_df, process_batch, output, state, pace), read_view)


def maintain_table(
    stream_df: DataFrame,
    table: StoredTable,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: MergeFunction,
    state: str,
    pace: Pace,
) -> StreamingQuery:
    """Aggregate each batch and upsert the result into the table's partitions.

    Both steps are ordinary aggregations, so a hot key is reduced in parallel. The batch ID is
    committed with the rows, so a replayed batch is skipped.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.upsert(aggregate(batch), merge, progress={"batch": batch_id})

    table.create(
        aggregate(stream_df.sparkSession.createDataFrame([], stream_df.schema)).schema
    )
    return for_each_batch(stream_df, upsert_batch, table.location, state, pace)


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table."""
    return batch_id > table.progress().get("batch", -1)


def prepare_stream_source(spark: SparkSession, source: str, pace: Pace) -> bool:
    """Return whether the source directory exists, creating it first for a long-running job."""
    source_dir = Folder(spark, source)
    if pace.every and not source_dir.exists():
        source_dir.create()
    return source_dir.exists()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def bind_output_to_state(output: Folder, state: Folder) -> None:
    """Bind an output to the state directory of its first writer, and raise on a mismatch.

    With fresh state, batch IDs restart at zero and the output would skip those batches as replays.
    """
    if not state.exists(_STATE_ID_FILE):
        state.write_text(_STATE_ID_FILE, uuid.uuid4().hex)
    state_id = state.read_text(_STATE_ID_FILE)
    if not output.exists(WRITER_ID):
        output.write_text(WRITER_ID, state_id)
    if output.read_text(WRITER_ID) != state_id:
        raise ValueError(
            f"{output.location} was written with other state than {state.location}"
        )


@contextmanager
def _default_settings(
    spark: SparkSession, state: Folder, chained: bool
) -> Iterator[None]:
    """Temporarily apply the default streaming settings to the session.

    A query copies the session's settings at startup, so they can safely be unset afterwards.
    """
    settings = {**FILE_SETTINGS, **STATE_SETTINGS}
    if not chained:
        settings |= SINGLE_STATEFUL_OPERATOR_SETTINGS
    if is_local(spark):
        # Spark's default would open 200 state stores on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if state.is_on_local_disk():
        settings |= LOCAL_DISK_SETTINGS
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
