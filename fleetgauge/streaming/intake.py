"""Ingestion jobs for raw records: publishing, copying, deduplication and late-record capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.jobs.publishing import emit_snapshots
from fleetgauge.operators import replay
from fleetgauge.operators.archive import filter_non_blank_lines
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.logs import Offsets, read_log_stream, is_after_offsets, read_log
from fleetgauge.sources.segments import Segments, read_file_stream
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.workspace import materialize
from fleetgauge.streaming.copies import mark_as_seen, deduplicate_batch
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    append_to_table,
    for_each_batch,
    prepare_stream_source,
    is_new_batch,
)

_LATE_RECORDS_SCHEMA = f"{schemas.LOG}, clock_ts timestamp, missed_hour boolean"


def run_publisher(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Publish snapshot files to the metric log as they arrive, each batch in sampling order."""
    snapshots_df = read_file_stream(
        spark, source, schemas.SNAPSHOTS, pace.files_per_batch
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        emit_snapshots(batch_df, output, batch_id)

    query = for_each_batch(snapshots_df, publish_batch, output, state, pace)
    return Run(query, lambda: read_log(spark, output))


def run_log_copy(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    after: Offsets | None = None,
) -> Run:
    """Copy a log to a Parquet table, starting at the beginning or past the ``after`` offsets."""
    log_df = read_log_stream(spark, source, pace.files_per_batch)
    return append_to_table(
        log_df.filter(is_after_offsets(after or {})), output, state, pace
    )


def run_line_copy(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Copy new archive lines to a Parquet table, trimming whitespace and dropping blank lines.

    A missing archive is treated as empty.
    """
    if not prepare_stream_source(spark, source, pace):
        return Run(None, lambda: Segments(spark, output).read(schemas.ARCHIVE_LINES))
    lines_df = read_file_stream(
        spark, source, schemas.ARCHIVE_LINES, pace.files_per_batch
    )
    return append_to_table(filter_non_blank_lines(lines_df), output, state, pace)


def run_dedupe(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Deduplicate a log, appending the first occurrence of each record as soon as it arrives.

    Records keep their partition and offset, so any job can consume the output log. The output also
    serves as the deduplication state, so late records are never dropped and duplicates are
    detected however late they arrive.
    """
    output_store = Segments(spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not output_store.holds(batch_id):
            deduplicated_df = deduplicate_batch(
                batch_df, ["host_id", "key", "event_ts", "payload"], output_store
            )
            mark_as_seen(deduplicated_df, output_store, batch_id)

    log_df = read_log_stream(spark, source, pace.files_per_batch)
    return Run(
        for_each_batch(log_df, append_batch, output, state, pace),
        lambda: output_store.read(schemas.LOG),
    )


def run_late_records(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Append the records that arrive after their window has closed to a side table.

    Lateness is evaluated per record against its partition's clock, which a watermark can't do.
    The clocks are persisted between batches and computed in parallel within a batch, using only
    offsets and event times. Payloads are fetched for late records only.
    """
    late_store = Segments(spark, output)
    clock_table = StoredTable(spark, f"{state}/clocks")
    clock_table.create(StructType.fromDDL(replay.CLOCKS_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(clock_table, batch_id):
            arrivals_df = materialize(batch_df.select("part_id", "seq", "event_ts"))
            late_df = materialize(
                replay.late_records(arrivals_df, clock_table.read()).drop("event_ts")
            )
            late_store.append(
                join_lookup(batch_df, late_df, ["part_id", "seq"]), batch_id
            )
            clock_table.replace(
                replay.final_clocks(arrivals_df, clock_table.read()),
                {"batch": batch_id},
            )

    log_df = read_log_stream(spark, source, pace.files_per_batch)
    query = for_each_batch(log_df, process_batch, output, state, pace)
    return Run(query, lambda: late_store.read(_LATE_RECORDS_SCHEMA))
