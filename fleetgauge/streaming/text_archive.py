"""Tail plain text files for appended lines, which Spark's file source doesn't detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators.archive import filter_non_blank_lines
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.segments import Segments
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.text_files import (
    list_file_sizes,
    extract_host_id,
    read_byte_ranges,
)
from fleetgauge.sources.workspace import materialize
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    for_each_batch,
    bind_output_to_state,
)

STREAMED_LINES_SCHEMA = "file_id bigint, host_id bigint, start_byte bigint, line string"

_NUMBERED_FILE_PATTERN = r"/(-?[0-9]+)(?:\.[A-Za-z]+)?\z"


def run_text_archive(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> Run:
    """Ingest growing text files into a table, trimming whitespace and dropping blank lines.

    Reading resumes from each file's saved byte offset, and a line is only ingested once it is
    terminated. A file with a numeric name, such as ``17.log``, uses that number as its ``file_id``;
    other files use a hash of their path. A truncated file is reread from the start. A missing
    archive is treated as empty.
    """
    line_store = Segments(spark, output)
    offset_table = StoredTable(spark, f"{state}/positions")
    bind_output_to_state(Folder(spark, output), Folder(spark, state))
    # Each file's byte range in the last batch, committed before the lines so they can be replayed.
    offset_table.create(StructType.fromDDL("path string, start bigint, end bigint"))

    def poll(*_) -> None:
        last_batch_id = offset_table.progress().get("batch", -1)
        if last_batch_id >= 0 and not line_store.holds(last_batch_id):
            line_store.append(
                _to_archive_rows(read_byte_ranges(offset_table.read())), last_batch_id
            )
        if not Folder(spark, source).exists():
            return
        is_truncated = F.col("length") < F.col("end")
        unread_ranges_df = materialize(
            list_file_sizes(spark, source)
            .join(offset_table.read(), "path", "full")
            .withColumn(
                "start", F.when(is_truncated, 0).otherwise(F.coalesce("end", F.lit(0)))
            )
            .select("path", "start", F.col("length").alias("end"))
        )
        new_lines_df = materialize(read_byte_ranges(unread_ranges_df))
        if not new_lines_df.isEmpty():
            end_offsets_df = new_lines_df.groupBy("path").agg(
                F.max("end_byte").alias("reached")
            )
            consumed_ranges_df = unread_ranges_df.join(
                end_offsets_df, "path", "left"
            ).select("path", "start", F.coalesce("reached", "start").alias("end"))
            offset_table.replace(consumed_ranges_df, {"batch": last_batch_id + 1})
            line_store.append(_to_archive_rows(new_lines_df), last_batch_id + 1)

    query = None
    if pace.every:
        ticks_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        query = for_each_batch(ticks_df, poll, output, state, pace)
    else:
        poll()
    return Run(query, lambda: line_store.read(STREAMED_LINES_SCHEMA))


def _to_archive_rows(lines_df: DataFrame) -> DataFrame:
    path = F.col("path")
    file_number = F.regexp_extract(path, _NUMBERED_FILE_PATTERN, 1).try_cast("bigint")
    file_id = F.coalesce(file_number, F.xxhash64(path)).alias("file_id")
    host_id = extract_host_id(path).alias("host_id")
    return filter_non_blank_lines(
        lines_df.select(file_id, host_id, "start_byte", "line")
    )
