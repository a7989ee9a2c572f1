"""Line-based readers for plain text files, such as legacy alert archives."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.primitives.crowding import with_rank
from fleetgauge.schemas import DEFAULT_HOST_ID
from fleetgauge.sources.workspace import materialize

CHUNK_BYTES = 32 * 2**20

_HOST_FOLDER_PATTERN = r"/host_id=(-?[0-9]+)/"
_LOOKAHEAD_BYTES = 2**16


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a file, or all files under a directory, into the ``archive_lines`` schema.

    ``file_id`` is a hash of the file path, and ``host_id`` comes from a ``host_id=N`` directory
    in that path. Large files are read and numbered in parallel.
    """
    path = F.col("_metadata.file_path")
    # Tasks read each file block sequentially, so the monotonic ID orders lines within a block.
    lines_df = materialize(
        spark.read.text(location, recursiveFileLookup=True).select(
            F.xxhash64(path).alias("file_id"),
            extract_host_id(path).alias("host_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("running_id"),
            F.col("value").alias("line"),
        )
    )
    numbered_df = with_rank(lines_df, ["file_id"], ["block", "running_id"])
    return numbered_df.select(
        "file_id", F.col("rank").alias("line_no"), "host_id", "line"
    )


def extract_host_id(path: Column) -> Column:
    """Extract the host ID from a ``host_id=N`` directory in the path, or use the default ID."""
    host_id = F.regexp_extract(path, _HOST_FOLDER_PATTERN, 1).try_cast("bigint")
    return F.coalesce(host_id, F.lit(DEFAULT_HOST_ID))


def list_file_sizes(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and ``length`` of each file at or under ``location`` without opening it."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files_df.select(F.col("_metadata.file_path").alias("path"), "length")


def read_byte_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read lines from file byte ranges as ``path``, ``start_byte``, ``end_byte`` and ``line``.

    Each range has a ``path``, a ``start`` offset on a line boundary, and an ``end`` offset. Lines
    end at LF or CR, and a line not terminated within its range is omitted. Spark's readers can't
    start at an arbitrary offset, so tasks read their chunks through Arrow.
    """
    chunk_starts = F.sequence("start", F.col("end") - 1, F.lit(CHUNK_BYTES))
    chunks_df = ranges_df.filter(F.col("start") < F.col("end")).select(
        "path", "start", "end", F.explode(chunk_starts).alias("first")
    )
    chunks_df = chunks_df.withColumn(
        "stop", F.least(F.col("first") + CHUNK_BYTES, "end")
    )
    n_bytes = chunks_df.agg(F.sum(F.col("stop") - F.col("first"))).first()[0] or 0
    cores = ranges_df.sparkSession.sparkContext.defaultParallelism
    lines_df = chunks_df.repartition(
        max(cores, n_bytes // CHUNK_BYTES), "path", "first"
    ).mapInArrow(
        _read_chunk_batches,
        "path string, start_byte bigint, end_byte bigint, line binary",
    )
    return lines_df.withColumn("line", F.make_valid_utf8(F.col("line").cast("string")))


def _read_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch.to_pylist():
            yield _read_chunk_lines(**chunk)


def _read_chunk_lines(
    path: str, start: int, end: int, first: int, stop: int
) -> pa.RecordBatch:
    """Read the lines that start in the byte range ``[first, stop)``."""
    # After the first chunk, read one preceding byte to check for a line boundary at the start.
    lookbehind = int(first > start)
    base = first - lookbehind
    fs, file_path = FileSystem.from_uri(path)
    with fs.open_input_file(file_path) as file:
        parts = [file.read_at(stop - base, base)]
        for offset in range(stop, end, _LOOKAHEAD_BYTES):
            parts.append(file.read_at(min(_LOOKAHEAD_BYTES, end - offset), offset))
            if b"\n" in parts[-1] or b"\r" in parts[-1]:
                break
    data = np.frombuffer(b"".join(parts), np.uint8)
    bounds = np.append(0, np.flatnonzero((data == 0x0A) | (data == 0x0D)) + 1)[
        lookbehind:
    ]
    bounds = (
        bounds[: np.searchsorted(bounds, stop - base) + 1]
        if len(bounds)
        else np.zeros(1, int)
    )
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(lines)),
            "start_byte": base + bounds[:-1],
            "end_byte": base + bounds[1:],
            "line": lines.cast(pa.binary()),
        }
    )
