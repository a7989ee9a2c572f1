"""Append-only directories of numbered segments.

Each segment is written to a hidden staging directory and then renamed, so it appears atomically.
Appending an existing segment ID is a no-op, which makes batch retries idempotent.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.session import WRITE_SETTINGS, set_defaults
from fleetgauge.sources.folders import Folder

logger = logging.getLogger(__name__)

_SEGMENT_PREFIX = "segment-"
_TAG_PREFIX = "_tag-"


class Segments:
    """A single-writer, append-only directory of Parquet or text files."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._format = file_format

    def create(self) -> None:
        """Create the directory so readers can start before the first segment is written."""
        self._folder.create()

    def holds(self, segment_id: int) -> bool:
        """Return whether the segment exists."""
        return self._folder.exists(_name(segment_id))

    def last(self) -> int | None:
        """Return the highest segment ID, or None if the store is empty."""
        name = self._folder.last_name(_SEGMENT_PREFIX)
        return int(name.removeprefix(_SEGMENT_PREFIX)) if name else None

    def number_of(self, tag: str) -> int | None:
        """Return the ID of the segment appended with ``tag``, or None if there is none."""
        names = self._folder.holders_of(_SEGMENT_PREFIX, f"{_TAG_PREFIX}{tag}")
        return int(names[0].removeprefix(_SEGMENT_PREFIX)) if names else None

    def append(
        self,
        df: DataFrame,
        segment_id: int,
        partition_by: Sequence[str] = (),
        tag: str | None = None,
    ) -> None:
        """Write ``df`` as the given segment, unless that segment already exists."""
        if self.holds(segment_id):
            return
        staging_dir = self._folder.fresh_name("_draft-")
        set_defaults(df.sparkSession, WRITE_SETTINGS)
        df.write.format(self._format).partitionBy(*partition_by).save(
            self._folder.path(staging_dir)
        )
        if partition_by and not self._folder.names(partition_by[0], inside=staging_dir):
            self._folder.discard(staging_dir)
            return
        if tag:
            self._folder.write_text(f"{staging_dir}/{_TAG_PREFIX}{tag}", "")
        self._folder.publish(staging_dir, _name(segment_id))
        logger.info("appended segment %d to %s", segment_id, self._folder.location)

    def partition_paths(self, column: str, values: Iterable[int]) -> list[str]:
        """Return the partition directories for the given column values across all segments."""
        return [
            self._folder.path(f"{segment}/{column}={value}")
            for value in values
            for segment in self._folder.holders_of(_SEGMENT_PREFIX, f"{column}={value}")
        ]

    def read(
        self, schema: StructType | str, segment_id: int | None = None
    ) -> DataFrame:
        """Read all segments, or only ``segment_id`` if given."""
        location = self._folder.path("" if segment_id is None else _name(segment_id))
        return read_files(self._spark, location, schema, self._format, missing_ok=True)


def read_files(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    file_format: str = "parquet",
    missing_ok: bool = False,
) -> DataFrame:
    """Read a file, or all non-hidden files under a directory, with an explicit schema."""
    if missing_ok and not Folder(spark, location).exists():
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(location, file_format, schema, recursiveFileLookup=True)


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a file, or the files that appear under a directory, oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location, file_format, schema)


def _name(segment_id: int) -> str:
    return f"{_SEGMENT_PREFIX}{segment_id:012d}"
