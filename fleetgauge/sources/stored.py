"""Versioned Parquet tables with atomic commits.

An in-place overwrite loses data if the job fails partway, and can't read the data it replaces.
Instead, each write goes to a new directory and becomes visible once a version file references it.
"""

import json
import logging
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.primitives import joins
from fleetgauge.session import WRITE_SETTINGS, set_defaults
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.workspace import materialize

logger = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame], DataFrame]
Progress = Mapping[str, Any]

_VERSION_PREFIX = "_version-"
_DATA_PREFIX = "data-"
_PARTITION_COLUMN = "_part"
# Temporary partition values for the new and existing rows that an upsert has yet to merge.
_INCOMING, _OUTDATED = "incoming", "outdated"


class StoredTable:
    """A table with one writer at a time and any number of readers.

    ``partition`` is an expression that maps each row to a small integer, such as its day. Updates
    rewrite only the affected partitions. ``compact`` rebalances rows into a few evenly sized files,
    avoiding small files when many tasks each have few rows. Readers need neither argument.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition: Column | None = None,
        compact: bool = False,
    ) -> None:
        self.location = location
        self._spark = spark
        self._folder = Folder(spark, location)
        self._partition = F.lit(0) if partition is None else partition.cast("bigint")
        self._compact = compact
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._folder.last_name(_VERSION_PREFIX) is not None

    def progress(self) -> Progress:
        """Return the latest commit's metadata on how much input has been processed."""
        return self._version()["progress"]

    def partitions(self) -> list[int]:
        """Return the non-empty partitions in sorted order."""
        return sorted(self._version()["folders"])

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        version = self._version()
        if version["schema"] is None:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        folders = version["folders"]
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        schema = StructType.fromJson(version["schema"]).toNullable()
        if not selected:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [
            self._folder.path(folders[partition]) for partition in sorted(selected)
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self._commit(schema, {}, {})

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df.schema, self._write(df), progress or {})

    def replace_partitions(
        self,
        df: DataFrame,
        emptied: Iterable[int] = (),
        progress: Progress | None = None,
        draft: str | None = None,
    ) -> list[int]:
        """Overwrite the partitions present in ``df`` and return the partitions written.

        Existing rows in the ``emptied`` partitions are also dropped. ``draft`` is an optional
        uncommitted staging directory to which an upsert has already written other rows.
        """
        version = self._version()
        emptied = set(emptied)
        retained = {
            part: name
            for part, name in version["folders"].items()
            if part not in emptied
        }
        written = self._write(df, draft)
        self._commit(df.schema, retained | written, progress or version["progress"])
        return sorted(written)

    def upsert(
        self,
        updates_df: DataFrame,
        merge: MergeFunction,
        progress: Progress | None = None,
        keys: Sequence[str] = (),
    ) -> list[int]:
        """Merge ``updates_df``, which must match the table schema, into the affected partitions.

        ``merge`` receives the union of existing and new rows and returns the rows to keep. If it
        groups by non-null columns, passing them as ``keys`` avoids shuffling partitions that
        receive only a few updates, such as past days with late corrections.
        """
        if not self.partitions():
            return self.replace_partitions(updates_df, progress=progress)
        draft = self._folder.fresh_name(_DATA_PREFIX)
        merged_df = self._merged(updates_df, merge, keys, draft)
        return self.replace_partitions(merged_df, progress=progress, draft=draft)

    def vacuum(self) -> list[str]:
        """Delete superseded files written by this instance.

        Unreferenced directories left by other runs are never deleted. Their paths are returned
        so the storage owner can clean them up.
        """
        in_use = _get_referenced_paths(self._version())
        self._discard_own(keep=in_use)
        orphaned_paths = []
        for data_dir in self._folder.names(_DATA_PREFIX):
            names = (
                self._partition_folders(data_dir).values()
                if data_dir in in_use
                else [data_dir]
            )
            orphaned_paths += [
                self._folder.path(name) for name in names if name not in in_use
            ]
        return orphaned_paths

    def _merged(
        self,
        updates_df: DataFrame,
        merge: MergeFunction,
        keys: Sequence[str],
        draft: str,
    ) -> DataFrame:
        """Return the new contents of the affected partitions, minus rows written to ``draft``.

        With ``keys``, the pass that finds the rows to merge also writes all other rows to
        ``draft``, so the updates and the existing partitions are each scanned only once.
        """
        partition_exists = self._partition.isin(self.partitions())
        if keys:
            valid_df = updates_df.filter(self._partition.isNotNull())
            incoming_df = self._write_except(
                valid_df, partition_exists, draft, _INCOMING
            )
        else:
            updates_df = materialize(updates_df)
            incoming_df = updates_df.filter(partition_exists)
        key_bytes = F.sum(joins.row_bytes(incoming_df.select(*keys).schema))
        sizes = dict(
            incoming_df.groupBy(self._partition.alias(_PARTITION_COLUMN))
            .agg(key_bytes)
            .collect()
        )
        affected_parts = sorted(sizes, key=sizes.get)
        n_broadcast = bisect_right(
            list(accumulate(map(sizes.get, affected_parts))), joins.BROADCAST_BYTES
        )
        broadcast_parts = affected_parts[:n_broadcast] if keys else []

        to_merge_df = incoming_df.unionByName(
            self.read(affected_parts[len(broadcast_parts) :])
        )
        if broadcast_parts:
            keys_df = (
                incoming_df.filter(self._partition.isin(broadcast_parts))
                .select(*keys)
                .alias("new")
            )
            key_matches = (
                F.col(f"new.{key}") == F.col(f"stored.{key}").outer() for key in keys
            )
            is_outdated = F.broadcast(
                keys_df.filter(reduce(and_, key_matches))
            ).exists()
            existing_df = self.read(broadcast_parts).alias("stored")
            outdated_df = self._write_except(existing_df, is_outdated, draft, _OUTDATED)
            to_merge_df = to_merge_df.unionByName(outdated_df)
        merged_df = merge(to_merge_df)
        return (
            merged_df
            if keys
            else merged_df.unionByName(updates_df.filter(~partition_exists))
        )

    def _write_except(
        self, df: DataFrame, needs_merge: Column, draft: str, name: str
    ) -> DataFrame:
        """Stage rows matching ``needs_merge`` in temporary partition ``name`` and read them back.

        All other rows are written directly to their target partitions in ``draft``.
        """
        self._append(
            df,
            F.when(needs_merge, name).otherwise(self._partition.cast("string")),
            draft,
        )
        pending_dir = f"{draft}/{_PARTITION_COLUMN}={name}"
        schema = df.schema.toNullable()
        if not self._folder.exists(pending_dir):
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(self._folder.path(pending_dir))

    def _version(self) -> dict[str, Any]:
        name = self._folder.last_name(_VERSION_PREFIX)
        if name is None:
            return {"number": 0, "schema": None, "folders": {}, "progress": {}}
        version = json.loads(self._folder.read_text(name))
        version["folders"] = {
            int(part): name for part, name in version["folders"].items()
        }
        return version

    def _write(self, df: DataFrame, draft: str | None = None) -> dict[int, str]:
        data_dir = draft or self._folder.fresh_name(_DATA_PREFIX)
        self._append(df, self._partition, data_dir)
        if draft:
            for name in (_INCOMING, _OUTDATED):
                self._folder.discard(f"{draft}/{_PARTITION_COLUMN}={name}")
        folders = self._partition_folders(data_dir)
        self._written.update([data_dir, *folders.values()])
        return folders

    def _append(self, df: DataFrame, partition: Column, data_dir: str) -> None:
        df = df.withColumn(_PARTITION_COLUMN, partition)
        if self._compact:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        set_defaults(df.sparkSession, WRITE_SETTINGS)
        df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(
            self._folder.path(data_dir)
        )

    def _partition_folders(self, data_dir: str) -> dict[int, str]:
        names = self._folder.names(f"{_PARTITION_COLUMN}=", inside=data_dir)
        return {int(name.partition("=")[2]): f"{data_dir}/{name}" for name in names}

    def _commit(
        self, schema: StructType, folders: dict[int, str], progress: Progress
    ) -> None:
        previous = self._version()
        version = {
            "number": previous["number"] + 1,
            "schema": schema.jsonValue(),
            "folders": folders,
            "progress": dict(progress),
        }
        self._folder.write_text(_version_file_name(version), json.dumps(version))
        self._written.add(_version_file_name(version))
        logger.info("committed version %d of %s", version["number"], self.location)
        # Retain the previous version for readers that are still using it.
        self._discard_own(
            keep=_get_referenced_paths(version) | _get_referenced_paths(previous)
        )

    def _discard_own(self, keep: set[str]) -> None:
        for name in sorted(self._written - keep, reverse=True):
            self._folder.discard(name)
        self._written &= keep


def write_table(
    df: DataFrame, location: str, partition: Column | None = None, compact: bool = False
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, location, partition, compact)
    table.replace(df)
    return table.read()


def write_with_quarantine(
    df: DataFrame, location: str, is_valid: Column
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows, quarantine the rest, and read both back as ``(valid, quarantined)``.

    They are partitions 0 and 1 of one table, written in a single pass and commit, so every row
    ends up in exactly one of them.
    """
    table = StoredTable(df.sparkSession, location, F.when(is_valid, 0).otherwise(1))
    table.replace(df)
    return table.read([0]), table.read([1])


def _version_file_name(version: Mapping[str, Any]) -> str:
    return f"{_VERSION_PREFIX}{version['number']:012d}.json"


def _get_referenced_paths(version: Mapping[str, Any]) -> set[str]:
    """Return the relative paths of all files and directories that a version depends on."""
    folders = set(version["folders"].values())
    return (
        {_version_file_name(version)}
        | folders
        | {name.partition("/")[0] for name in folders}
    )
