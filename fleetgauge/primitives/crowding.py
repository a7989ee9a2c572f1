"""Order-dependent operations on skewed groups that may be too large for one task.

Counting rows per group is cheap because of map-side partial aggregation. Non-skewed groups are
then processed directly. Skewed groups are range-partitioned into evenly sized chunks, regardless
of their distribution over time, and only a summary of each chunk is carried over to the next.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

CHUNK_COLUMN = "_piece"
# The default chunk size is half the average row count per core, clamped to these bounds.
MIN_CHUNK_ROWS = 50_000
MAX_PIECE_ROWS = 1_000_000
# Number of hash buckets used to detect skew when there are too many groups to count individually.
_SLOTS = 2**14


class SkewSplit(NamedTuple):
    """Input rows split into non-skewed groups and chunked skewed groups, if any."""

    ordinary: DataFrame
    # Materialized, with a ``CHUNK_COLUMN`` ID that increases with each group's sort order.
    pieces: DataFrame | None


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece_rows: int | None = None,
) -> SkewSplit:
    """Isolate groups larger than ``piece_rows`` and split them into chunks of about that size.

    Keys must be non-null, and ``order`` must be unique within a group.
    """
    counts = df.groupBy(*keys).count()
    n_rows, max_group_rows = counts.agg(F.sum("count"), F.max("count")).first()
    if piece_rows is None:
        rows_per_core = (n_rows or 0) // df.sparkSession.sparkContext.defaultParallelism
        piece_rows = min(max(rows_per_core // 2, MIN_CHUNK_ROWS), MAX_PIECE_ROWS)
    if not n_rows or max_group_rows <= piece_rows:
        return SkewSplit(df, None)

    skewed_groups = materialize(counts.filter(F.col("count") > piece_rows))
    n_chunks = math.ceil(skewed_groups.agg(F.sum("count")).first()[0] / piece_rows)
    # Range boundaries are sampled, so materialize the chunks to keep their assignment stable.
    chunks = materialize(
        join_lookup(df, skewed_groups.select(*keys), keys, "semi")
        .repartitionByRange(n_chunks, *keys, *order)
        .withColumn(CHUNK_COLUMN, F.spark_partition_id())
    )
    return SkewSplit(join_lookup(df, skewed_groups.select(*keys), keys, "anti"), chunks)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``reducer``, a per-group aggregation or limit, with about one chunk of rows per task.

    Spark's map-side reduction can hold an entire input partition in a sort buffer or hash table.
    If any partition is too large, the input is first repartitioned by key into enough tasks.
    Skewed groups are also partitioned by ``order``, so they are still reduced in parallel.
    """
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    n_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not n_rows or max_partition_rows <= MAX_PIECE_ROWS:
        return reducer(df)

    def reduce_chunks(
        subset: DataFrame, size: int, cols: Sequence[str], min_tasks: int = 1
    ) -> DataFrame:
        return reducer(
            subset.repartition(max(min_tasks, math.ceil(size / MAX_PIECE_ROWS)), *cols)
        )

    cores = df.sparkSession.sparkContext.defaultParallelism
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    hot_buckets = dict(
        df.groupBy(bucket).count().filter(F.col("count") > MAX_PIECE_ROWS).collect()
    )
    if not hot_buckets:
        return reduce_chunks(df, n_rows, keys, min_tasks=cores)

    is_skewed = bucket.isin(*hot_buckets)
    n_skewed = sum(hot_buckets.values())
    non_skewed = reduce_chunks(
        df.filter(~is_skewed), n_rows - n_skewed, keys, min_tasks=cores
    )
    # A skewed group's partial results are merged in one task, so use as few chunks as possible.
    return non_skewed.unionByName(
        reduce_chunks(df.filter(is_skewed), n_skewed, [*keys, *order])
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous``, the ``lag`` of a non-null column, for groups of any size."""
    return _with_shifted_value(df, keys, order, column, "previous", offset=1)


def with_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``next``, the ``lead`` of a non-null column, for groups of any size."""
    return _with_shifted_value(df, keys, order, column, "next", offset=-1)


def _with_shifted_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
    offset: int,
) -> DataFrame:
    def shift(
        input_df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*order_by)
        return input_df.withColumn(name, F.lag(column, offset).over(window))

    non_skewed, chunks = split_skewed_groups(df, keys, order)
    if chunks is None:
        return shift(non_skewed, keys, order)

    chunk_keys = [*keys, CHUNK_COLUMN]
    boundary_agg = F.max_by if offset > 0 else F.min_by
    boundaries = chunks.groupBy(*chunk_keys).agg(
        boundary_agg(column, F.struct(*order)).alias(column)
    )
    carryover = shift(boundaries, keys, [CHUNK_COLUMN]).select(
        *chunk_keys, F.col(name).alias("_handed_on")
    )
    shifted_chunks = (
        shift(chunks, chunk_keys, order)
        .join(carryover, chunk_keys)
        .select(*df.columns, F.coalesce(name, "_handed_on").alias(name))
    )
    return shifted_chunks.unionByName(shift(non_skewed, keys, order))


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the ``row_number`` as a long, for groups of any size."""

    def add_row_number(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*order)
        return input_df.withColumn("rank", F.row_number().over(window).cast("bigint"))

    non_skewed, chunks = split_skewed_groups(df, keys, order)
    if chunks is None:
        return add_row_number(non_skewed, keys)

    chunk_keys = [*keys, CHUNK_COLUMN]
    offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    ) - F.col("count")
    offsets = (
        chunks.groupBy(*chunk_keys).count().select(*chunk_keys, offset.alias("_before"))
    )
    ranked_chunks = (
        add_row_number(chunks, chunk_keys)
        .join(offsets, chunk_keys)
        .select(*df.columns, (F.col("_before") + F.col("rank")).alias("rank"))
    )
    return ranked_chunks.unionByName(add_row_number(non_skewed, keys))
