"""Deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import sortable_struct
from fleetgauge.functions.times import HOUR_S, bucket_number
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.schemas import ARRIVAL_ORDER
from fleetgauge.sources.segments import Segments
from fleetgauge.sources.workspace import materialize

_PERIOD_COLUMN = "period"
_PERIOD_S = 6 * HOUR_S


def deduplicate_batch(
    df: DataFrame, keys: Sequence[str], seen_store: Segments
) -> DataFrame:
    """Return the first record to arrive per key, excluding keys recorded by ``mark_as_seen``.

    Duplicates match on ``keys`` using null-safe equality. The keys must determine ``event_ts``,
    so only the time partitions present in the batch need to be read. Aggregating instead of calling
    ``dropDuplicates`` keeps the first arrival and reduces heavily duplicated keys map-side.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *ARRIVAL_ORDER)]
    deduped_df = df.groupBy(*keys).agg(
        F.min(sortable_struct(ARRIVAL_ORDER, *value_cols)).alias("first")
    )
    deduped_df = deduped_df.select(*keys, "first.*").select(*df.columns)
    if seen_store.last() is None:
        return deduped_df

    deduped_df = materialize(deduped_df)
    periods = (
        deduped_df.select(bucket_number("event_ts", _PERIOD_S)).distinct().collect()
    )
    paths = seen_store.partition_paths(
        _PERIOD_COLUMN, [period for (period,) in periods]
    )
    if not paths:
        return deduped_df
    seen_df = df.sparkSession.read.schema(deduped_df.select(*keys).schema).parquet(
        *paths
    )
    # Prefilter by key hash so only candidate duplicates are shuffled for the exact comparison.
    key_hash = F.xxhash64(*keys).alias("digest")
    candidates_df = join_lookup(
        seen_df.select("*", key_hash), deduped_df.select(key_hash), ["digest"], "semi"
    )
    is_duplicate = [deduped_df[name].eqNullSafe(candidates_df[name]) for name in keys]
    return deduped_df.join(candidates_df, is_duplicate, "anti")


def mark_as_seen(df: DataFrame, seen_store: Segments, segment_id: int) -> None:
    """Append the records as a segment, partitioned by event time for ``deduplicate_batch``."""
    with_period_df = df.withColumn(_PERIOD_COLUMN, bucket_number("event_ts", _PERIOD_S))
    seen_store.append(with_period_df, segment_id, [_PERIOD_COLUMN])
