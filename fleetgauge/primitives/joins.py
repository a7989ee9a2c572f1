"""Broadcast and salted lookup joins for large tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.times import bucket_number
from fleetgauge.sources.workspace import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 2_000_000
# Only the hottest keys are salted. Any key beyond this limit holds under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join against a flat lookup table with few rows per key.

    The lookup is scanned first to compute its size, so materialize it if it is derived. A small
    lookup is broadcast to avoid shuffling ``df``; a larger one falls back to ``join_salted``.
    """
    if size_in_bytes(lookup) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a lookup of any size, salting each hot key in proportion to its row count."""
    on = list(on)
    salt_counts = F.broadcast(
        df.groupBy(*on)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Salting by partition ID distributes even identical rows and is stable across task retries.
    salted_df = df.join(salt_counts, on, "left").select(
        *df.columns, F.pmod(F.spark_partition_id(), n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(salt_counts, on, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def prefilter_by_spans(
    df: DataFrame,
    spans: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    bucket_s: int = 300,
) -> DataFrame:
    """Keep rows whose time bucket overlaps a span for the same host, without duplicating them.

    This retains every row within a span and prunes most others before downstream processing.
    """
    buckets = F.sequence(bucket_number(start, bucket_s), bucket_number(end, bucket_s))
    span_buckets = materialize(
        spans.select("host_id", F.explode(buckets).alias("_bucket")).distinct()
    )
    bucketed = df.withColumn("_bucket", bucket_number("event_ts", bucket_s))
    return join_lookup(bucketed, span_buckets, ["host_id", "_bucket"], "semi").select(
        *df.columns
    )


def size_in_bytes(df: DataFrame) -> int:
    """Compute the uncompressed size of a flat table by summing its row sizes."""
    return df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0


def row_bytes(schema: StructType) -> Column:
    """Return an expression for the uncompressed size of a row with the given flat schema."""
    row_size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"can't measure the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return row_size
