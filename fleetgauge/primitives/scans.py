"""Running and trailing aggregates that avoid sorting all of a key's rows in one task."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.numbers import floor_div
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

# Slice duration. Bounds the time range of a key's rows that a sliced scan sorts together.
SLICE_US = 2_000_000
# Segment length in window spans. Rows in a segment's last span are copied into the next segment.
SPANS_PER_SEGMENT = 12
# Maximum rows in a segment scanned without slicing, and the target rows per task for that scan.
STRETCH_ROWS = 50_000


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be merged. Nulls are ignored."""

    source: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(source: ColumnOrName) -> Measure:
    """Return a measure for the sum of a column."""
    return Measure(
        source, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def largest(source: ColumnOrName) -> Measure:
    """Return a measure for the maximum of a column."""
    return Measure(source, F.max, F.greatest)


def min_measure(source: ColumnOrName) -> Measure:
    """Return a measure for the minimum of a column."""
    return Measure(source, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: Mapping[str, Measure],
    block_sizes: Sequence[int],
    include_current: bool = True,
) -> DataFrame:
    """Add a running aggregate for each measure, per key and ordered by ``position``.

    Keys must be non-null, and positions must be integers that are unique within a key. Positions
    are split into blocks of ``block_sizes[0]`` that are scanned in parallel. Block totals are
    scanned recursively with the remaining sizes and carried over to subsequent blocks.
    """
    if not block_sizes:
        end = Window.currentRow if include_current else -1
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(position)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        return df.withColumns(
            {
                name: m.aggregate(m.source).over(running_window)
                for name, m in measures.items()
            }
        )

    block_col = f"_block{len(block_sizes)}"
    block_keys = [*keys, block_col]
    blocks = df.withColumn(block_col, floor_div(position, block_sizes[0]))
    totals = _aggregate(blocks, block_keys, measures)
    prefix_measures = {
        f"_before_{name}": replace(m, source=name) for name, m in measures.items()
    }
    prefixes = with_running_aggregates(
        totals,
        keys,
        F.col(block_col),
        prefix_measures,
        block_sizes[1:],
        include_current=False,
    )
    return (
        with_running_aggregates(
            blocks, block_keys, position, measures, (), include_current
        )
        .join(prefixes.select(*block_keys, *prefix_measures), block_keys)
        .withColumns(
            {
                name: m.combine(F.col(name), F.col(f"_before_{name}"))
                for name, m in measures.items()
            }
        )
        .drop(block_col, *prefix_measures)
    )


def trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    span_us: int,
    measures: Mapping[str, Measure],
    wanted: Column | None = None,
    in_stretches: bool = False,
) -> DataFrame:
    """Aggregate over ``(event_ts - span_us, event_ts]`` per key and timestamp matching ``wanted``.

    Time is split into blocks of ``span_us``, so each window is the tail (suffix) of one block plus
    the head (prefix) of the next. Both are running aggregates, so the cost is linear in the row
    count, whereas Spark's sliding frame recomputes the whole window for every row. Blocks are
    scanned in slices, and the totals of a block's other slices are merged in the same way.

    Slicing costs five shuffles and does not reduce the data for sparse keys. Set ``in_stretches``
    for such input: rows are materialized, counted per key and time segment, and shuffled once.
    Only skewed segments are then sliced.
    """
    wanted = F.lit(True) if wanted is None else wanted
    if not in_stretches:
        return _scan_sliced(df, keys, span_us, measures, wanted)

    micros = F.unix_micros("event_ts")
    segment_keys = [*keys, "_stretch"]
    segment, last_segment = (
        floor_div(micros + offset, SPANS_PER_SEGMENT * span_us)
        for offset in (0, span_us)
    )
    wanted &= F.col("_stretch") == segment
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    df = materialize(
        df.withColumn("_stretch", F.explode(F.sequence(segment, last_segment)))
    )
    counts = df.groupBy(*segment_keys).count()
    n_rows, max_segment_rows = (
        n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
    )
    cores = df.sparkSession.sparkContext.defaultParallelism

    def scan_unsliced(segments: DataFrame) -> DataFrame:
        partitioned = segments.repartition(
            max(cores, math.ceil(n_rows / STRETCH_ROWS)), *segment_keys
        )
        return _scan_blocks(partitioned, segment_keys, span_us, measures, wanted).drop(
            "_stretch"
        )

    if max_segment_rows <= STRETCH_ROWS:
        return scan_unsliced(df)
    skewed_keys = materialize(
        counts.filter(F.col("count") > STRETCH_ROWS).select(*segment_keys)
    )
    sparse, dense = (
        join_lookup(df, skewed_keys, segment_keys, how) for how in ("anti", "semi")
    )
    sliced = _scan_sliced(dense, segment_keys, span_us, measures, wanted)
    return scan_unsliced(sparse).unionByName(sliced.drop("_stretch"))


def _scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    span_us: int,
    measures: Mapping[str, Measure],
    wanted: Column,
) -> DataFrame:
    """Compute ``trailing_aggregates`` on whole blocks, with no shuffle if partitioned by key."""
    block_keys = [*keys, "_block"]
    blocks = df.withColumn("_block", floor_div(F.unix_micros("event_ts"), span_us))
    ts_totals = _aggregate_by_timestamp(blocks, block_keys, measures, wanted)
    head_measures = {
        f"_head_{name}": replace(m, source=name) for name, m in measures.items()
    }
    exploded = _explode_head_and_tail(
        with_running_aggregates(
            ts_totals, block_keys, F.col("event_ts"), head_measures, ()
        ),
        span_us,
    )
    spans = _with_tail_aggregates(
        exploded.filter("_is_tail OR _wanted"), block_keys, "_offset", measures
    )
    merged = {
        n: m.combine(F.col(f"_head_{n}"), F.col(f"_tail_{n}"))
        for n, m in measures.items()
    }
    return spans.withColumns(merged).select(*keys, "event_ts", *measures)


def _scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    span_us: int,
    measures: Mapping[str, Measure],
    wanted: Column,
) -> DataFrame:
    """Compute ``trailing_aggregates`` in slices, so a block can hold any number of rows."""
    exploded = _explode_head_and_tail(
        materialize(_aggregate_by_timestamp(df, keys, measures, wanted)), span_us
    )
    exploded = exploded.withColumn("_slice", floor_div(F.col("_offset"), SLICE_US))
    block_keys = [*keys, "_block"]
    slice_keys = [*keys, "_block", "_slice"]

    slice_measures = {name: replace(m, source=name) for name, m in measures.items()}
    totals = _aggregate(exploded, [*slice_keys, "_is_tail"], slice_measures)
    other_slices = _aggregate_spans(totals, block_keys, "_slice", -1, measures).select(
        *slice_keys, F.struct(*measures).alias("_rest")
    )
    merged = [
        m.combine(F.col(n), F.col("_rest")[n]).alias(n) for n, m in measures.items()
    ]
    return (
        _aggregate_spans(exploded, slice_keys, "_offset", Window.currentRow, measures)
        .filter("_wanted")
        .join(other_slices, slice_keys)
        .select(*keys, "event_ts", *merged)
    )


def _aggregate_by_timestamp(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure], wanted: Column
) -> DataFrame:
    return _aggregate(df, [*keys, "event_ts"], {**measures, "_wanted": largest(wanted)})


def _explode_head_and_tail(df: DataFrame, span_us: int) -> DataFrame:
    """Emit each row twice: as a head row in its own block and as a tail row in the next."""
    micros = F.unix_micros("event_ts")
    return df.withColumn("_is_tail", F.explode(F.lit([False, True]))).withColumns(
        {
            "_block": floor_div(micros, span_us) + F.col("_is_tail").cast("int"),
            "_offset": F.pmod(micros, F.lit(span_us)),
        }
    )


def _aggregate_spans(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    frame_end: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return head rows, aggregating over head rows up to ``frame_end`` and later tail rows."""
    window = Window.partitionBy(*keys).orderBy(position)
    head_window = window.rangeBetween(Window.unboundedPreceding, frame_end)
    merged = {
        name: m.combine(m.aggregate(name).over(head_window), F.col(f"_tail_{name}"))
        for name, m in measures.items()
    }
    return _with_tail_aggregates(df, keys, position, measures).withColumns(merged)


def _with_tail_aggregates(
    df: DataFrame, keys: Sequence[str], position: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return head rows with ``_tail_<name>``, each measure over tail rows at later positions."""
    is_tail = F.col("_is_tail")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(position))
    tail_window = desc_window.rangeBetween(Window.unboundedPreceding, -1)
    tail_aggregates = {
        f"_tail_{name}": m.aggregate(F.when(is_tail, F.col(name))).over(tail_window)
        for name, m in measures.items()
    }
    return df.withColumns(tail_aggregates).filter(~is_tail)


def _aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[m.aggregate(m.source).alias(n) for n, m in measures.items()]
    )
