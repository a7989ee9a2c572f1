"""Deadband filter: keep a row only if it differs from the last kept row by at least a threshold.

Applied to readings, it compresses a series; applied to timestamps, it enforces a cooldown. Each
decision depends on the previous one, which no window function can express. Each non-skewed group
streams through one task in constant memory. Skewed groups are split into chunks of bounded size:
the chunks compute their state transitions in parallel, a short sequential pass resolves their
initial states, and they are then filtered independently. Both paths produce the same result.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.primitives.crowding import CHUNK_COLUMN, split_skewed_groups

Batches = Iterator[pa.RecordBatch]

# Target rows per batch. Filtering is vectorized across groups while enough of them remain active.
LOCKSTEP_ROWS = 200_000
MIN_VECTORIZED_GROUPS = 32


def deadband(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    level: ColumnOrName,
    reach: float,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add a ``kept`` flag and ``anchor``, the level of the last kept row at or before each row.

    The first row of each group is kept, as is any row whose level differs from the anchor by at
    least ``reach``. Keys must be non-null, ``order`` unique within a group, and levels finite.
    """
    output_columns = [*df.columns, "kept", "anchor"]
    df = df.withColumn("_level", as_column(level).cast("double"))
    non_skewed, chunks = split_skewed_groups(df, keys, order, chunk_rows)
    filtered = _filter_groups(
        non_skewed.withColumn("_entry", F.lit(math.nan)), keys, order, reach
    )
    if chunks is not None:
        chunk_keys = [*keys, CHUNK_COLUMN]
        entry_anchors = _resolve_entry_anchors(
            _compute_chunk_transitions(chunks, chunk_keys, order, reach), keys, reach
        )
        filtered_chunks = _filter_groups(
            chunks.join(entry_anchors, chunk_keys), chunk_keys, order, reach
        )
        filtered = filtered.unionByName(filtered_chunks.drop(CHUNK_COLUMN))
    return filtered.select(*output_columns)


def _filter_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: float
) -> DataFrame:
    """Apply the filter to each group, starting from its ``_entry`` anchor (NaN if none)."""

    def filter_partition(batches: Batches) -> Batches:
        anchor = math.nan
        for batch, is_start in _with_group_starts(_coalesce_batches(batches), keys):
            levels = batch["_level"].to_numpy()
            starts = np.union1d(0, np.flatnonzero(is_start))
            entry_anchors = np.where(
                is_start[starts], batch["_entry"].to_numpy()[starts], anchor
            )
            anchors = _compute_anchors(levels, starts, entry_anchors, reach)
            prev_anchors = np.roll(anchors, 1)
            prev_anchors[starts], anchor = entry_anchors, anchors[-1]
            batch = batch.append_column(
                "kept", pa.array(~(np.abs(levels - prev_anchors) < reach))
            )
            yield batch.append_column("anchor", pa.array(anchors))

    schema = _extend_schema(df.schema, "kept boolean, anchor double")
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(filter_partition, schema)
    )


def _compute_anchors(
    levels: np.ndarray, starts: np.ndarray, entry_anchors: np.ndarray, reach: float
) -> np.ndarray:
    """Return the anchor at each row, given each group's start index and entry anchor."""
    anchors = np.empty_like(levels)
    indices = starts
    ends = np.append(starts[1:], len(levels))
    current = entry_anchors
    while len(indices) >= MIN_VECTORIZED_GROUPS:
        current = np.where(
            np.abs(levels[indices] - current) < reach, current, levels[indices]
        )
        anchors[indices] = current
        has_next = indices + 1 < ends
        indices = indices[has_next] + 1
        ends = ends[has_next]
        current = current[has_next]

    def update_anchor(anchor: float, level: float) -> float:
        return anchor if abs(level - anchor) < reach else level

    for i, end, anchor in zip(indices, ends, current.tolist()):
        anchors[i:end] = list(
            accumulate(levels[i:end].tolist(), update_anchor, initial=anchor)
        )[1:]
    return anchors


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= LOCKSTEP_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_chunk_transitions(
    chunks: DataFrame, chunk_keys: Sequence[str], order: Sequence[str], reach: float
) -> DataFrame:
    """Return each chunk's transitions, one per row (see ``compute_anchor_transitions``)."""

    def summarise_chunk(chunk: pa.Table) -> pa.Table:
        levels = chunk.sort_by([(name, "ascending") for name in order])[
            "_level"
        ].to_pylist()
        lows, highs, exits = zip(*compute_anchor_transitions(levels, reach))
        key_columns = {name: chunk[name][: len(exits)] for name in chunk_keys}
        transitions = {
            "_step": range(len(exits)),
            "_low": lows,
            "_high": highs,
            "_exit": exits,
        }
        return pa.table(key_columns | transitions)

    schema = _extend_schema(
        chunks.select(*chunk_keys).schema,
        "_step bigint, _low double, _high double, _exit double",
    )
    projected = chunks.select(*chunk_keys, *order, "_level")
    return projected.groupBy(*chunk_keys).applyInArrow(summarise_chunk, schema)


def _resolve_entry_anchors(
    transitions: DataFrame, keys: Sequence[str], reach: float
) -> DataFrame:
    """Apply each group's chunk transitions in order to find every chunk's entry anchor."""

    def resolve_partition(batches: Batches) -> Batches:
        anchor, anchor_updated = math.nan, False
        for batch, start_flags in _with_group_starts(batches, keys):
            entry_anchors = []
            columns = _columns_to_lists(batch, "_step", "_low", "_high", "_exit")
            for is_start, step, low, high, exit_anchor in zip(start_flags, *columns):
                if is_start:
                    anchor = math.nan
                if step == 0:
                    anchor_updated = False
                entry_anchors.append(anchor)
                if not anchor_updated and not (
                    anchor - low < reach and high - anchor < reach
                ):
                    anchor, anchor_updated = exit_anchor, True
            yield batch.append_column("_entry", pa.array(entry_anchors, pa.float64()))

    return (
        transitions.repartition(*keys)
        .sortWithinPartitions(*keys, CHUNK_COLUMN, "_step")
        .mapInArrow(
            resolve_partition, _extend_schema(transitions.schema, "_entry double")
        )
        .filter(F.col("_step") == 0)
        .select(*keys, CHUNK_COLUMN, "_entry")
    )


def compute_anchor_transitions(
    levels: list[float], reach: float
) -> list[tuple[float, float, float]]:
    """Return ``(low, high, exit)`` transitions that map any entry anchor to the final anchor.

    Only a new running minimum or maximum can be the first level to replace an anchor. The first
    transition whose ``low`` or ``high`` is outside the anchor's deadband therefore gives the final
    anchor, ``exit``. If none matches, the entry anchor is unchanged.
    """
    exit_anchors = list(levels)
    for i, successor in reversed(list(enumerate(_next_kept_indices(levels, reach)))):
        if successor is not None:
            exit_anchors[i] = exit_anchors[successor]

    transitions: list[tuple[float, float, float]] = []
    low, high = math.inf, -math.inf
    for level, exit_anchor in zip(levels, exit_anchors):
        if low <= level <= high:
            continue
        low, high = min(low, level), max(high, level)
        if transitions and transitions[-1][2] == exit_anchor:
            transitions.pop()
        transitions.append((low, high, exit_anchor))
        if high - low > 2 * reach:
            break
    return transitions


def _next_kept_indices(levels: list[float], reach: float) -> list[int | None]:
    """For each row taken as the anchor, return the index of the next kept row, or None."""
    successors: list[int | None] = [None] * len(levels)
    for sign in (1, -1):
        heap: list[tuple[float, int]] = []
        for i, level in enumerate(levels):
            while heap and sign * level - heap[0][0] >= reach:
                anchor_index = heapq.heappop(heap)[1]
                successors[anchor_index] = min(i, successors[anchor_index] or i)
            heapq.heappush(heap, (sign * level, i))
    return successors


def _with_group_starts(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch of a sorted partition with a mask marking the first row of each group."""
    last_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        is_start = np.zeros(batch.num_rows, dtype=bool)
        for name in keys:
            changed = pc.not_equal(batch[name][1:], batch[name][:-1])
            is_start[1:] |= changed.to_numpy(zero_copy_only=False)
        is_start[0] = [batch[name][0] for name in keys] != last_key
        last_key = [batch[name][-1] for name in keys]
        yield batch, is_start


def _columns_to_lists(batch: pa.RecordBatch, *names: str) -> list[list]:
    return [batch[name].to_numpy().tolist() for name in names]


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType(
        schema.fields + StructType.fromDDL(columns_ddl).fields
    ).toNullable()
