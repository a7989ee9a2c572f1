"""Score documents with a Stupid Backoff language model, using joins instead of an in-memory model.

See Brants et al., "Large Language Models in Machine Translation" (2007). The plan is:

    documents -> exploded n-grams -> group by hash shard -> count table
                 exploded n-grams -> join with the count table, shard by shard
                                  -> join back to documents -> apply backoff, sum per document

A corpus has several n-grams per word, so one Spark row per n-gram would shuffle many times the
size of the text. Instead, documents are partitioned into blocks, n-grams are pre-aggregated per
block, and each (block, shard) pair is shuffled as a single row of compressed columns. An n-gram
therefore reaches its shard at most once per block, regardless of its frequency.

N-grams are identified by their hash, truncated to the shard bits plus another 48 bits.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetgauge.llm.frames import sanitized_text
from fleetgauge.llm.words import (
    lengths_to_offsets,
    hash_ngrams,
    repeat_indices,
    iter_slices,
    split_normalized,
)
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

BLOCK_BYTES = 12 * 2**20
# Duplicate rows whose combined size exceeds this are spread across all blocks to avoid skew.
FLOOD_BYTES = 2**20
MAX_TASKS = 100_000

_NGRAMS_SCHEMA = "block int, shard int, size bigint, grams binary, counts binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, n_backoffs bigint, log10_score double"

# A slice of a block: the number of words in each text, and the n-gram hashes of each order.
_Part = tuple[np.ndarray, list[np.ndarray]]


@dataclass(frozen=True)
class _PartitionLayout:
    order: int
    blocks: int

    @property
    def shard_bits(self) -> int:
        """Number of bits needed for at least as many shards as blocks, which bounds shard size."""
        return (self.blocks - 1).bit_length()

    @property
    def shards(self) -> int:
        return 2**self.shard_bits

    @property
    def hash_bits(self) -> int:
        return min(64, 48 + self.shard_bits)


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
) -> DataFrame:
    """Score each row using n-gram counts from ``corpus`` (default: all other rows of ``docs``).

    Words are lowercased runs of letters and digits. A word's score is the relative frequency of
    the longest known n-gram ending in it, multiplied by ``discount`` per dropped context word.
    An unknown word backs off once more, to ``1 / (total word count + 1)``.

    Returns only ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, the summed
    ``log10_score`` and ``perplexity``. A text with no words has a zero score and null perplexity.
    A row's own n-grams are excluded from its counts, but those of its duplicates are included.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be positive, and discount above 0 and at most 1")
    docs, docs_bytes = _with_block_keys(docs)
    corpus, corpus_bytes = (None, 0) if corpus is None else _with_block_keys(corpus)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    layout = _PartitionLayout(
        order, max(4 * parallelism, -(-max(docs_bytes, corpus_bytes) // BLOCK_BYTES))
    )
    blocks = _group_into_blocks(docs, layout)
    exploded = _explode_ngrams(blocks, layout)
    if corpus is None:
        # Prune singleton n-grams: they can only match the row they came from.
        count_table = _build_count_table(exploded, layout, min_count=2)
    else:
        count_table = _build_count_table(
            _explode_ngrams(_group_into_blocks(corpus, layout), layout),
            layout,
            min_count=1,
        )

    joined = exploded.cogroup(count_table).applyInArrow(
        _join_counts, "block int, shard int, size bigint, counts binary"
    )
    score_fn = partial(
        _score_block, layout=layout, discount=discount, leave_out=corpus is None
    )
    scores = blocks.cogroup(
        _group_round_robin(joined, "block", layout.blocks)
    ).applyInArrow(score_fn, _SCORES_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _with_block_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a block partition key, ``lot``, and their total size in bytes.

    The key is a hash of the row. Heavily duplicated rows would cause skew, so they are rekeyed
    by position and then materialized, because a retried task must assign them to the same blocks.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("lot"), doc_id, "text")
    size = F.sum(F.zeroifnull(F.octet_length("text")) + F.lit(32).cast("bigint"))
    is_skewed = (size > FLOOD_BYTES) & (F.count("*") > 1)
    key_stats = rows.groupBy("lot").agg(size.alias("size"), is_skewed.alias("is_flood"))
    total_bytes, n_skewed_keys = key_stats.agg(
        F.zeroifnull(F.sum("size")), F.count_if("is_flood")
    ).first()
    if n_skewed_keys:
        skewed_keys = materialize(key_stats.where("is_flood").select("lot"))
        skewed_rows, other_rows = (
            join_lookup(rows, skewed_keys, ["lot"], how) for how in ("semi", "anti")
        )
        rekeyed_rows = skewed_rows.withColumn(
            "lot", F.xxhash64(F.monotonically_increasing_id())
        )
        rows = other_rows.unionByName(materialize(rekeyed_rows))
    return rows, total_bytes


def _group_into_blocks(rows: DataFrame, layout: _PartitionLayout) -> GroupedData:
    block = F.pmod("lot", F.lit(layout.blocks)).cast("int").alias("block")
    return _group_round_robin(
        rows.select(block, "doc_id", sanitized_text().alias("text")),
        "block",
        layout.blocks,
    )


def _group_round_robin(rows: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Assign numbered groups to partitions round-robin; hash partitioning would skew the tasks."""
    return rows.repartitionById(min(n_groups, MAX_TASKS), number).groupBy(number)


def _explode_ngrams(blocks: GroupedData, layout: _PartitionLayout) -> GroupedData:
    """Return each block's distinct n-grams of all orders, sorted and counted, grouped by shard."""

    def explode_block(rows: pa.Table) -> pa.Table:
        grams, counts = _count_ngrams(_extract_ngrams(rows, layout))
        shard_ids = (grams >> (layout.hash_bits - layout.shard_bits)).astype(np.int32)
        starts = _run_starts(shard_ids)
        shards = shard_ids[starts]
        sizes = np.diff(starts, append=len(grams))
        parts = [slice(start, start + size) for start, size in zip(starts, sizes)]
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(shards)),
                "shard": shards,
                "size": sizes,
                "grams": pa.array(
                    [_pack_sorted(grams[part]) for part in parts], pa.binary()
                ),
                "counts": pa.array(
                    [_pack(counts[part]) for part in parts], pa.binary()
                ),
            }
        )

    return _group_round_robin(
        blocks.applyInArrow(explode_block, _NGRAMS_SCHEMA), "shard", layout.shards
    )


def _build_count_table(
    exploded: GroupedData, layout: _PartitionLayout, min_count: int
) -> GroupedData:
    """Aggregate corpus-wide n-gram counts into one row of sorted n-grams per shard."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        grams = _unpack_ngrams(rows)
        counts = _unpack_counts(rows)
        sort_order = np.argsort(grams, kind="stable")
        grams = grams[sort_order]
        starts = _run_starts(grams)
        totals = np.add.reduceat(counts[sort_order], starts)
        meets_min_count = totals >= min_count
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "size": [meets_min_count.sum()],
                "grams": [_pack_sorted(grams[starts[meets_min_count]])],
                "counts": [_pack(totals[meets_min_count])],
            }
        )

    schema = "shard int, size bigint, grams binary, counts binary"
    return _group_round_robin(
        exploded.applyInArrow(sum_counts, schema), "shard", layout.shards
    )


def _join_counts(exploded: pa.Table, table: pa.Table) -> pa.Table:
    """Left merge join one shard's n-grams with its count table, preserving the n-gram order."""
    query_grams = _unpack_ngrams(exploded)
    table_grams = _unpack_ngrams(table)
    sizes = exploded["size"].to_numpy()
    counts = np.zeros(len(query_grams), np.int64)
    if len(table_grams):
        indices = np.minimum(
            np.searchsorted(table_grams, query_grams), len(table_grams) - 1
        )
        counts = np.where(
            table_grams[indices] == query_grams, _unpack_counts(table)[indices], 0
        )
    packed = [
        _pack(counts[start : start + n])
        for start, n in zip(lengths_to_offsets(sizes), sizes)
    ]
    keys = exploded.select(["block", "shard", "size"])
    return keys.append_column("counts", pa.array(packed, pa.binary()))


def _score_block(
    rows: pa.Table,
    joined: pa.Table,
    *,
    layout: _PartitionLayout,
    discount: float,
    leave_out: bool,
) -> pa.Table:
    parts = _extract_ngrams(rows, layout)
    block_grams = _count_ngrams(parts)[0]
    totals = _unpack_counts(joined.sort_by("shard"))

    def lookup_counts(grams: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        distinct, indices = np.unique(grams, return_inverse=True)
        counts = totals[np.searchsorted(block_grams, distinct)][indices]
        if not leave_out:
            return counts
        doc_gram_ids = pd.factorize(doc_indices * len(distinct) + indices)[0]
        return np.maximum(counts - np.bincount(doc_gram_ids)[doc_gram_ids], 0)

    doc_sums = []
    for n_words, grams_by_order in parts:
        doc_indices, positions = repeat_indices(n_words)
        # Row n holds the count of the n-gram ending at each word. Row 0 holds the total word count.
        counts = np.zeros((layout.order + 1, len(doc_indices)))
        counts[0] = totals[0] - leave_out * n_words[doc_indices]
        for n, grams in enumerate(grams_by_order, start=1):
            has_context = positions >= n - 1
            counts[n, has_context] = lookup_counts(grams, doc_indices[has_context])
        word_stats = _compute_backoff_scores(
            counts, np.minimum(positions + 1, layout.order), discount
        )
        doc_sums.append(
            [n_words, *(np.bincount(doc_indices, x, len(n_words)) for x in word_stats)]
        )

    n_words, n_unknown, n_backoffs, log10_score = map(np.concatenate, zip(*doc_sums))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": n_words,
            "n_unknown": n_unknown.astype(np.int64),
            "n_backoffs": n_backoffs.astype(np.int64),
            "log10_score": log10_score.astype(np.float64),
        }
    )


def _compute_backoff_scores(
    counts: np.ndarray, max_order: np.ndarray, discount: float
) -> list[np.ndarray]:
    """Return the unknown flag, backoff count and log10 score of each word."""
    word_indices = np.arange(counts.shape[1])
    # Every suffix of a known n-gram is also known, so this gives the highest known order.
    order = np.count_nonzero(counts[1:], axis=0)
    context_counts = np.where(
        order > 1, counts[order - 1, word_indices - 1], counts[0] + (order == 0)
    )
    frequency = np.where(order > 0, counts[order, word_indices], 1) / context_counts
    backoffs = max_order - order
    return [order == 0, backoffs, np.log10(frequency) + backoffs * np.log10(discount)]


def _extract_ngrams(rows: pa.Table, layout: _PartitionLayout) -> list[_Part]:
    texts, parts = rows["text"].combine_chunks(), []
    for part in iter_slices(texts):
        words = split_normalized(texts[part])
        hashes, remaining = words.hashes(), words.remaining()
        grams_by_order = [
            hash_ngrams(hashes, n)[remaining >= n] >> (64 - layout.hash_bits)
            for n in range(1, layout.order + 1)
        ]
        parts.append((words.counts(), grams_by_order))
    return parts


def _count_ngrams(parts: list[_Part]) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-grams and their counts.

    The first entry is the empty n-gram, whose hash is zero and whose count is the number of words.
    """
    all_grams = np.concatenate(
        [grams for _, grams_by_order in parts for grams in grams_by_order]
    )
    all_grams.sort()
    starts = _run_starts(all_grams)
    n_words = sum(counts.sum() for counts, _ in parts)
    counts = np.diff(starts, append=len(all_grams))
    return np.append(np.uint64(0), all_grams[starts]), np.append(n_words, counts)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _pack(values: np.ndarray) -> bytes:
    """Encode integers as a byte-width header followed by their zstd-compressed byte planes."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.ravel()
    return bytes([downcast.itemsize]) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(pa.decompress(packed[1:], width * size, "zstd"), np.uint8)
    return (
        np.stack(planes.reshape(width, size), axis=1)
        .view(f"<u{width}")[:, 0]
        .astype(np.uint64)
    )


def _pack_sorted(grams: np.ndarray) -> bytes:
    """Encode sorted hashes: the incompressible low 32 bits raw, then the high 32 bits as deltas."""
    return grams.astype(np.uint32).tobytes() + _pack(
        np.diff(grams >> 32, prepend=np.uint64(0))
    )


def _unpack_sorted(packed: bytes, size: int) -> np.ndarray:
    high_bits = np.cumsum(_unpack(packed[4 * size :], size))
    return high_bits << 32 | np.frombuffer(packed, np.uint32, size)


def _unpack_ngrams(rows: pa.Table) -> np.ndarray:
    parts = map(_unpack_sorted, rows["grams"].to_pylist(), rows["size"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    parts = map(_unpack, rows["counts"].to_pylist(), rows["size"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
