"""Detect benchmark items in training documents, including edited or reworded copies.

Every word n-gram of an item is a seed regardless of its corpus frequency, so heavily duplicated
leaks are still detected. Each seed match pairs the item with the surrounding passage, and the
pair is scored by word-level Smith-Waterman alignment. Case and punctuation are ignored.

Common phrases produce many candidate passages. Candidates are pruned when an upper bound on
their score rules out a leak, and duplicate passages within a batch are aligned only once.

The benchmark is split by total size into bounded blocks. Each block is indexed and broadcast,
and costs one scan of the corpus. The search never shuffles the corpus text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import annotate, set_aside, sanitized_text
from fleetgauge.llm.words import (
    Words,
    hash_ngrams,
    repeat_indices,
    iter_slices,
    split_normalized,
)
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

BLOCK_BYTES = 8 * 2**20
SEEDS_AT_ONCE = 2**18
MAX_CELLS_PER_BATCH = 2**18
MATCH, MISMATCH, GAP = 2, -1, -1

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: bigint, score: bigint, similarity: double, "
    "start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Seed length and score thresholds for leak detection.

    A passage is compared with an item if they share ``seed_words`` consecutive words.

    An alignment is a leak if its score reaches ``min_similarity`` times that of an exact copy, or
    that of ``excerpt_words`` matching words. Scores below that of ``chance_words`` matching words
    are treated as coincidental, so items shorter than that must match in full.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    excerpt_words: int = 13
    chance_words: int = 6

    def needed_score(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum score that counts as a leak for each item length, in words."""
        min_words = np.clip(
            self.min_similarity * item_lengths, self.chance_words, self.excerpt_words
        )
        return MATCH * np.minimum(min_words, item_lengths)


@dataclass(frozen=True)
class _InvertedIndex:
    """Index of one block of items: distinct n-grams and sorted postings (number, item, offset)."""

    item_ids: pa.Array
    firsts: np.ndarray
    word_hashes: np.ndarray
    grams: pd.Index
    postings: pd.DataFrame


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per row of ``docs`` and ``benchmark`` item ``(item_id, text)`` found in it.

    Each row has ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity`` (1 for
    an exact copy) and word offsets ``start`` and ``end``. Ties go to the earlier passage. Null
    ids are preserved, and duplicate items count once. Texts and items that are null or shorter
    than a seed never match.
    """
    block_results = _search_benchmark_blocks(
        docs.select("doc_id", "text"), benchmark, config
    )
    return reduce(DataFrame.union, block_results).select("doc_id", F.inline("leaks"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``similarity``.

    Ties go to the smaller item id. Clean rows get a null ``item_id`` and a similarity of zero.
    """
    output_cols = ["contaminated", "n_items", "item_id", "similarity"]
    docs, restore_columns = set_aside(docs, output_cols)
    sort_keys = F.transform(
        "leaks", lambda leak: _rank(leak["similarity"], leak["item_id"])
    )
    summary_exprs = {
        "n_items": F.size("leaks").cast("bigint"),
        "closest": F.array_min(sort_keys),
    }
    block_results = _search_benchmark_blocks(docs, benchmark, config)
    flagged, *other_results = (df.withColumns(summary_exprs) for df in block_results)
    if other_results:
        flagged = _merge_block_results(flagged, other_results)
    output_exprs = {
        "contaminated": F.col("n_items") > 0,
        "item_id": F.col("closest.item_id"),
        "similarity": F.coalesce(-F.col("closest.rank"), F.lit(0.0)),
    }
    return restore_columns(flagged.withColumns(output_exprs))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the columns unchanged."""
    docs, restore_columns = set_aside(docs)
    return restore_columns(
        flag_contaminated(docs, benchmark, config).where(~F.col("contaminated"))
    )


def _search_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> list[DataFrame]:
    """Return one DataFrame per benchmark block: ``docs`` with that block's matches in ``leaks``."""
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitized_text().alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.lit(16).cast("bigint"))
    ).first()[0]
    n_blocks = (total_bytes or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def search_block(block_id: int) -> DataFrame:
        index = _build_index(
            items.where(block == block_id).distinct().toArrow(), config.seed_words
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        return annotate(
            docs,
            _LEAKS_SCHEMA,
            lambda texts: [_find_leaks_in_batch(texts, broadcast_index.value, config)],
        )

    return list(map(search_block, range(n_blocks)))


def _rank(similarity: Column, item_id: Column) -> Column:
    """Build a struct sort key that orders by descending similarity, then by item id."""
    return F.struct((-similarity).alias("rank"), item_id.alias("item_id"))


def _merge_block_results(
    flagged: DataFrame, other_results: list[DataFrame]
) -> DataFrame:
    """Merge in the other blocks' results, joining on a text digest because ids may be missing."""
    digest = F.sha2(sanitized_text(), 256).alias("digest")
    block_matches = (
        df.where("n_items > 0").select(digest, "n_items", "closest").distinct()
        for df in other_results
    )
    other_matches = materialize(
        reduce(DataFrame.union, block_matches)
        .groupBy("digest")
        .agg(F.sum("n_items").alias("n_more"), F.min("closest").alias("closest"))
        .select("digest", "n_more", "closest.*")
    )
    other_closest = F.when(F.col("n_more") > 0, F.struct("rank", "item_id"))
    return join_lookup(
        flagged.select("*", digest), other_matches, ["digest"], "left"
    ).withColumns(
        {
            "n_items": F.col("n_items") + F.zeroifnull("n_more"),
            "closest": F.least("closest", other_closest),
        }
    )


def _build_index(items: pa.Table, seed_words: int) -> _InvertedIndex:
    words = split_normalized(items["text"].combine_chunks())
    hashes = words.hashes()
    is_seed_start = words.remaining() >= seed_words
    gram_ids, grams = pd.factorize(hash_ngrams(hashes, seed_words)[is_seed_start])
    postings = pd.DataFrame(
        {
            "number": gram_ids,
            "item": words.owners()[is_seed_start],
            "offset": words.positions()[is_seed_start],
        }
    ).sort_values("number", ignore_index=True)
    item_ids = items["item_id"].combine_chunks()
    return _InvertedIndex(item_ids, words.firsts, hashes, pd.Index(grams), postings)


def _find_ngram_matches(
    words: Words, hashes: np.ndarray, indexed_grams: pd.Index, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions where an indexed n-gram starts, and the matching n-gram ids."""
    gram_ids = indexed_grams.get_indexer(hash_ngrams(hashes, config.seed_words))
    match_positions = np.flatnonzero(
        (gram_ids >= 0) & (words.remaining() >= config.seed_words)
    )
    return match_positions, gram_ids[match_positions]


def _find_leaks_in_batch(
    texts: pa.Array, index: _InvertedIndex, config: MatchConfig
) -> list[list[tuple]]:
    words = split_normalized(texts)
    hashes = words.hashes()
    leaks = [[] for _ in range(len(texts))]
    alignments = [
        matches
        for passages in _iter_candidate_passages(words, hashes, index, config)
        for matches in _align_passages(passages, hashes, index, config)
    ]
    if alignments:
        ranked = pd.concat(alignments).sort_values(
            ["score", "end"], ascending=[False, True]
        )
        for best in ranked.drop_duplicates(["owner", "item"]).itertuples():
            item_id = index.item_ids[best.item].as_py()
            doc_start = words.firsts[best.owner]
            scores = (best.score, best.score / (MATCH * best.length))
            leaks[best.owner].append(
                (item_id, *scores, best.start - doc_start, best.end - doc_start)
            )
    return leaks


def _iter_candidate_passages(
    words: Words, hashes: np.ndarray, index: _InvertedIndex, config: MatchConfig
) -> Iterator[pd.DataFrame]:
    """Yield the passages around seed matches, with room for one item length of inserted words.

    Candidates are batched because a phrase shared by many items produces a seed for each of them.
    """
    match_positions, gram_ids = _find_ngram_matches(words, hashes, index.grams, config)
    posting_gram_ids, items, offsets = (
        index.postings[n].to_numpy() for n in ("number", "item", "offset")
    )
    posting_starts, posting_ends = (
        np.searchsorted(posting_gram_ids, gram_ids, side) for side in ("left", "right")
    )
    doc_indices = words.owners()
    item_lengths = np.diff(index.firsts)
    n_seeds = posting_ends - posting_starts
    split_points = np.flatnonzero(np.diff(np.cumsum(n_seeds) // SEEDS_AT_ONCE)) + 1
    for batch in np.split(np.arange(len(match_positions)), split_points):
        match_idx, posting_offset = repeat_indices(n_seeds[batch])
        word_idx = match_positions[batch[match_idx]]
        posting_idx = posting_starts[batch[match_idx]] + posting_offset
        doc_idx = doc_indices[word_idx]
        length = item_lengths[items[posting_idx]]
        # Round down so that all seeds from one copy map to the same passage or the next one.
        anchor = (
            (word_idx - words.firsts[doc_idx] - offsets[posting_idx]) // length * length
        )
        columns = {
            "owner": doc_idx,
            "item": items[posting_idx],
            "length": length,
            "start": words.firsts[doc_idx] + np.maximum(anchor - length, 0),
            "end": np.minimum(
                words.firsts[doc_idx] + anchor + 3 * length, words.firsts[doc_idx + 1]
            ),
        }
        yield pd.DataFrame(columns).drop_duplicates()


def _align_passages(
    passages: pd.DataFrame,
    hashes: np.ndarray,
    index: _InvertedIndex,
    config: MatchConfig,
) -> Iterator[pd.DataFrame]:
    """Prune passages by score upper bound, align the rest with their items, and yield the leaks."""
    candidates = [
        batch[
            score_upper_bound(item_seqs, passage_seqs)
            >= config.needed_score(batch["length"].to_numpy())
        ]
        for batch, item_seqs, passage_seqs in _batch_alignment_pairs(
            passages, hashes, index
        )
    ]
    if not candidates:
        return
    for batch, item_seqs, passage_seqs in _batch_alignment_pairs(
        pd.concat(candidates), hashes, index
    ):
        scores, end_positions = _align_distinct(item_seqs, passage_seqs)
        is_leak = scores >= config.needed_score(batch["length"].to_numpy())
        if is_leak.any():
            starts = batch["start"].to_numpy()[is_leak]
            ends = starts + end_positions[is_leak] + 1
            # Align the reversed sequences to find where each alignment starts.
            reversed_passages = _pad_sequences(hashes, starts, ends, 1)[:, ::-1]
            reverse_offsets = _align_distinct(
                item_seqs[is_leak, ::-1], reversed_passages
            )[1]
            starts = starts + reversed_passages.shape[1] - 1 - reverse_offsets
            yield batch[is_leak].assign(score=scores[is_leak], start=starts, end=ends)


def _batch_alignment_pairs(
    passages: pd.DataFrame, hashes: np.ndarray, index: _InvertedIndex
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield length-bucketed batches of passages with their padded item and passage word hashes."""
    for log2_length, bucket in passages.groupby(np.ceil(np.log2(passages["length"]))):
        batch_size = max(1, int(MAX_CELLS_PER_BATCH / (4 * 2**log2_length)))
        for offset in range(0, len(bucket), batch_size):
            batch = bucket.iloc[offset : offset + batch_size]
            item_idx, starts, ends = (
                batch[name].to_numpy() for name in ("item", "start", "end")
            )
            item_seqs = _pad_sequences(
                index.word_hashes, index.firsts[item_idx], index.firsts[item_idx + 1], 0
            )
            yield batch, item_seqs, _pad_sequences(hashes, starts, ends, 1)


def score_upper_bound(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Compute an upper bound on the alignment score of each pair of rows in linear time.

    A passage word scores at most a match, and only if it is in the item. Other words are penalized.
    """
    # Hash collisions count as matches, which can only raise the bound.
    n_slots = 32 << items.shape[1].bit_length()
    row_offsets = n_slots * np.arange(len(items))[:, None]
    in_item = np.zeros(len(items) * n_slots, bool)
    in_item[row_offsets + (items.view(np.int64) & (n_slots - 1))] = True
    may_match = in_item[row_offsets + (passages.view(np.int64) & (n_slots - 1))]
    prefix_sums = np.where(may_match, MATCH, max(MISMATCH, GAP)).cumsum(axis=1)
    return (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
    ).max(axis=1)


def _align_distinct(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``smith_waterman`` once per distinct pair of rows, reusing the result for duplicates."""
    pairs = np.array([row.tobytes() for row in np.hstack([items, passages])], object)
    pair_ids = pd.factorize(pairs)[0]
    unique_indices = np.unique(pair_ids, return_index=True)[1]
    scores, end_positions = smith_waterman(
        items[unique_indices], passages[unique_indices]
    )
    return scores[pair_ids], end_positions[pair_ids]


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's best local alignment score and its earliest end in the passage."""
    gap_costs = -GAP * np.arange(passages.shape[1], dtype=np.int32)
    dp_row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best_scores = np.zeros(passages.shape, np.int32)
    for word in items.T:
        match_scores = np.where(
            passages == word[:, None], np.int32(MATCH), np.int32(MISMATCH)
        )
        cell_scores = np.maximum(
            np.maximum(dp_row[:, :-1] + match_scores, dp_row[:, 1:] + GAP), 0
        )
        # With a linear gap penalty, gaps along the passage reduce to a running maximum.
        dp_row[:, 1:] = (
            np.maximum.accumulate(cell_scores + gap_costs, axis=1) - gap_costs
        )
        np.maximum(best_scores, dp_row[:, 1:], out=best_scores)
    return best_scores.max(axis=1).astype(np.int64), best_scores.argmax(axis=1)


def _pad_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, pad_value: int
) -> np.ndarray:
    indices = starts[:, None] + np.arange((ends - starts).max())
    return np.where(
        indices < ends[:, None], hashes.take(indices, mode="clip"), np.uint64(pad_value)
    )
