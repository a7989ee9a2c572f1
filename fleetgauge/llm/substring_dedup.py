"""Substring deduplication across a corpus using seed-and-extend matching.

1. Winnowing selects an anchor in every window of ``min_words`` words: the n-gram of
   ``anchor_words`` words with the lowest hash. Identical windows select the same anchor, so no
   duplicate is missed. See Schleimer et al., "Winnowing: Local Algorithms for Document
   Fingerprinting" (2003).
2. Anchors that occur more than once become seeds. Context words are extracted only for seeds.
3. Seeds are partitioned by anchor and extended left and right, one word at a time. All seeds of
   an anchor are extended together, which avoids pairwise comparisons.
4. Matches of at least ``min_words`` words are merged into maximal spans and removed from the text.

Skewed anchors are rekeyed by the full window hash to split their groups. Identical seeds within a
batch are resolved locally, so a very common passage sends only one row per batch to its anchor's
partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.frames import annotate, deduplicate_by_id, set_aside, sanitized_text
from fleetgauge.llm.words import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    hash_ngrams,
    find_runs,
    iter_slices,
    split_on_spaces,
)
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

ANCHOR_WORDS = 8
CROWDED_SEEDS = 1000

_RESULT_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "repeats": "array<struct<start: bigint, end: bigint>>",
    "kept_text": "string",
}


@dataclass(frozen=True)
class _MatchLengths:
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Total number of words, left plus right, needed to extend a seed to a full window."""
        return self.window - self.anchor


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Find duplicate passages and add ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if
    it is part of a sequence of ``min_words`` words that also starts earlier, either in a document
    with a smaller id or in the same document. ``anchor_words`` only affects performance.

    ``repeats`` lists the removed spans as end-exclusive word offsets. ``kept_text`` is the text
    without those spans and their trailing whitespace, or empty for null text. Rows with the same
    id are deduplicated, keeping the one whose text sorts last. Rows with a null id are excluded
    from matching, so they keep all their words and do not affect other rows.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    lengths = _MatchLengths(min_words, anchor_words)
    docs, restore = set_aside(docs, list(_RESULT_COLUMN_TYPES))
    # Both joins use every column of this DataFrame, so they share one shuffle of the texts.
    unique_docs = deduplicate_by_id(docs)

    seeds_with_context = (
        unique_docs.join(_find_seeds_by_document(docs, lengths), "doc_id")
        .withColumn("text", sanitized_text())
        .mapInArrow(
            partial(_iter_seeds_with_context, lengths=lengths),
            "anchor bigint, doc_id bigint, start bigint, end bigint, before binary, after binary",
        )
    )
    matches = (
        seeds_with_context.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(
            partial(_extend_seeds, lengths=lengths),
            "doc_id bigint, start bigint, end bigint",
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("matches"))
    )
    docs_with_matches = docs.where(F.col("doc_id").isNull()).unionByName(
        unique_docs.join(matches, "doc_id", "left"), allowMissingColumns=True
    )
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    return restore(
        annotate(
            docs_with_matches,
            result_schema,
            _remove_matches,
            sanitized_text(),
            F.col("matches"),
        )
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove duplicate passages from each text and drop fully duplicated documents.

    ``n_chars``, if present, is updated to match the new text. Rows without duplicates are unchanged.
    """
    aliased_docs, restore = set_aside(docs)
    has_duplicates = F.col("n_removed") > 0
    new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    column_updates = {
        alias: F.when(has_duplicates, new_values[name]).otherwise(F.col(alias))
        for name, alias in zip(docs.columns, aliased_docs.columns)
        if name in new_values
    }
    deduplicated_docs = remove_repeats(
        aliased_docs, min_words, min(ANCHOR_WORDS, min_words)
    )
    retained_docs = deduplicated_docs.where(
        ~has_duplicates | (F.col("n_removed") < F.col("n_words"))
    )
    return restore(retained_docs.withColumns(column_updates))


def _find_seeds_by_document(docs: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Return ``seeds`` per document: the positions of repeated anchors, with hot keys flagged."""
    anchors = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", sanitized_text().alias("text"))
        .mapInArrow(
            partial(_extract_anchors, lengths=lengths),
            "anchor bigint, doc_id bigint, position bigint, has_twin boolean, is_later boolean",
        )
    )
    # To limit skew, one row per batch represents each anchor; the rest are also keyed by document.
    anchor_window = Window.partitionBy(
        "anchor", F.when(F.col("is_later"), F.col("doc_id"))
    )
    seeds = materialize(
        anchors.withColumn(
            "is_seed", F.col("has_twin") | (F.count("*").over(anchor_window) > 1)
        )
        .where("is_seed")
        .select("anchor", "doc_id", "position")
    )
    skew_flags = seeds.groupBy("anchor").agg(
        (F.count("*") > CROWDED_SEEDS).alias("crowded")
    )
    flagged_seeds = join_lookup(
        seeds, materialize(skew_flags.where("crowded")), ["anchor"], "left"
    )
    seed = F.struct("position", F.col("crowded").isNotNull().alias("crowded"))
    # collect_set keeps the result bounded by text length, even if many rows share an id.
    return flagged_seeds.groupBy("doc_id").agg(F.collect_set(seed).alias("seeds"))


def _winnow(
    words: Words, grams: np.ndarray, lengths: _MatchLengths
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of each window and of its anchor."""
    window_starts = np.flatnonzero(words.remaining() >= lengths.window)
    if not len(window_starts):
        return window_starts, window_starts
    candidate_hashes = np.lib.stride_tricks.sliding_window_view(
        grams, lengths.reach + 1
    )
    return window_starts, window_starts + candidate_hashes.argmin(axis=1)[window_starts]


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], lengths: _MatchLengths
) -> Iterator[pa.RecordBatch]:
    def extract_from_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = split_on_spaces(rows["text"])
        grams = hash_ngrams(words.hashes(), lengths.anchor)
        anchor_starts = _winnow(words, grams, lengths)[1]
        anchor_starts = anchor_starts[np.diff(anchor_starts, prepend=-1) > 0]
        return pa.record_batch(
            {
                "anchor": grams[anchor_starts].view(np.int64),
                "doc_id": rows["doc_id"]
                .cast(pa.int64())
                .take(words.owners()[anchor_starts]),
                "position": words.positions()[anchor_starts],
            }
        )

    for batch in batches:
        anchor_batch = pa.concat_batches(
            [extract_from_slice(batch[rows]) for rows in iter_slices(batch["text"])]
        )
        if len(batch["doc_id"].unique()) < len(batch):
            anchor_batch = anchor_batch.filter(
                ~anchor_batch.to_pandas().duplicated().to_numpy()
            )
        anchors = anchor_batch["anchor"].to_pandas()
        anchor_batch = anchor_batch.append_column(
            "has_twin", pa.array(anchors.duplicated(keep=False))
        )
        yield anchor_batch.append_column("is_later", pa.array(anchors.duplicated()))


def _iter_seeds_with_context(
    batches: Iterator[pa.RecordBatch], lengths: _MatchLengths
) -> Iterator[pa.RecordBatch]:
    """Yield seeds with context from the windows that selected them.

    Duplicate seeds within a batch are emitted as resolved matches with null context.
    """
    for batch in batches:
        seeds = pa.concat_batches(
            [
                _extract_seed_context(batch[rows], lengths)
                for rows in iter_slices(batch["text"])
            ]
        )
        seeds = seeds.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        codes = {
            name: seeds[name].dictionary_encode().indices
            for name in ("anchor", "before", "after")
        }
        is_duplicate = pa.table(codes).to_pandas().duplicated().to_numpy()
        yield seeds.filter(~is_duplicate)
        yield _merge_seeds_into_matches(seeds.filter(is_duplicate))


def _merge_seeds_into_matches(seeds: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping seeds per document, using ``doc_id`` as the partition key in ``anchor``.

    The input must be sorted by ``doc_id`` and ``start``.
    """
    ids, starts, ends = (seeds[name].to_numpy() for name in ("doc_id", "start", "end"))
    is_span_start = np.ones(len(seeds), bool)
    is_span_start[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > ends[:-1])
    null_context = pa.nulls(is_span_start.sum(), pa.binary())
    columns = [
        ids[is_span_start],
        ids[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        null_context,
        null_context,
    ]
    return pa.record_batch(columns, schema=seeds.schema)


def _extract_seed_context(
    rows: pa.RecordBatch, lengths: _MatchLengths
) -> pa.RecordBatch:
    words = split_on_spaces(rows["text"])
    hashes = words.hashes()
    grams = hash_ngrams(hashes, lengths.anchor)

    doc_indices = pc.list_parent_indices(rows["seeds"]).to_numpy()
    positions, skew_flags = map(np.asarray, rows["seeds"].flatten().flatten())
    # Out-of-bounds seeds come from a different text with the same id.
    in_bounds = positions < words.counts()[doc_indices]
    seed_indices = (words.firsts[doc_indices] + positions)[in_bounds]
    is_seed, is_skewed = np.zeros((2, len(words)), bool)
    is_seed[seed_indices] = True
    is_skewed[seed_indices[skew_flags[in_bounds]]] = True

    windows, anchors = _winnow(words, grams, lengths)
    windows = windows[is_seed[anchors]]
    anchors = anchors[is_seed[anchors]]
    is_span_start = (np.diff(anchors, prepend=-1) != 0) | is_skewed[anchors]
    is_span_end = np.roll(is_span_start, -1)
    starts = windows[is_span_start]
    ends = windows[is_span_end] + lengths.window
    anchors = anchors[is_span_start]
    window_hashes = hash_ngrams(hashes, lengths.window)[starts]
    keys = np.where(is_skewed[anchors], window_hashes, grams[anchors])
    doc_indices = words.owners()[starts]
    return pa.record_batch(
        {
            "anchor": keys.view(np.int64),
            "doc_id": rows["doc_id"].cast(pa.int64()).take(doc_indices),
            "start": starts - words.firsts[doc_indices],
            "end": ends - words.firsts[doc_indices],
            "before": pa.array(words.phrases(starts, anchors), pa.binary()),
            "after": pa.array(
                words.phrases(anchors + lengths.anchor, ends), pa.binary()
            ),
        }
    )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], lengths: _MatchLengths
) -> Iterator[pa.RecordBatch]:
    """Yield the span over which each seed matches earlier seeds, if it covers a full window.

    The input must be sorted by ``anchor``, ``doc_id`` and ``start``.
    """
    reach, carryover = lengths.reach, []
    for batch in batches:
        yield batch.filter(batch["before"].is_null()).select(["doc_id", "start", "end"])
        seeds = pa.concat_batches(
            [*carryover, batch.filter(batch["before"].is_valid())]
        )
        if not len(seeds):
            continue
        anchors, starts, ends = (
            seeds[name].to_numpy() for name in ("anchor", "start", "end")
        )
        before = split_on_spaces(seeds["before"])
        after = split_on_spaces(seeds["after"])
        left_groups = _compute_match_groups(
            anchors, before, before.firsts[1:] - 1, -1, reach
        )
        right_groups = _compute_match_groups(
            anchors, after, after.firsts[:-1], 1, reach
        )
        # Row n flags seeds that match an earlier seed for n words left and reach - n words right.
        group_keys = (
            left << 32 | right
            for left, right in zip(left_groups, reversed(right_groups))
        )
        is_match = np.array([pd.Index(keys).duplicated() for keys in group_keys])
        positions = starts + before.counts()
        max_left = reach - is_match[::-1].argmax(axis=0)
        min_left = is_match.argmax(axis=0)
        matches = {
            "doc_id": seeds["doc_id"],
            "start": positions - max_left,
            "end": positions - min_left + lengths.window,
        }
        yield pa.record_batch(matches).filter(is_match.any(axis=0))

        has_new_window = is_match.sum(axis=0) <= ends - starts - lengths.window
        carryover = [seeds.filter((anchors == anchors[-1]) & has_new_window)]


def _compute_match_groups(
    anchors: np.ndarray,
    context: Words,
    start_indices: np.ndarray,
    direction: int,
    reach: int,
) -> list[np.ndarray]:
    """Return group ids for each extension of 0 to ``reach`` words. Matching seeds share an id."""
    word_ids = context.vocabulary()[1]
    lengths = context.counts()
    group_ids = [pd.factorize(anchors)[0]]
    for step in range(reach):
        # Seeds with no context left get a unique sentinel id so they cannot match.
        next_word = len(context) + np.arange(len(anchors))
        has_next = step < lengths
        next_word[has_next] = word_ids[start_indices[has_next] + direction * step]
        group_ids.append(pd.factorize(group_ids[-1] << 32 | next_word)[0])
    return group_ids


def _remove_matches(texts: pa.Array, matches: pa.Array) -> list:
    words = split_on_spaces(texts)
    doc_offsets = words.firsts[pc.list_parent_indices(matches).to_numpy()]
    start_counts, end_counts = (
        np.bincount(doc_offsets + boundary.to_numpy(), minlength=len(words) + 1)
        for boundary in matches.flatten().flatten()
    )
    starts, ends = find_runs(
        np.cumsum(start_counts - end_counts)[:-1] > 0, words.firsts
    )
    doc_indices = words.owners()[starts]
    offsets = np.searchsorted(starts, words.firsts)
    spans = [starts - words.firsts[doc_indices], ends - words.firsts[doc_indices]]
    repeats = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.bounds[doc_indices + 1]
    )
    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept_texts = to_binary_array(
        words.data[keep_mask],
        words.bounds - lengths_to_offsets(byte_ends - byte_starts)[offsets],
    )
    return [
        words.counts(),
        np.diff(lengths_to_offsets(ends - starts)[offsets]),
        repeats,
        kept_texts,
    ]
