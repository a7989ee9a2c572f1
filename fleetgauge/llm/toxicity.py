"""Toxicity scoring based on fuzzy lexicon matching and the context around each hit.

The lexicon is either fitted on labelled documents or supplied by the caller. ``FuzzyLexicon``
matches each word against it. A hit's base score is the probability that its spelling is abusive.
The context window lowers that score for quotations and reported speech, and raises it for direct
address. Hits are aggregated into an evidence value per document, calibrated for document length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import annotate, sample_labelled_docs
from fleetgauge.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from fleetgauge.llm.words import Words, iter_slices, split_normalized
from fleetgauge.sources.workspace import materialize

TERMS_PER_BATCH = 1_000
MIN_PRECISION = 0.8
MIN_STRENGTH, MAX_STRENGTH = 0.25, 0.95
# Prior probability that a spelling is abusive at edit distances 0, 1 and 2.
PRIOR_STRENGTHS = (0.9, 0.85, 0.4)
PRIOR_WEIGHT = 2
# With these weights, a single-hit document scores roughly the same as the hit itself.
PRIOR_CALIBRATION = (0.9, 2.0, 0.0)

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir dein tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called calling quoted word term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)

_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\w)["'‘“](?=\S|$)|[„«])(?:[^"'’“”»]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE = re.compile(r"""(?<!\s)["'’“”](?!\w)|»""")


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with their probability of abuse at each edit distance (0, 1, ...).

    ``seen`` overrides the probability for specific spellings, e.g. zero for a harmless word that
    resembles a term. ``calibration`` holds the logistic regression weights for the document
    score: intercept, log evidence, and log length in hundreds of words.
    """

    strengths: dict[str, tuple[float, ...]]
    seen: dict[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = PRIOR_CALIBRATION


@dataclass(frozen=True)
class ContextConfig:
    """Context window sizes (words on each side of a hit) and the log-odds adjustment per cue."""

    quote_words: int = 20
    cue_words: int = 4
    quoted: float = -4.5
    reported: float = -2.5
    addressed: float = 1.5
    other_hit: float = 0.5


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 20_000,
) -> Lexicon:
    """Fit a lexicon on at most ``max_documents`` labelled documents.

    A word becomes a term if, alone or with its spelling variants, it is significantly associated
    with toxic documents (label 1). Occurrences with the same neighbouring words count once, so
    heavily duplicated documents don't produce spurious terms. Returns an empty lexicon if either
    class is missing from the sample.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_documents)
    sample = materialize(
        sample.select("text", (F.col("label").cast("int") == 1).alias("is_toxic"))
    )
    vocabulary = materialize(_count_document_frequencies(sample))
    toxic, clean = F.col("toxic"), F.col("clean")
    n_toxic, n_clean, n_recurring, max_toxic_count = vocabulary.agg(
        F.sum(toxic), F.sum(clean), F.count_if(toxic + clean > 1), F.max(toxic)
    ).first()
    if not n_toxic or not n_clean:
        return Lexicon({})

    base_rate = n_toxic / (n_toxic + n_clean)
    has_min_support = F.col("support") >= min(max(2, max_toxic_count / 400), 10)
    candidates = vocabulary.where(
        has_min_support & (toxic >= MIN_PRECISION * (toxic + clean))
    )
    terms = sorted(candidates.select("word").toArrow()["word"].to_pylist())
    if not terms:
        return Lexicon({})
    # Terms are tested independently, so batching limits automaton size without affecting results.
    variants = pd.concat(
        _find_spelling_variants(vocabulary, terms[offset : offset + TERMS_PER_BATCH])
        .groupby("term")
        .filter(
            lambda group: _max_log_likelihood_ratio(group, base_rate)
            >= math.log(n_recurring)
        )
        for offset in range(0, len(terms), TERMS_PER_BATCH)
    ).reset_index(drop=True)
    strengths = {
        term: _estimate_unseen_strengths(group, _max_edit_distance(term))
        for term, group in variants.groupby("term")
    }

    def build_lexicon(held_out_toxic: int, held_out_clean: int) -> Lexicon:
        support = variants["support"] - held_out_toxic
        clean_counts = variants["clean"] - held_out_clean
        adjusted = variants.assign(
            support=support.clip(lower=0), clean=clean_counts.clip(lower=0)
        )
        return Lexicon(strengths, _estimate_seen_strengths(adjusted, strengths))

    # Calibrate on leave-one-out scores, which exclude each document's own word counts.
    leave_one_out_df = _with_hits(
        sample.where("is_toxic"), build_lexicon(1, 0), ContextConfig()
    ).union(
        _with_hits(sample.where("not is_toxic"), build_lexicon(0, 1), ContextConfig())
    )
    calibration_df = leave_one_out_df.where("evidence > 0").select(
        F.col("is_toxic").cast("double"), *_calibration_features()
    )
    return replace(
        build_lexicon(0, 0),
        calibration=_fit_calibration(sorted(calibration_df.collect())),
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, context: ContextConfig = ContextConfig()
) -> DataFrame:
    """Add the ``n_words``, ``hits`` (in text order), ``evidence`` and ``score`` columns.

    Each hit holds its word ``position``, the ``word`` as spelled, the matched ``term``, the edit
    distance (``edits``), a ``quoted`` flag and its own ``score``. Evidence from the nth hit of a
    spelling is weighted by 1/n. Texts with no hits, including null and empty texts, score zero.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(lexicon.calibration, _calibration_features())
    )
    score = F.when(F.col("evidence") > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
    return _with_hits(docs, lexicon, context).withColumn("score", score)


def _with_hits(docs: DataFrame, lexicon: Lexicon, context: ContextConfig) -> DataFrame:
    max_distances = [
        max(_max_edit_distance(term), len(strengths) - 1)
        for term, strengths in lexicon.strengths.items()
    ]
    automaton = FuzzyLexicon(list(lexicon.strengths), max_distances)
    schema = (
        "n_words bigint, hits array<struct<position: bigint, word: string, term: string, "
        "edits: int, quoted: boolean, score: double>>, evidence double"
    )
    find_hits = partial(
        _find_hits, lexicon=lexicon, automaton=automaton, context=context
    )
    return annotate(docs, schema, find_hits)


def _calibration_features() -> list[Column]:
    return [F.lit(1.0), F.log("evidence"), F.log(F.col("n_words") / 100)]


def _max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: 0 below four characters, 1 below six, otherwise 2."""
    return min(2, max(0, len(term) // 2 - 1))


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Compute the ``toxic`` and ``clean`` document frequencies and ``support`` of each ``word``.

    Support is the toxic document frequency, capped at the word's approximate number of distinct
    neighbours in those documents. The cap no longer applies once that estimate reaches 32.
    """

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words = split_normalized(chunk["text"])
            (distinct_words, word_ids), doc_indices = words.vocabulary(), words.owners()
            is_toxic = np.asarray(chunk["is_toxic"])[doc_indices]
            hashes = words.hashes().view(np.int64)
            occurrences = pd.DataFrame(
                {
                    "word": word_ids,
                    "is_toxic": is_toxic,
                    "before": np.where(
                        is_toxic & (words.positions() > 0), np.roll(hashes, 1), 0
                    ),
                    "after": np.where(
                        is_toxic & (words.remaining() > 1), np.roll(hashes, -1), 0
                    ),
                }
            )
            is_first_in_doc = ~pd.Index(
                doc_indices * len(distinct_words) + word_ids
            ).duplicated()
            counts = (
                occurrences[is_first_in_doc]
                .groupby(list(occurrences))
                .size()
                .reset_index(name="n")
            )
            columns = {name: counts[name].to_numpy() for name in counts}
            yield pa.record_batch(
                columns | {"word": distinct_words.take(columns["word"]).cast("string")}
            )

    schema = "word string, is_toxic boolean, before bigint, after bigint, n bigint"
    is_toxic, n = F.col("is_toxic"), F.col("n")
    # Estimate distinct neighbours with a 64-bit bitmap, which is small and merges without a shuffle.
    neighbour_bits = (
        F.expr(f"shiftleft(1L, int({side} & 63))") for side in ("before", "after")
    )
    n_neighbours = F.greatest(
        *(F.bit_count(F.bit_or(F.when(is_toxic, bit))) for bit in neighbour_bits)
    )
    toxic_count = F.sum(F.when(is_toxic, n).otherwise(0))
    return (
        sample.mapInArrow(count_occurrences, schema)
        .groupBy("word")
        .agg(
            toxic_count.alias("toxic"),
            (F.sum(n) - toxic_count).alias("clean"),
            F.least(toxic_count, F.when(n_neighbours < 32, n_neighbours)).alias(
                "support"
            ),
        )
    )


def _find_spelling_variants(vocabulary: DataFrame, terms: list[str]) -> pd.DataFrame:
    """Return one row per fuzzy match of a word to a ``term``, with its counts and ``edits``."""
    automaton = FuzzyLexicon(terms, list(map(_max_edit_distance, terms)))
    matched_df = annotate(
        vocabulary,
        "close array<struct<edits: int, term: int>>",
        lambda words: [automaton.match_all(words)],
        F.col("word"),
    )
    variants = (
        matched_df.select(*vocabulary.columns, F.inline("close")).toArrow().to_pandas()
    )
    return variants.assign(term=[terms[term_id] for term_id in variants["term"]])


def _max_log_likelihood_ratio(variants: pd.DataFrame, base_rate: float) -> float:
    """Return the highest log-likelihood ratio against the base rate over edit distance cutoffs."""
    max_ratio = 0.0
    cumulative_counts = (
        variants.groupby("edits")[["support", "toxic", "clean"]].sum().cumsum()
    )
    for support, n_toxic, n_clean in cumulative_counts.itertuples(index=False):
        precision = n_toxic / (n_toxic + n_clean)
        if precision >= max(MIN_PRECISION, base_rate):
            class_rates = ((precision, base_rate), (1 - precision, 1 - base_rate))
            kl_divergence = sum(
                observed * math.log(observed / expected)
                for observed, expected in class_rates
                if observed
            )
            max_ratio = max(max_ratio, support / precision * kl_divergence)
    return max_ratio


def _estimate_unseen_strengths(
    variants: pd.DataFrame, radius: int
) -> tuple[float, ...]:
    """Estimate the toxic rate of unseen spellings per edit distance from spellings seen once."""
    singletons = variants[variants["support"] + variants["clean"] == 1]
    distance_groups = (
        singletons[singletons["edits"] == edits] for edits in range(radius + 1)
    )
    return tuple(
        _smoothed_toxic_rate(group["support"].sum(), group["clean"].sum(), prior)
        for group, prior in zip(distance_groups, PRIOR_STRENGTHS)
    )


def _estimate_seen_strengths(
    variants: pd.DataFrame, strengths: dict[str, tuple[float, ...]]
) -> dict[str, float]:
    closest_matches = variants.sort_values(["edits", "term"]).drop_duplicates("word")
    return {
        row.word: _smoothed_toxic_rate(
            row.support, row.clean, strengths[row.term][row.edits]
        )
        for row in closest_matches.itertuples()
    }


def _smoothed_toxic_rate(n_toxic: int, n_clean: int, prior: float) -> float:
    return min(
        float((n_toxic + PRIOR_WEIGHT * prior) / (n_toxic + n_clean + PRIOR_WEIGHT)),
        MAX_STRENGTH,
    )


def _fit_calibration(rows: list[tuple[float, ...]]) -> tuple[float, ...]:
    """Fit logistic regression on ``(label, *features)`` rows, regularized toward the prior."""
    matrix = np.reshape(rows, (-1, len(PRIOR_CALIBRATION) + 1))
    is_toxic = matrix[:, 0]
    features = matrix[:, 1:]
    weights = np.array(PRIOR_CALIBRATION)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (p - is_toxic) + weights - PRIOR_CALIBRATION
        hessian = features.T * (p * (1 - p)) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient).clip(-0.5, 0.5)
    return tuple(weights.tolist())


def _find_hits(
    texts: pa.Array, lexicon: Lexicon, automaton: FuzzyLexicon, context: ContextConfig
) -> list:
    words = split_normalized(texts)
    terms = list(lexicon.strengths)
    distinct_words, word_ids = words.vocabulary()
    term_ids, distances = automaton.match(distinct_words)
    matches = {}
    is_match = np.zeros(len(distinct_words), bool)
    for i in np.flatnonzero(term_ids != NO_TERM):
        word = distinct_words[i].as_py().decode()
        term = terms[term_ids[i]]
        edits = distances[i]
        strength_by_edits = dict(enumerate(lexicon.strengths[term]))
        strength = min(
            lexicon.seen.get(word, strength_by_edits.get(edits, 0)), MAX_STRENGTH
        )
        matches[i], is_match[i] = (
            word,
            term,
            edits,
            strength,
        ), strength >= MIN_STRENGTH

    is_hit = is_match[word_ids]
    doc_indices = words.owners()
    hits = [[] for _ in range(len(texts))]
    evidence = np.zeros(len(texts))
    hit_counts = Counter()
    for token_idx in np.flatnonzero(is_hit).tolist():
        doc_idx, (word, term, edits, strength) = (
            doc_indices[token_idx],
            matches[word_ids[token_idx]],
        )
        is_quoted, adjustment = _score_context(
            words, is_hit, token_idx, doc_idx, context
        )
        odds = strength / (1 - strength) * math.exp(adjustment)
        hits[doc_idx].append(
            (
                token_idx - words.firsts[doc_idx],
                word,
                term,
                edits,
                is_quoted,
                odds / (1 + odds),
            )
        )
        hit_counts[doc_idx, word] += 1
        evidence[doc_idx] += math.log1p(odds) / hit_counts[doc_idx, word]
    return [words.counts(), hits, evidence]


def _score_context(
    words: Words,
    is_hit: np.ndarray,
    token_idx: int,
    doc_idx: int,
    context: ContextConfig,
) -> tuple[bool, float]:
    """Return whether the word is quoted and the log-odds adjustment from its context."""
    doc_start, doc_stop = words.firsts[doc_idx : doc_idx + 2]
    left_idx = token_idx - context.quote_words
    right_idx = token_idx + context.quote_words
    start_byte = (
        words.starts[left_idx] if left_idx > doc_start else words.bounds[doc_idx]
    )
    end_byte = (
        words.starts[right_idx + 1]
        if right_idx + 1 < doc_stop
        else words.bounds[doc_idx + 1]
    )
    left_text = (
        words.data[start_byte : words.starts[token_idx]]
        .tobytes()
        .decode()
        .rpartition("\n")[2]
    )
    right_text = (
        words.data[words.ends[token_idx] : end_byte]
        .tobytes()
        .decode()
        .partition("\n")[0]
    )
    is_quoted = left_text.lstrip().startswith(">") or bool(
        _CLOSING_QUOTE.search(right_text) and _OPEN_QUOTE.search(left_text)
    )

    cue_window = slice(
        max(doc_start, token_idx - context.cue_words),
        min(doc_stop, token_idx + context.cue_words + 1),
    )
    nearby_words = {word.decode() for word in words.tokens[cue_window].to_pylist()}
    adjustment = context.reported * bool(nearby_words & REPORTED_SPEECH_WORDS)
    if is_quoted:
        return True, adjustment + context.quoted
    adjustment += context.addressed * bool(nearby_words & SECOND_PERSON_WORDS)
    return False, adjustment + context.other_hit * (
        np.count_nonzero(is_hit[cue_window]) > 1
    )
