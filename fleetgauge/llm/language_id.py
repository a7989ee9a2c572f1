"""Language identification with a byte-level recurrent network.

The network classifies every byte of a text, and the probabilities are pooled over all positions.
Texts are split into consecutive windows, so thousands of windows can be processed in one
vectorized operation and a long text needs no more time steps than a short one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import byte_gru
from fleetgauge.llm.frames import annotate, sample_labelled_docs, sanitized_text
from fleetgauge.llm.words import lengths_to_offsets, repeat_indices, to_raw_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 128
INFERENCE_BATCH_SIZE = 512
TRAINING_BATCH_SIZE = 64

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A network and its languages in label order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: byte_gru.ByteGru | None


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    max_documents: int = 10_000,
    excerpt_chars: int = 1_000,
    hidden_size: int = 8,
    updates: int = 300,
) -> LanguageModel:
    """Train a language classifier on the labels in ``label_col``.

    Training windows are sampled from at most ``max_documents`` documents. Each contributes an
    excerpt of up to ``excerpt_chars`` characters at a hash-based offset. Rows with no id, no label
    or no letters are ignored. Increase ``hidden_size`` and ``updates`` to handle many languages.
    """
    n_starts = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt_start = (F.pmod(F.xxhash64("text"), n_starts) + 1).cast("int")
    excerpt = F.substring("text", excerpt_start, excerpt_chars)
    sample = (
        sample_labelled_docs(docs, docs, label_col, max_documents)
        .select("doc_id", F.col("label").cast("string"), excerpt.alias("text"))
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = byte_gru.init_network(hidden_size, len(languages), rng)
    batches = _iter_training_batches(sample["text"].combine_chunks(), labels, rng)
    byte_gru.train(network, batches, updates, rate=0.05)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its pooled probability ``score``, and ``lang_shares``.

    ``lang_shares`` maps each language to the fraction of bytes assigned to it, which reveals
    mixed-language texts. Ties go to the language that sorts first. Null texts and texts with no
    letters get ``und``, a zero score and empty shares, as do all texts if the model is empty.
    """
    output_schema = "lang_pred string, score double, lang_shares map<string, double>"
    text = sanitized_text()
    input_text = F.when(
        text.rlike(_LETTER_PATTERN) & F.lit(bool(model.languages)), text
    ).otherwise("")
    return annotate(
        docs, output_schema, partial(_predict_languages, model=model), input_text
    )


def _iter_training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, truncating about half the windows to train on short texts too."""
    data, offsets = to_raw_bytes(texts)
    while True:
        doc_indices = rng.integers(len(labels), size=TRAINING_BATCH_SIZE)
        doc_sizes = offsets[doc_indices + 1] - offsets[doc_indices]
        lengths = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, len(doc_indices)), WINDOW_BYTES
        )
        lengths = np.minimum(lengths, doc_sizes)
        starts = offsets[doc_indices] + rng.integers(doc_sizes - lengths + 1)
        yield _extract_windows(data, starts, starts + lengths), labels[doc_indices]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip"), np.int16(byte_gru.PAD)
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> list:
    data, offsets = to_raw_bytes(texts)
    doc_sizes = np.diff(offsets)
    doc_indices, window_indices = repeat_indices(-(-doc_sizes // WINDOW_BYTES))
    starts = offsets[doc_indices] + window_indices * WINDOW_BYTES
    ends = offsets[doc_indices + 1]

    # The first column (undetermined) stays zero, so argmax only selects it for empty texts.
    languages = pa.array([UNDETERMINED, *model.languages])
    prob_sums, byte_counts = np.zeros((2, len(texts), len(languages)))
    for batch_start in range(0, len(doc_indices), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        symbols = _extract_windows(data, starts[batch], ends[batch])
        needs_label = symbols != byte_gru.PAD
        probabilities = (
            byte_gru.predict_position_probabilities(model.network, symbols)
            * needs_label
        )
        np.add.at(prob_sums[:, 1:], doc_indices[batch], probabilities.sum(axis=1).T)
        for column, is_best in enumerate(
            probabilities == probabilities.max(axis=0), start=1
        ):
            np.add.at(
                byte_counts[:, column],
                doc_indices[batch],
                (is_best & needs_label).sum(axis=0),
            )
            needs_label &= ~is_best

    rows, columns = np.nonzero(byte_counts)
    shares = pa.MapArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(byte_counts, axis=1)),
        languages.take(columns),
        pa.array(byte_counts[rows, columns] / doc_sizes[rows]),
    )
    scores = np.minimum(prob_sums.max(axis=1) / np.maximum(doc_sizes, 1), 1)
    return [languages.take(prob_sums.argmax(axis=1)), scores, shares]
