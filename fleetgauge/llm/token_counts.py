"""Token counting with a cache to avoid encoding the same text twice.

The cache is a plain Parquet table of ``digest`` and ``n_tokens``, partitioned by ``tokenizer``.
``digest`` is the SHA-256 of the normalized text. ``tokenizer`` is the SHA-256 of the vocabulary
file and library version, so changing either invalidates the cached counts.
"""

import hashlib
import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import annotate, sanitized_text
from fleetgauge.llm.words import to_binary_array, lengths_to_offsets, to_raw_bytes
from fleetgauge.primitives.joins import join_salted
from fleetgauge.sources.segments import read_files
from fleetgauge.sources.workspace import materialize

BROADCAST_DIGESTS = 100_000
WORD_CACHE_SIZE = 500_000

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BREAKS, _STOPS = b" \n", b".,"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, appending new counts to ``cache``.

    ``tokenizer_file`` is a local ``.json`` file for the tokenizers library or a SentencePiece
    ``.model`` file. Counts exclude BOS, EOS and padding tokens, and truncation is disabled.

    Before bytes and tokens are counted, null text is replaced with an empty string, invalid UTF-8
    is repaired, and ``normalize`` is applied if given. Duplicate texts and rows are kept in the
    output but encoded only once. Duplicate cache entries from separate runs are harmless.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{path.name} is neither a .json nor a .model file")
    definition = path.read_bytes()
    is_json = path.suffix == ".json"
    library = tokenizers if is_json else sentencepiece
    version = hashlib.sha256(
        library.__version__.encode() + b"\0" + definition
    ).hexdigest()
    partition_path = f"{cache.rstrip('/')}/tokenizer={version}"

    text = (
        F.coalesce(normalize(sanitized_text()), F.lit(""))
        if normalize
        else sanitized_text()
    )
    hashed_docs = docs.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    n_bytes = F.octet_length("text").cast("bigint")
    doc_digests = materialize(
        hashed_docs.select("doc_id", "digest", n_bytes.alias("n_bytes"))
    )

    cached_counts = read_files(spark, partition_path, _CACHE_SCHEMA, missing_ok=True)
    missing_digests = materialize(
        doc_digests.select("digest").distinct().join(cached_counts, "digest", "anti")
    )
    if n_missing := missing_digests.count():
        counter = _Counter(spark.sparkContext.broadcast(definition), is_json)
        uncached_texts = _get_uncached_texts(
            missing_digests, n_missing, hashed_docs.select("digest", "text")
        )
        new_counts = annotate(uncached_texts, "n_tokens bigint", counter).drop("text")
        new_counts.write.mode("append").parquet(partition_path)

    cached_counts = read_files(
        spark, partition_path, _CACHE_SCHEMA, missing_ok=True
    ).distinct()
    return join_salted(doc_digests, cached_counts, ["digest"], "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _get_uncached_texts(
    missing_digests: DataFrame, n_missing: int, hashed_docs: DataFrame
) -> DataFrame:
    """Return one text per missing digest.

    Small sets of digests are broadcast to avoid shuffling texts whose counts are already cached.
    """
    if n_missing <= BROADCAST_DIGESTS:
        return hashed_docs.join(
            F.broadcast(missing_digests), "digest", "semi"
        ).dropDuplicates(["digest"])
    return hashed_docs.dropDuplicates(["digest"]).join(
        missing_digests, "digest", "semi"
    )


class _Counter:
    """Token counter that lazily loads its tokenizer once per task."""

    def __init__(self, definition: Broadcast, is_json: bool) -> None:
        self._definition = definition
        self._load = _load_json if is_json else _load_sentencepiece
        self._count = None

    def __call__(self, texts: pa.Array) -> list:
        self._count = self._count or self._load(self._definition.value)
        return [self._count(texts)]


def _load_sentencepiece(definition: bytes) -> Callable:
    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda texts: [
        len(ids) for ids in processor.encode(texts.to_pylist(), num_threads=1)
    ]


def _load_json(definition: bytes) -> Callable:
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_text_tokens(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    if not _encodes_words_independently(json.loads(definition)):
        return lambda texts: [count_text_tokens(text) for text in texts.to_pylist()]

    added_token_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    word_cache: dict[bytes, int] = {}

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        counts = _count_by_word(texts, count_text_tokens, word_cache)
        # Added tokens change how adjacent whitespace is split, so encode those texts in full.
        for row in np.flatnonzero(
            added_token_patterns
            and pc.match_substring_regex(texts, "|".join(added_token_patterns))
        ):
            counts[row] = count_text_tokens(texts[row].as_py())
        return counts

    return count_batch_tokens


def _encodes_words_independently(config: dict) -> bool:
    """Check whether the tokenizer always splits at the boundaries used by ``_count_by_word``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
    )


def _count_by_word(
    texts: pa.Array, count_fn: Callable[[str], int], word_cache: dict[bytes, int]
) -> np.ndarray:
    """Count tokens per text, encoding each distinct word once. Results match full-text encoding.

    Texts are split before a space or newline followed by a visible character, and before a period
    or comma that follows a lowercase ASCII letter.
    """
    data, bounds = to_raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(np.isin(data[:-1], list(_BREAKS), kind="sort"))
    next_bytes = data[spaces + 1]
    is_boundary[spaces] = (next_bytes > 0x20) & ~np.isin(
        next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES
    )
    is_boundary[1:-1] |= np.isin(data[1:], list(_STOPS), kind="sort") & (
        data[:-1] - ord("a") < 26
    )
    # Don't split before a text's last byte, since the lookahead there reads the next text.
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    if len(word_cache) > WORD_CACHE_SIZE:
        word_cache.clear()
    counts = [
        word_cache.get(word) or word_cache.setdefault(word, count_fn(word.decode()))
        for word in words.dictionary.to_numpy(zero_copy_only=False)
    ]
    cumulative_counts = lengths_to_offsets(
        np.array(counts, np.int64)[words.indices.to_numpy()]
    )
    return np.diff(cumulative_counts[np.searchsorted(word_offsets, bounds)])
