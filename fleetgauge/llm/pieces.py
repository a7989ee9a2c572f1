"""SentencePiece encoding with seeded BPE dropout, and decoding.

Encoding starts from characters and keeps a priority queue of candidate merges, ordered by piece
rank and then by position. With dropout, a keyed hash decides whether to skip each popped candidate.
See Provilkov et al., "BPE-Dropout" (2020). The key combines the seed, the document and the
candidate's position and piece. A retried task therefore produces the same ids, and a different seed
produces a different segmentation, which the library's own random generator can't guarantee.
"""

import heapq
import sys
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import annotate, sanitized_text
from fleetgauge.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    to_code_points,
    to_raw_bytes,
    mix64,
)

# Segments (runs with no guaranteed piece boundary) longer than this are merged using a heap.
MAX_LOCKSTEP_SYMBOLS = 64
# Approximate number of symbols per merge queue, regardless of text length.
AGENDA_SYMBOLS = 2**18

_SPACE_MARK = "▁"
_NO_CANDIDATE = np.iinfo(np.int64).max
_ABSORBED = -1
# Detects unsupported models: non-BPE models and those that normalize input encode this differently.
_PROBE_TEXT = " Unmistakably  ﬁne,\tnaıve\n２０ 𝄞 internationalisation "


class Vocabulary:
    """The vocabulary of a SentencePiece BPE model with byte fallback and no input normalization."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(n).replace(_SPACE_MARK, " "): n
            for n in range(self.size)
            if not any(is_special(n) for is_special in special_checks)
        }
        surfaces = {n: piece.encode() for piece, n in ids.items()}
        surfaces |= {n: bytes([byte]) for byte, n in enumerate(self.byte_ids.tolist())}
        self.surfaces = pa.array([surfaces.get(n, b"") for n in range(self.size + 1)])

        self.characters = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        char_ids = {ord(piece): n for piece, n in ids.items() if len(piece) == 1}
        self.characters[list(char_ids)] = list(char_ids.values())
        scores = np.array([model.get_score(n) for n in range(self.size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1]

        def pair_key(left: str, right: str) -> int:
            return (
                ids[left] * self.size + ids[right]
                if left in ids and right in ids
                else -1
            )

        splits = [(piece, i) for piece in ids for i in range(1, len(piece))]
        self.merges = {
            pair_key(piece[:i], piece[i:]): ids[piece] for piece, i in splits
        }
        self.pairs = pd.Index(list(self.merges), dtype=np.int64)
        self.merged = np.array([*self.merges.values(), -1])
        self._neighbours = pd.Index(
            {pair_key(piece[i - 1], piece[i]) for piece, i in splits}
        )

        probe_ids = _encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), self, 0)[
            0
        ].as_py()
        if self.unknown in self.byte_ids or probe_ids != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_file} is not a lossless BPE model with byte fallback"
            )

    def is_joinable(self, char_ids: np.ndarray) -> np.ndarray:
        """Return whether each character and its successor are adjacent in any vocabulary piece."""
        pair_keys = char_ids[:-1] * np.int64(self.size) + char_ids[1:]
        return np.append(self._neighbours.get_indexer(pair_keys) >= 0, False)


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    No BOS or EOS tokens are added, and null or empty text yields no tokens. Rows with the same
    ``doc_id`` (including null) and text get the same token ids. Without dropout the ids match
    SentencePiece's, except that a literal U+2581 is encoded as bytes, since the library would
    convert it to a space.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        ids = _encode(texts, keys.to_numpy().view(np.uint64), shared.value, dropout)
        lossless = pc.equal(_decode(ids, shared)[0], texts.cast(pa.large_binary()))
        return [ids, pc.list_value_length(ids), lossless]

    schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
    dropout_key = F.xxhash64(F.lit(seed), "doc_id", sanitized_text())
    return annotate(docs, schema, encode_batch, sanitized_text(), dropout_key)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` column into a ``text`` column.

    Null lists, null ids, control ids and out-of-vocabulary ids decode to an empty string. Invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    decode_batch = partial(
        _decode, shared=encoded.sparkSession.sparkContext.broadcast(vocabulary)
    )
    ids = F.coalesce(F.col("token_ids").cast("array<bigint>"), F.array())
    decoded = annotate(encoded, "text binary", decode_batch, ids)
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class _MergeQueue:
    """A linked list of symbols that tracks each symbol's candidate merge with its successor.

    A symbol is indexed by the position of its first character. Each candidate packs its rank and
    that position into one integer, so the smallest value has the highest priority.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        keys: np.ndarray,
        vocabulary: Vocabulary,
        dropout: float,
    ) -> None:
        # Append a sentinel that never merges and terminates the list at both ends.
        self._symbols = np.append(symbols, vocabulary.unknown).astype(np.int64)
        self._keys, self._vocabulary = keys, vocabulary
        self._skip_below = round(dropout * 2**32)
        self._next = np.arange(1, len(symbols) + 2)
        self._previous = np.arange(-1, len(symbols))
        self._results = np.empty(len(self._symbols), np.int64)
        self._candidates = np.full(len(self._symbols), _NO_CANDIDATE)

    def work_off(self, is_joinable: np.ndarray) -> np.ndarray:
        """Process all merges and return the piece id, or ``_ABSORBED``, at each position.

        A symbol that isn't joinable to its successor ends a segment. Merges never cross segments,
        so each vectorized step processes the best candidate of every segment at once.
        """
        self._propose(np.flatnonzero(is_joinable))
        offsets = np.append(0, np.flatnonzero(~is_joinable) + 1)
        for segment in np.flatnonzero(np.diff(offsets) > MAX_LOCKSTEP_SYMBOLS):
            self._work_off_alone(int(offsets[segment]), int(offsets[segment + 1]))

        starts = offsets[:-1]
        while len(starts):
            best = np.minimum.reduceat(self._candidates, starts)
            has_candidate = best != _NO_CANDIDATE
            starts = starts[has_candidate]
            left = best[has_candidate] & 0xFFFFFFFF
            self._candidates[left] = _NO_CANDIDATE
            self._merge(left[~self._is_skipped(left, self._results[left])])
        return self._symbols[:-1]

    def _is_skipped(self, left: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        hashes = mix64(self._keys[left] + (pieces.astype(np.uint64) << 32))
        return hashes >> 32 < self._skip_below

    def _merge(self, left: np.ndarray) -> None:
        right = self._next[left]
        successor = self._next[right]
        self._symbols[left], self._symbols[right] = self._results[left], _ABSORBED
        self._candidates[right] = _NO_CANDIDATE
        self._next[left], self._previous[successor] = successor, left
        self._propose(np.append(left, self._previous[left[left > 0]]))

    def _propose(self, left: np.ndarray) -> None:
        vocabulary = self._vocabulary
        pair_keys = (
            self._symbols[left] * vocabulary.size + self._symbols[self._next[left]]
        )
        self._results[left] = pieces = vocabulary.merged[
            vocabulary.pairs.get_indexer(pair_keys)
        ]
        candidates = vocabulary.ranks[pieces] << 32 | left
        self._candidates[left] = np.where(pieces >= 0, candidates, _NO_CANDIDATE)

    def _work_off_alone(self, start: int, stop: int) -> None:
        """Process the merges of one long segment using a heap, in O(n log n) time."""
        vocabulary = self._vocabulary
        symbols = self._symbols
        next_pos = self._next
        heap = []

        def push_candidate(left: int) -> None:
            if left >= start and next_pos[left] < stop:
                pair = int(symbols[left]), int(symbols[next_pos[left]])
                piece = vocabulary.merges.get(pair[0] * vocabulary.size + pair[1])
                if piece is not None:
                    heapq.heappush(
                        heap, (int(vocabulary.ranks[piece]), left, piece, pair)
                    )

        self._candidates[start:stop] = _NO_CANDIDATE
        for position in range(start, stop):
            push_candidate(position)
        while heap:
            _, left, piece, pair = heapq.heappop(heap)
            right = next_pos[left]
            is_current = (symbols[left], symbols[right]) == pair
            if (
                is_current
                and not self._is_skipped(np.array([left]), np.array([piece]))[0]
            ):
                symbols[left], symbols[right] = piece, _ABSORBED
                next_pos[left], self._previous[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                push_candidate(int(self._previous[left]))


def _encode(
    texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, dropout: float
) -> pa.Array:
    # Add the leading space that the model expects and a terminator character to each text.
    prefixed = pc.replace_substring_regex(texts, "(?s)^(.)", r" \1", max_replacements=1)
    codes, offsets = to_code_points(
        pc.binary_join_element_wise(prefixed.cast(pa.string()), "", "\n")
    )
    terminators = offsets[1:] - 1
    symbols = vocabulary.characters[codes]
    symbols[terminators] = vocabulary.unknown
    keys = np.repeat(keys - offsets[:-1].astype(np.uint64), np.diff(offsets))
    keys += np.arange(len(codes), dtype=np.uint64)

    is_joinable = vocabulary.is_joinable(symbols)
    start = 0
    while start < len(symbols):
        min_end = min(start + AGENDA_SYMBOLS, len(symbols) - 1)
        chunk = slice(start, min_end + is_joinable[min_end:].argmin() + 1)
        queue = _MergeQueue(symbols[chunk], keys[chunk], vocabulary, dropout)
        symbols[chunk], start = queue.work_off(is_joinable[chunk]), chunk.stop
    symbols[terminators] = _ABSORBED
    positions = np.flatnonzero(symbols != _ABSORBED)
    symbols = symbols[positions].astype(np.int32)
    codes = codes[positions]

    unknown = np.flatnonzero(symbols == vocabulary.unknown)
    widths = np.ones(len(symbols), np.int64)
    widths[unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], codes[unknown], side="right"
    )
    ids = np.repeat(symbols, widths)
    fallback_bytes = codes[unknown].tobytes().decode("utf-32-le").encode()
    ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
        np.frombuffer(fallback_bytes, np.uint8)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(widths)[np.searchsorted(positions, offsets)], ids
    )


def _decode(lists: pa.Array, shared: Broadcast) -> list[pa.Array]:
    vocabulary = shared.value
    ids = lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.size)
    data, offsets = to_raw_bytes(vocabulary.surfaces.take(ids))
    decoded = to_binary_array(
        data, offsets[lengths_to_offsets(pc.list_value_length(lists).to_numpy())]
    )
    without_prefix = pc.binary_replace_slice(decoded, 0, 1, b"")
    return [pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)]
