"""Words and n-grams of a column of texts, as NumPy arrays, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of several texts, numbered through from the first text to the last.

    ``data`` holds the bytes of all texts, which ``bounds`` divides. Word ``i`` is
    ``data[starts[i]:ends[i]]`` and also ``tokens[i]``. Text ``t`` owns the words from
    ``firsts[t]`` up to ``firsts[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    tokens: pa.Array

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def positions(self) -> np.ndarray:
        """How many words of its text come before each word."""
        return np.arange(len(self)) - np.repeat(self.firsts[:-1], self.counts())

    def remaining(self) -> np.ndarray:
        """How many words of its text are left at each word, itself included."""
        return np.repeat(self.firsts[1:], self.counts()) - np.arange(len(self))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and the index of each word among them."""
        encoded = self.tokens.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        distinct, indices = self.vocabulary()
        digests = map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(distinct))[indices]

    def phrases(self, firsts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The words of each range from ``firsts`` up to ``stops``, joined by single spaces."""
        nothing, space = (pa.scalar(value, self.tokens.type) for value in (b"", b" "))
        spaced, offsets = to_raw_bytes(
            pc.binary_join_element_wise(self.tokens, nothing, space)
        )
        text, begins = spaced.tobytes(), offsets[firsts]
        ends = np.maximum(begins, offsets[stops] - 1)
        return [text[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())]


def split_on_spaces(texts: pa.Array) -> Words:
    """The words between ASCII white space, unchanged."""
    data, bounds = to_raw_bytes(texts)
    return _split(data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_normalized(texts: pa.Array) -> Words:
    """The lower-case words between white space, punctuation, symbols and emoji."""
    data, bounds = to_raw_bytes(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    leads = np.flatnonzero(data >= 0xC2)
    lead, second = data[leads], data[leads + 1]
    # By their first bytes: U+0080 to U+00BF, U+2000 to U+303F and U+1F000 to U+1FFFF.
    separators_by_width = {
        2: lead == 0xC2,
        3: (lead == 0xE2) | ((lead == 0xE3) & (second == 0x80)),
        4: (lead == 0xF0) & (second == 0x9F),
    }
    for width, is_separator in separators_by_width.items():
        in_word[leads[is_separator, None] + np.arange(width)] = False
    return _split(data, bounds, in_word)


def _split(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
    starts, ends = find_runs(in_word, bounds)
    tokens = to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), tokens)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on; meaningless where its text has fewer left."""
    padded = np.append(word_hashes, np.zeros(n, np.uint64))
    grams = np.full(len(word_hashes), n, np.uint64)
    for step in range(n):
        grams *= _HASH_MULTIPLIER
        grams += padded[step : step + len(grams)]
    return mix64(grams)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit values over all bits, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of set flags starts and ends. No run goes across one of the bounds."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[bounds] = False
    return (
        np.flatnonzero(flags & ~continues[:-1]),
        np.flatnonzero(flags & ~continues[1:]) + 1,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets that divide consecutive pieces of these lengths."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index ``counts[index]`` times, and beside it the number of that repeat."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts without a copy, and the offsets that divide them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and the offsets that divide them."""
    wide = to_raw_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    lengths = pc.utf8_length(texts.cast(pa.large_string())).to_numpy()
    return np.frombuffer(wide, "<i4"), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The opposite of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Consecutive rows of about ``SLICE_BYTES`` bytes or list entries. No row is cut.

    Working slice by slice keeps a task's memory in proportion to its longest row.
    """
    if pa.types.is_list(column.type):
        bounds = column.offsets.to_numpy()
    else:
        bounds = to_raw_bytes(column)[1]
    cuts = np.flatnonzero(np.diff(bounds[:-1] // SLICE_BYTES, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(column)]))
