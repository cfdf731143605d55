"""Vectorized word splitting and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from millrace.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Both separator sets are ASCII-only, so UTF-8 text can be split safely at the byte level.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BASE = 0x9E3779B97F4A7C13


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    Word ``j`` is ``vocabulary[codes[j]]`` and is stored at ``data[starts[j]:ends[j]]``. In
    ``data``, each text has ``padding`` spaces on either side.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    padding: int = 0

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def vocabulary(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        offsets = np.full(2 * len(self.starts) + 1, len(self.data), np.int32)
        offsets[:-1:2], offsets[1::2] = self.starts, self.ends
        return binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def windows(self, size: int, keep_short: bool) -> "Windows":
        """Return all n-grams of ``size`` words. With ``keep_short``, a shorter non-empty text yields one."""
        counts = self.counts
        ngram_counts = np.maximum(counts - size + 1, (counts > 0) & keep_short)
        lengths = np.repeat(np.minimum(counts, size), ngram_counts)
        return Windows(
            concat_ranges(self.bounds[:-1], ngram_counts),
            lengths,
            lengths_to_offsets(ngram_counts),
        )

    def offsets_in_texts(
        self, word_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of the given words in the concatenated texts, excluding padding."""
        return self.starts[word_indices] - self.padding * (2 * text_indices + 1)

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[self.codes]

    def hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram, independent of its position and context."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return pc.dictionary_encode(self.strings())

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of ``hash * base ** position``, and inverse powers to cancel the start offset."""
        terms = self.word_hashes()
        terms *= np.cumprod(np.full(len(terms), _BASE, np.uint64))
        prefix_sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(len(terms), pow(_BASE, -1, 1 << 64), np.uint64)
        )


@dataclass(frozen=True)
class Windows:
    """N-grams stored as ``first`` word index and length. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    first: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of n-grams in each text."""
        return np.diff(self.bounds)


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes, lower: bool
) -> Words:
    """Split texts into words on runs of ``separators``, lowercasing ASCII letters if ``lower`` is set."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    texts = texts.cast(pa.large_binary()).fill_null(empty)
    padded, offsets = flat_bytes(
        pc.binary_join_element_wise(empty, texts, empty, space)
    )
    data = padded.tobytes().lower() if lower else padded.tobytes()
    is_separator = is_one_of(data, separators)
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets), padding=1)


def is_one_of(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )
