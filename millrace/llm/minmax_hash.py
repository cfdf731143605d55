"""Compute shingle sets and min-max hash signatures for a batch of texts.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both yields two unbiased estimates per
permutation. Since one element cannot be both, their mean has lower variance than that of two
independent minima (Ji et al., "Min-max hash for Jaccard similarity", ICDM 2013).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from millrace.llm import arrays
from millrace.llm.words import WHITE_SPACE, split_words


@dataclass(frozen=True)
class ShingleSets:
    """Sorted distinct shingle hashes; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets, splitting on whitespace and lowercasing ASCII letters.

        A text with fewer than ``shingle_words`` words becomes a single shingle.
        """
        words = split_words(texts, WHITE_SPACE, lower=True)
        windows = words.windows(shingle_words, keep_short=True)
        hashes = words.hashes(windows.first, windows.lengths)
        for start, end in pairwise(windows.bounds.tolist()):
            hashes[start:end].sort()
        distinct_indices = arrays.run_offsets(
            arrays.parent_indices(windows.counts), hashes
        )[:-1]
        return cls(
            hashes[distinct_indices], np.searchsorted(distinct_indices, windows.bounds)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def signatures(self, permutations: int) -> np.ndarray:
        """Return one row per set: the per-permutation minima, then the maxima; zeros if empty."""
        non_empty = np.flatnonzero(self.sizes)
        signatures = np.zeros((len(self.sizes), 2, permutations), np.uint64)
        seeds = np.arange(1, permutations + 1, dtype=np.uint64)
        for i, multiplier in enumerate(
            arrays.mix64(arrays.mix64(seeds)) | np.uint64(1)
        ):
            permuted = self.hashes * multiplier
            signatures[non_empty, 0, i] = np.minimum.reduceat(
                permuted, self.bounds[non_empty]
            )
            signatures[non_empty, 1, i] = np.maximum.reduceat(
                permuted, self.bounds[non_empty]
            )
        return signatures.reshape(len(self.sizes), -1)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` consecutive values to a key, seeded by the band index."""
    bands = signatures.reshape(len(signatures), -1, band_size)
    keys = arrays.mix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(band_size):
        keys = arrays.mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature value to four bits and pack sixteen values per 64-bit integer."""
    nibbles = (arrays.mix64(signatures) & np.uint64(15)).astype(np.uint8)
    return np.ascontiguousarray(nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view(np.int64)
