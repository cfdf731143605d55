"""Extract tag path, markup cue, hashed word and layout features for each block."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from millrace.llm import arrays
from millrace.llm.extraction.blocks import (
    ARTICLE,
    BLOCK_TAGS,
    CONTENT,
    FURNITURE,
    HEADER,
    Block,
)
from millrace.llm.words import NOT_ALPHANUMERIC, split_words

WORD_BUCKETS = 32

# The boilerplate cue is the most reliable signal, so it is scaled to weigh most from the start.
_CUE_STRENGTHS = {FURNITURE: 6, HEADER: 2, ARTICLE: 2, CONTENT: 2}
_LEAF_KINDS = {"p": 1, "li": 2, "h1": 3} | dict.fromkeys(
    ("h2", "h3", "h4", "h5", "h6"), 4
)


def block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block. Each row depends only on its own page."""
    blocks = [block for page in pages for block in page]
    page_ids = arrays.parent_indices(np.array([len(page) for page in pages], np.int64))
    parts = [
        _tag_path_features(blocks),
        _cue_features(blocks, page_ids),
        _hashed_word_features(blocks),
        _layout_features(blocks, page_ids),
    ]
    return np.concatenate(parts, axis=1, dtype=np.float32)


def _tag_path_features(blocks: list[Block]) -> np.ndarray:
    paths = np.array([block.element.path for block in blocks], np.int64)
    leaf_kinds = np.array(
        [_LEAF_KINDS.get(block.element.block_tag, 0) for block in blocks], np.int64
    )
    on_path = paths[:, None] & (1 << np.arange(len(BLOCK_TAGS))) != 0
    return np.column_stack([on_path, leaf_kinds[:, None] == np.arange(5)])


def _cue_features(blocks: list[Block], page_ids: np.ndarray) -> np.ndarray:
    """Encode each block's cues and whether its page has any article or content markup."""
    cues = np.array([block.cues for block in blocks], np.int64)
    scaled_cues = [
        strength * (cues & cue != 0) for cue, strength in _CUE_STRENGTHS.items()
    ]
    content_masks = [cues & (cue | FURNITURE) == cue for cue in (ARTICLE, CONTENT)]
    return np.column_stack(
        [
            *scaled_cues,
            *(2 * (_group_totals(page_ids, mask) > 0) for mask in content_masks),
        ]
    )


def _hashed_word_features(blocks: list[Block]) -> np.ndarray:
    texts = pa.array([block.text for block in blocks], pa.large_string())
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    buckets = (words.word_hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    flat_indices = arrays.parent_indices(words.counts) * WORD_BUCKETS + buckets
    counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return counts / np.maximum(words.counts, 1)[:, None]


def _layout_features(blocks: list[Block], page_ids: np.ndarray) -> np.ndarray:
    """Encode length, link density, depth, final punctuation, and parent and grandparent context."""
    length = np.array([len(block.text) for block in blocks], float)
    link_density = np.array([block.link_share for block in blocks], float)
    depth = np.array([block.element.depth for block in blocks], float)
    is_sentence = np.array(
        [block.text.endswith((".", "!", "?", "。")) for block in blocks], bool
    )
    columns = [
        np.log1p(length).clip(max=8) / 4,
        link_density,
        np.tanh(depth / 8),
        is_sentence,
    ]

    non_link_length = length * (1 - link_density)
    ancestry = np.array([block.element.family for block in blocks], np.int64).reshape(
        -1, 3
    )
    for ancestor_keys in (
        page_ids << 32 | ancestry[:, 1],
        page_ids << 32 | ancestry[:, 2],
    ):
        columns.append(
            _group_totals(ancestor_keys, non_link_length)
            / (_group_totals(page_ids, non_link_length) + 1)
        )
        columns.append(np.diff(ancestor_keys, prepend=-1) == 0)
        columns.append(np.diff(ancestor_keys, append=-1) == 0)
    return np.column_stack(columns)


def _group_totals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, return the sum of ``values`` over all rows with the same key."""
    group_ids = np.unique(keys, return_inverse=True)[1]
    return np.bincount(group_ids, values)[group_ids]
