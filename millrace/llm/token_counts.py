"""Count BPE tokens without materializing token ids."""

import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.corpus import select_texts
from millrace.llm.tasks import Batches, map_texts
from millrace.llm.vocabulary import Vocabulary, WordCache, pretokenize_batch


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one scan with no shuffle.

    Each task caches token counts per distinct word. A special token in the text counts as one
    token, and no special tokens are added. Null and empty texts have a count of 0. Rows are
    processed independently, so duplicate rows and rows with a null id each get their own result.
    """

    def count_partition(batches: Batches) -> Batches:
        count_word_tokens = _word_counter(vocabulary)
        cache = WordCache(lambda words: map(count_word_tokens, words))
        for batch in batches:
            words = pretokenize_batch(batch["text"])
            token_offsets = lengths_to_offsets(
                np.array(cache(words.vocabulary), np.int64)[words.codes]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(token_offsets[words.bounds]),
                }
            )

    return map_texts(
        select_texts(docs), count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def merged_length(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols in ``piece`` after all BPE merges, in O(n log n) time.

    Symbols are stored in a doubly linked list, and a min-heap orders adjacent pairs by rank, then
    position. Merges leave stale heap entries, which are detected by a rank mismatch when popped.
    """
    get_rank, size = ranks.get, len(piece)
    # One sentinel serves both ends of the list, since it is at both index ``size`` and index -1.
    symbols = [*piece, None]
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    pair_ranks = enumerate(map(get_rank, zip(piece, piece[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return size - n_merges


def _word_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    ranks = vocabulary.merge_ranks
    pretokenize = vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str
    special_token_pattern = re.compile(
        "|".join(map(re.escape, vocabulary.special_strings)) or "(?!)"
    )

    def count_word_tokens(word: str) -> int:
        parts = special_token_pattern.split(word)
        total = len(parts) - 1
        for part in parts:
            for piece, _ in pretokenize(part):
                total += merged_length(piece, ranks)
        return total

    return count_word_tokens
