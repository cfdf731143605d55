"""Byte-level BPE vocabularies and pre-tokenization.

A byte-level BPE tokenizer first splits text by character class and never merges across those
boundaries. This module splits text into *words* only where the tokenizer is guaranteed to split as
well. Encoding the words independently therefore gives the same token ids as encoding the full text,
regardless of the Unicode version the tokenizer was built with.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.arrays import binary_array, flat_bytes, list_array, lengths_to_offsets
from millrace.llm.words import WHITE_SPACE, Words, is_one_of

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
ID_COLUMNS = "ids array<int>, id_bytes binary"

# Unicode whitespace characters, and the UTF-8 lead bytes of the non-ASCII ones.
_SPACE = r"\s\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
# First bytes of special tokens. The tokenizer does not split a whitespace run that precedes a
# special token or ends the text.
_SPECIAL_LEADS = b"<["
_PUNCTUATION = b".,;:!?"
# The JVM regex engine has a fast path for greedy character-class quantifiers, but not possessive ones.
_WORD = rf" ?(?>\p{{L}}+)(?![^\x00-\x7F])|(?>[{_SPACE}]*)[^{_SPACE}]+|[{_SPACE}]+"
_WORDS_PER_CALL = 2048


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition, serialized to the executors in the task closure."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        if not _supports_word_splitting(json.loads(definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    @property
    def tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    @property
    def merge_ranks(self) -> dict[tuple[str, str], int]:
        """The BPE merge rank of each symbol pair. Lower ranks merge first."""
        return _merge_ranks(self.definition)

    @property
    def special_strings(self) -> list[str]:
        """The special tokens, which encode to a single id wherever they appear."""
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def pieces(self) -> pa.Table:
        """Return a lookup table from token ``id`` to its raw bytes (``piece``)."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(256)) - set(printable))
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        spec = json.loads(self.definition)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        pieces = [
            token.translate(byte_decoder).encode("latin-1")
            for token in id_to_token.values()
        ]
        return pa.table(
            {"id": pa.array(list(id_to_token), pa.int32()), "piece": pieces}
        )

    def encode(self, words: Sequence[str]) -> pa.Array:
        """Encode each word as a binary value of packed ``ID_TYPE`` token ids."""
        tokenizer = self.tokenizer
        ids = []
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = list(words[start : start + _WORDS_PER_CALL])
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
        return binary_array(
            np.array(ids, ID_TYPE), lengths_to_offsets(counts) * ID_TYPE.itemsize
        )


def id_columns(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``ID_COLUMNS`` arrays: token ids as lists and as packed little-endian uint32."""
    ids = ids.astype(ID_TYPE, copy=False)
    packed = binary_array(ids, offsets * ID_TYPE.itemsize)
    return {"ids": list_array(ids.view("<i4"), offsets), "id_bytes": packed}


def pretokenize_column(text: Column | str) -> Column:
    """Split a text column into an array of words that can be encoded independently."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def pretokenize_batch(texts: pa.Array) -> Words:
    """Split a batch of texts into words; the in-task counterpart of ``pretokenize_column``.

    Splits before the last character of a whitespace run and before punctuation that follows a letter.
    """
    buffer, offsets = flat_bytes(texts)
    data = buffer.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    prevents_split = is_one_of(data, WHITE_SPACE + _WIDE_SPACE_LEADS + _SPECIAL_LEADS)
    is_boundary[:-2] = is_one_of(data, WHITE_SPACE)[:-1] & ~prevents_split[1:]
    is_boundary[1:-1] |= (
        is_one_of(data, string.ascii_letters.encode())[:-1]
        & is_one_of(data, _PUNCTUATION)[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


class WordCache:
    """Per-word cache of ``compute`` results, cleared once it exceeds ``capacity``."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], capacity: int = 500_000
    ):
        self._compute, self._capacity = compute, capacity
        self._known: dict[bytes, object] = {}

    def __call__(self, distinct_words: pa.Array) -> list:
        cache = self._known
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > self._capacity:
            cache.clear()
        misses = [word for word in words if word not in cache]
        cache.update(
            zip(
                misses,
                self._compute([word.decode(errors="replace") for word in misses]),
            )
        )
        return [cache[word] for word in words]


def _supports_word_splitting(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _merge_ranks(definition: str) -> dict[tuple[str, str], int]:
    merges = json.loads(definition)["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}
