"""Brute-force reference implementations of the corpus operators."""

import re
from itertools import combinations


def alphanumeric_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def spaced_words(text):
    return (text or "").encode().split()


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def contamination(texts, benchmark_items, window=13):
    """Map each doc ID to (word count, matched word count, sorted item IDs, contamination flag)."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = alphanumeric_words(text)
        for ngram in ngrams(words, min(window, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_item_ids)),
            is_contaminated,
        )
    return result


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return set(ngrams(words, min(size, len(words)))) if words else set()


def jaccard(left, right):
    left, right = shingles(left), shingles(right)
    return len(left & right) / len(left | right)


def near_duplicate_groups(texts, threshold_pct=75):
    """Map each doc ID to (shingle count, canonical ID, whether the document is canonical).

    The canonical ID is the smallest ID in the document's connected component.
    """
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations([doc_id for doc_id in texts if shingle_sets[doc_id]], 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 100 * min_size >= threshold_pct * max_size and groups[a] is not groups[b]:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return {
        i: (len(shingle_sets[i]), min(groups[i]), i == min(groups[i])) for i in texts
    }


def remove_repeated_substrings(texts, window=50):
    """Map each doc ID to (word count, removed word count, remaining words)."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = spaced_words(texts[doc_id])
        windows = ngrams(words, window)
        removed = {
            start + i
            for start, ngram in enumerate(windows)
            if ngram in seen
            for i in range(window)
        }
        seen.update(windows)
        result[doc_id] = (
            len(words),
            len(removed),
            [w for i, w in enumerate(words) if i not in removed],
        )
    return result
