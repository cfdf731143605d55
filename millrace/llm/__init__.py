"""Prepare text corpora for training language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore all
other columns regardless of name. Null text is treated as an empty string, text is never truncated,
and empty input produces an empty result. Each operator documents how it handles duplicate and null
ids.
"""
