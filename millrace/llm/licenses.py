"""Detect license notices by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to the template n-grams on its hash. Every match votes for
a *diagonal*: its position in the document minus its position in the template. A verbatim notice
puts all its votes on one diagonal. Inserted or deleted words shift later votes to a nearby
diagonal, so nearby diagonals are merged before the span is verified.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import deduplicate_by_id, stored, select_texts
from millrace.llm.expressions import lower_ascii

NGRAM_SIZE = 3
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """Reference text that identifies a license, with the minimum score required for a match."""

    label: str
    text: str
    min_score: float = 1.0


# License names that require an exact match.
NAME_TEMPLATES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Additional exact-match names, followed by standard notices, which are fuzzy-matched to allow edits.
NOTICE_TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        0.7,
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.7,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return ``n_words`` and the detected ``notices``, sorted by position, for each ``doc_id``.

    A notice holds its zero-based ``start`` and ``end`` word offsets, the ``template`` index and
    ``label``, and a ``score``: the number of matched template words divided by the template length
    or the span length, whichever is greater. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. A null text has no words and no notices. Input rows are
    deduplicated with ``deduplicate_by_id``. The texts are scanned once and never shuffled.
    """
    template_words = _template_words(docs.sparkSession, templates, ngram_size)
    sizes = sorted(
        size for (size,) in template_words.select("size").distinct().collect()
    ) or [ngram_size]
    template_ngrams = (
        _explode_ngrams(template_words.withColumnRenamed("size", "wanted"), sizes)
        .filter("size = wanted AND place + size <= length")
        .withColumnsRenamed({"gram": "template_gram", "place": "offset"})
        .drop("text", "size", "wanted")
    )

    words = deduplicate_by_id(select_texts(docs)).select(
        "doc_id", _words("text").alias("words")
    )
    ngrams = _explode_ngrams(
        words.withColumn("n_words", F.size("words").cast("long")), sizes
    )
    # Keep each document's first n-gram even if unmatched, so its word count is still reported.
    is_first = (F.coalesce("place", F.lit(0)) == 0) & (F.col("size") == sizes[0])
    hits = ngrams.join(F.broadcast(template_ngrams), "hash", "left")
    hits = stored(hits.filter(F.col("template").isNotNull() | is_first), "license-hits")

    notice = F.struct("start", "end", "template", "label", "score")
    notices = _verify_spans(
        _merge_diagonals(_count_diagonal_votes(hits, max(sizes)))
    ).groupBy("doc_id")
    notices = notices.agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    word_counts = (
        hits.filter(is_first).groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    )
    result = word_counts.join(notices, "doc_id", "left")
    return result.withColumn("notices", F.coalesce("notices", F.array()))


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(lower_ascii(text_col), F.lit(_WORD), 0)


def _template_words(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Tokenize templates, drop empty ones, and cap each n-gram size at the template's length."""
    rows = [
        F.struct(*map(F.lit, (index, *template)))
        for index, template in enumerate(templates)
    ]
    schema = (
        "array<struct<template: int, label: string, text: string, min_score: double>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows).cast(schema)))
        .withColumn("words", _words("text"))
        .withColumn("length", F.size("words"))
        .withColumn("size", F.least("length", F.lit(ngram_size)))
        .filter("length > 0")
    )


def _explode_ngrams(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``place`` and ``size``, with its ``gram`` and ``hash``."""
    other_cols = [name for name in df.columns if name != "words"]
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(max(sizes))
    ]
    ngrams = F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "gram")
    exploded = df.select(*other_cols, ngrams)
    hashes = [F.xxhash64(*(f"gram.w{i}" for i in range(size))) for size in sizes]
    hashed = exploded.select(
        "*", F.posexplode_outer(F.array(*hashes)).alias("size", "hash")
    )
    return hashed.withColumn("size", F.get(F.lit(list(sizes)), F.col("size")))


def _count_diagonal_votes(hits: DataFrame, max_ngram_size: int) -> DataFrame:
    """Aggregate votes per diagonal, comparing the actual words to exclude hash collisions."""
    for i in range(max_ngram_size):
        hits = hits.filter(f"size <= {i} OR gram.w{i} = template_gram.w{i}")
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    covered = F.sequence("offset", F.col("offset") + F.col("size") - 1)
    by_document = hits.repartition("doc_id")
    return by_document.groupBy(
        "doc_id", "template", "label", "length", "min_score", diagonal
    ).agg(
        F.min("place").cast("long").alias("start"),
        F.max(F.col("place") + F.col("size")).cast("long").alias("end"),
        F.array_distinct(F.flatten(F.collect_list(covered))).alias("covered"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals whose gap is within the edit tolerance implied by ``min_score``."""
    window_spec = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window_spec)
    starts_new_span = gap > (1 - F.col("min_score")) * F.col("length")
    return (
        diagonals.withColumn("is_apart", starts_new_span)
        .withColumn("span", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "template", "label", "length", "min_score", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias(
                "found"
            ),
        )
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    score = F.col("found") / F.greatest("length", F.col("end") - F.col("start"))
    return spans.withColumn("score", score).filter("score >= min_score")
