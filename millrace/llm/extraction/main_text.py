"""Train the block labeller on a sample of pages and apply it to the full dataset."""

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.extraction import lstm
from millrace.llm.extraction.blocks import page_blocks
from millrace.llm.extraction.examples import (
    LabelledPage,
    SyntheticPageGenerator,
    weak_labels,
)
from millrace.llm.extraction.features import block_features
from millrace.llm.tasks import Batches, map_texts

_BLOCKS_PER_EXAMPLE = 80


def train_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 1 << 17,
    layouts: int = 600,
) -> lstm.BiLstm:
    """Fit a labeller on the ``html`` of at most ``max_pages`` pages of up to ``max_page_bytes``.

    The pages with the lowest hashes are sampled and weakly labelled from their markup. Their main
    text is also used to generate ``layouts`` synthetic pages. If the sample is empty, training
    uses only synthetic pages.
    """
    eligible = pages.select("html").filter(
        F.octet_length("html").between(1, max_page_bytes)
    )
    hashed = eligible.withColumn("hash", F.xxhash64("html"))
    lowest_hashes = hashed.select("hash").distinct().orderBy("hash").limit(max_pages)
    sample = (
        hashed.join(F.broadcast(lowest_hashes), "hash")
        .dropDuplicates(["hash"])
        .collect()
    )
    return fit_labeller([row["html"] for row in sorted(sample)], layouts)


def fit_labeller(sample: Sequence[str], layouts: int) -> lstm.BiLstm:
    """Fit a labeller on the given pages and on synthetic pages built from their main text."""
    labelled_pages = [
        (blocks, weak_labels(blocks)) for blocks in map(page_blocks, sample)
    ]
    paragraphs = [
        block.text
        for page in labelled_pages
        for block, label in zip(*page)
        if label == 1
    ]
    generator = SyntheticPageGenerator(paragraphs)
    return lstm.fit(
        _training_sequences(
            [*labelled_pages, *(generator.page() for _ in range(layouts))]
        )
    )


def extract_main_text(pages: DataFrame, labeller: lstm.BiLstm) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``.

    The text contains the blocks classified as main text in page order, one per line, with HTML
    entities decoded and whitespace collapsed. It is empty if the HTML is null or no block
    qualifies. Rows are processed independently without a shuffle, so duplicate rows and null IDs
    or URLs are preserved.
    """

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            texts = predict_main_texts(batch["html"].to_pylist(), labeller)
            yield batch.drop_columns(["html"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    column_types = {"page_id": "long", "url": "string", "html": "string"}
    typed_pages = pages.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items())
    )
    return map_texts(typed_pages, extract, "page_id long, url string, text string")


def predict_main_texts(pages: Sequence[str | None], labeller: lstm.BiLstm) -> list[str]:
    """Return the main text of each page in a small batch."""
    parsed = [page_blocks(html) for html in pages]
    lengths = np.array([len(blocks) for blocks in parsed], np.int64)
    predictions = iter((labeller.logits(block_features(parsed), lengths) > 0).tolist())
    return [
        "\n".join(
            block.text
            for block, keep in zip(blocks, islice(predictions, len(blocks)))
            if keep
        )
        for blocks in parsed
    ]


def _training_sequences(
    pages: list[LabelledPage],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return features and labels per page, splitting long pages into consecutive chunks."""
    features = block_features([blocks for blocks, _ in pages])
    labels = np.array([label for _, labels in pages for label in labels])
    offsets = lengths_to_offsets([len(blocks) for blocks, _ in pages])
    chunk_starts = [
        i
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end, _BLOCKS_PER_EXAMPLE)
    ]
    return list(
        zip(np.split(features, chunk_starts[1:]), np.split(labels, chunk_starts[1:]))
    )
