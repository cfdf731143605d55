"""Builders for small test corpora. All text here, including corrupted text, is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

EDGE_CASE_TEXTS = [
    None,
    *(
        "",
        " ",
        "\n",
        " \t\r\n\x0b\x0c ",
        "a",
        "A",
        "...",
        "0",
        "\0",
        "a\0b",
        "\x1c \x1f x",
    ),
    *("Straße İstanbul Kelvin", "日本語のテキスト。", "🌿🌿 é � ﻿mark", "١٢٣ ½ Ⅷ"),
    *("a\xa0b \xa0 c d 　e\x85f ", "  two   spaces  ", "line\n\n\nbreaks\r\n end\n"),
    *(
        "it's we'll 'tis I'M don''t 's",
        "x.,;:!? y..z 3.14, e.g.'s",
        "end<|endoftext|>start",
    ),
    *(
        " <|endoftext|> <|endoftext|><|endoftext|>",
        "a  <|endoftext|>\n",
        "<|endoftext| <|end",
    ),
]

# Internal and output column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "a b anchor bucket clan count end group hash hashes header id ids kept label n_words node "
    "origin part place rank rare row score shard share sign size spans start template term word "
    "words dotted.name"
).split()


class TextGenerator:
    """Generates random text from a small vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int = 0, syllables: str = "ka lo mi ne su ta vor é"):
        self.random = Random(seed)
        parts = syllables.split()
        self._vocabulary = [
            "".join(self.random.choices(parts, k=self.random.randint(1, 4)))
            for _ in range(400)
        ]

    def words(self, count: int) -> list[str]:
        weights = [1 / (rank + 3) for rank in range(len(self._vocabulary))]
        return self.random.choices(self._vocabulary, weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Replace ``num_edits`` random words with unique out-of-vocabulary words."""
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"x{self.random.getrandbits(40):x}"
        return " ".join(words)


def documents(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs or a dict, adding ``CLASHING_COLUMNS``."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    return with_clashing_columns(
        frame(spark, pairs, "doc_id long, text string").coalesce(partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("in the way")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def with_faulty_rows(texts: dict) -> list[tuple]:
    """Return (doc_id, text) pairs plus duplicate and null rows that ``deduplicate_by_id`` drops."""
    doc_id = max(texts, key=lambda key: len(texts[key] or ""))
    return [
        *texts.items(),
        (doc_id, texts[doc_id]),
        (doc_id, None),
        (None, texts[doc_id]),
    ]
