"""Tests for BPE encoding via the word table and decoding via the piece table."""

import struct
from random import Random

import pytest

from millrace.llm import bpe
from millrace.session import scoped_settings
from tests.builders import frame, collect_sorted_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    with_clashing_columns,
    with_faulty_rows,
)
from tests.llm.test_token_counts import FRAGMENTS
from tests.plans import executed_plan


@pytest.mark.parametrize("broadcast", [0, 40, bpe.BROADCAST_WORDS])
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, library_ids, broadcast
):
    rng = Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(200)]
    unicode_text = "".join(
        f"a{chr(code)}!{chr(code)} {chr(code)}\n" for code in range(0x3100)
    )
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                unicode_text,
                TextGenerator().text(30_000),
            ]
        )
    )
    encoded = bpe.encode(
        documents(spark, with_faulty_rows(texts)), vocabulary, broadcast
    )
    decoded = bpe.decode(encoded, vocabulary, keep=encoded.columns)

    expected = {
        doc_id: (ids, struct.pack(f"<{len(ids)}I", *ids), text or "")
        for doc_id, text in texts.items()
        for ids in [library_ids(text)]
    }
    assert collect_by_doc_id(decoded, "ids", "id_bytes", "text") == expected


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    table = bpe.word_table(documents(spark, {1: "go go, go", 2: "go go"}), vocabulary)
    assert collect_sorted_rows(table, "word", "count") == [
        (" go", 3),
        (",", 1),
        ("go", 2),
    ]


def test_decode_matches_reference_tokenizer_without_shuffle(spark, vocabulary):
    rng = Random(1)
    sequences = [
        [],
        [50256],
        [60_000, 64],
        *(rng.choices(range(300), k=9) for _ in range(100)),
    ]
    sequences += [
        rng.choices(range(50257), k=size) for size in (450_000, 5, 300_000, 200_000)
    ]
    rows = [*enumerate(sequences), (-1, None), (-2, [64, None, -5, 65])]
    encoded = with_clashing_columns(
        frame(spark, rows, "doc_id long, given array<int>")
    ).drop("ids")
    decoded = bpe.decode(
        encoded.withColumnRenamed("given", "ids").coalesce(1), vocabulary
    )

    expected = {
        doc_id: (vocabulary.tokenizer.decode(ids, False),)
        for doc_id, ids in enumerate(sequences)
    }
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_by_doc_id(decoded, "text") == {
            **expected,
            -1: ("",),
            -2: ("ab",),
        }
        assert "Exchange hash" not in executed_plan(decoded)


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
