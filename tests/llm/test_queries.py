"""Check corpus queries on full sample tables against SQL, Python and tokenizer references."""

import html
import os
import re
import struct
import zlib
from hashlib import sha256
from itertools import accumulate
from statistics import mean

import pyarrow.parquet as pq
import pytest

from millrace.llm import queries
from millrace.llm.expected import (
    CONTAMINATION_SQL,
    NEAR_DUPLICATE_GROUPS_SQL,
    REPEATED_WORDS_SQL,
)
from tests.compare import run_sql
from tests.llm import models
from tests.llm.builders import collect_by_doc_id


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def read_table_as_dict(data_dir, table_name, key_column, value_column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_column)
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


def read_document_texts(data_dir):
    return read_table_as_dict(data_dir, "documents", "doc_id", "text")


def collect_all_by_doc_id(df):
    return collect_by_doc_id(df, *df.columns[1:])


def stated(sql, data_dir):
    return {row[0]: row[1:] for row in run_sql(sql, data_dir)[1]}


def sha256_hex(content):
    return sha256(content).hexdigest()


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_benchmark_contamination(spark, tables):
    items = read_table_as_dict(tables, "benchmark", "item_id", "text").items()
    reference = models.contamination(read_document_texts(tables), items)
    assert any(is_contaminated for *_, is_contaminated in reference.values())
    actual = collect_all_by_doc_id(queries.benchmark_contamination(spark, tables))
    assert actual == stated(CONTAMINATION_SQL, tables)
    assert actual == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256_hex(",".join(item_ids).encode()),
            is_contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, is_contaminated) in reference.items()
    }


def test_document_languages(spark, tables):
    labels = read_table_as_dict(tables, "documents", "doc_id", "lang")
    actual = collect_all_by_doc_id(queries.document_languages(spark, tables))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {doc_id for doc_id, row in actual.items() if row[0]} == held_out_ids and len(
        actual
    ) == len(labels)
    assert mean(actual[doc_id][1] == labels[doc_id] for doc_id in held_out_ids) > 0.98


def test_token_counts(spark, small, library_ids):
    assert collect_all_by_doc_id(queries.token_counts(spark, small)) == {
        doc_id: (len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text in read_document_texts(small).items()
        for n_tokens in [len(library_ids(text))]
    }


def test_near_duplicates(spark, tables):
    actual = collect_all_by_doc_id(queries.near_duplicates(spark, tables))
    assert actual == stated(NEAR_DUPLICATE_GROUPS_SQL, tables)
    assert actual == models.near_duplicate_groups(read_document_texts(tables))


def test_license_labels(spark, tables):
    label_by_phrase = {
        b"mit license": "mit",
        b"apache license": "apache",
        b"general public license": "gpl",
    }
    actual = collect_all_by_doc_id(queries.license_labels(spark, tables))
    for doc_id, text in read_document_texts(tables).items():
        words = models.alphanumeric_words(text)
        ngrams = [
            pair
            for n in (2, 3)
            for pair in enumerate(map(b" ".join, models.ngrams(words, n)))
        ]
        matches = {
            start: label_by_phrase[ngram]
            for start, ngram in ngrams
            if ngram in label_by_phrase
        }
        labels = sorted(set(matches.values()))
        position_range = (min(matches, default=None), max(matches, default=None))
        assert actual[doc_id][:5] == (
            len(words),
            len(matches),
            *position_range,
            ",".join(labels),
        )
        assert set(labels) <= set(actual[doc_id][5].split(","))
        assert ("cc-by-nc" in actual[doc_id][5]) == (b"cc by nc" in b" ".join(words))


def test_repeated_passages(spark, tables):
    actual = collect_all_by_doc_id(queries.repeated_passages(spark, tables))
    assert actual == stated(REPEATED_WORDS_SQL, tables)
    assert actual == {
        doc_id: (n_words, n_removed, sha256_hex(b" ".join(remaining_words)))
        for doc_id, (
            n_words,
            n_removed,
            remaining_words,
        ) in models.remove_repeated_substrings(read_document_texts(tables)).items()
    }


def test_page_texts(spark, tables):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table_as_dict(tables, "pages", "page_id", "html")
    expected = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    actual = queries.page_texts(spark, tables).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_bpe_round_trip(spark, small, library_ids):
    assert collect_all_by_doc_id(queries.bpe_round_trip(spark, small)) == {
        doc_id: (
            len(token_ids),
            sha256_hex(pack_token_ids(token_ids)),
            sha256_hex(text.encode()),
        )
        for doc_id, text in read_document_texts(small).items()
        for token_ids in [library_ids(text)]
    }


def test_token_files(spark, small, library_ids):
    encoded = {
        doc_id: [*library_ids(text), 2]
        for doc_id, text in read_document_texts(small).items()
    }
    offsets = accumulate(map(len, encoded.values()), initial=0)
    assert collect_all_by_doc_id(queries.token_files(spark, small)) == {
        doc_id: (offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for (doc_id, token_ids), offset in zip(encoded.items(), offsets)
    }
