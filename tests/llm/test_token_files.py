"""Tests for Arrow token files: write/read round trip and random access."""

import pyarrow as pa
import pytest

from millrace.llm.token_files import (
    ShardLayout,
    Shard,
    read_token_files,
    write_token_files,
)
from millrace.session import scoped_settings
from tests.llm.builders import EDGE_CASE_TEXTS, TextGenerator, documents

EOS_ID = 2
SMALL_LAYOUT = ShardLayout(
    sequence_length=16, sequences_per_batch=4, tokens_per_shard=300, pad_id=7
)
MANY_TASKS_AND_BATCHES = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
}


@pytest.fixture(scope="module")
def stored(spark, vocabulary, library_ids, tmp_path_factory):
    """Write token files; return the directory, manifest and expected (doc_id, tokens) in order."""
    generator = TextGenerator()
    output_dir = tmp_path_factory.mktemp("token files")
    texts = [
        *EDGE_CASE_TEXTS,
        "# is # the end id",
        generator.text(20_000),
        *map(generator.text, range(50)),
    ]
    sorted_rows = [(None, "no id"), (-4, "a"), (-4, "a"), (-4, "b"), *enumerate(texts)]
    docs_df = documents(spark, generator.random.sample(sorted_rows, len(sorted_rows)))
    with scoped_settings(spark, MANY_TASKS_AND_BATCHES):
        manifest = sorted(
            write_token_files(
                docs_df, str(output_dir), vocabulary, EOS_ID, SMALL_LAYOUT
            ).collect()
        )
    return (
        output_dir,
        manifest,
        [(doc_id, [*library_ids(text), EOS_ID]) for doc_id, text in sorted_rows],
    )


def test_round_trip_returns_complete_documents_in_id_order(spark, stored):
    output_dir, manifest, expected = stored
    (output_dir / "shard-of-a-lost-task.arrow").write_bytes(b"cut off")
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert len(manifest) > 3
    assert [(row.doc_id, row.ids) for row in rows] == expected
    assert [row.start for row in rows] == [
        0,
        *(row.start + len(row.ids) for row in rows[:-1]),
    ]


def test_sequences_have_fixed_length_and_mask_only_padding(stored):
    output_dir, manifest, expected = stored
    tokens = []
    for entry in manifest:
        shard = Shard(str(output_dir / entry.file))
        assert len(shard) == entry.n_sequences
        for token_ids, mask in shard:
            assert (
                len(token_ids) == len(mask) == SMALL_LAYOUT.sequence_length
                and token_ids.dtype == "uint16"
            )
            assert set(token_ids[mask.true_count :]) <= {SMALL_LAYOUT.pad_id}
            tokens += token_ids[: mask.true_count].tolist()
    assert tokens == [token for _, token_ids in expected for token in token_ids]


def test_sequence_reads_are_zero_copy(stored):
    output_dir, manifest, _ = stored
    shard = Shard(
        str(output_dir / max(manifest, key=lambda entry: entry.n_sequences).file)
    )
    allocated_before = pa.total_allocated_bytes()
    token_ids, _ = shard[1000]
    assert (
        pa.total_allocated_bytes() <= allocated_before and not token_ids.flags.owndata
    )


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, vocabulary, tmp_path
):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), vocabulary, EOS_ID
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, {1: "a"}), str(tmp_path), vocabulary, EOS_ID)
