"""Tests for consumer offsets, consumer lag and document sources."""

import json
import random

from millrace.operators.enrichment import Timing, enrich
from millrace.operators.rejects import accepted
from millrace.operators.routing import route
from millrace.sources.documents import (
    extract_document_entities,
    document_records,
    document_users,
)
from millrace.sources.tables import COMMIT_SCHEMA, DOCUMENT_SCHEMA
from millrace.sources.topics import compute_consumer_lag, resume
from tests.builders import at, frame, message, collect_sorted_rows

MESSAGES = [
    message(None, n, "t", partition, offset=n)
    for partition in range(3)
    for n in (2, 5, 9)
]
COMMITS = [
    ("rewound", "t", 0, 9, at(0)),
    ("rewound", "t", 0, 3, at(1)),
    ("rewound", "t", 0, 3, at(1)),
    ("rewound", "t", 1, 2, at(1)),
    ("rewound", "t", 1, 9, at(1)),
    ("done", "t", 0, 10, at(0)),
    ("done", "T", 0, 0, at(0)),
]


def test_consumer_group_resumes_from_latest_commit_and_skips_uncommitted_partitions(
    spark,
):
    messages_df = frame(spark, MESSAGES)
    commits_df = frame(spark, COMMITS, COMMIT_SCHEMA)
    unread_df = resume(messages_df, commits_df, "rewound", ["t"])
    assert collect_sorted_rows(unread_df, "msg_partition", "msg_offset") == [
        (0, 5),
        (0, 9),
        (1, 9),
    ]
    assert resume(messages_df, commits_df, "rewound", ["other"]).isEmpty()


def test_consumer_lag_counts_messages_rather_than_offsets(spark):
    assert collect_sorted_rows(
        compute_consumer_lag(
            frame(spark, MESSAGES), frame(spark, COMMITS, COMMIT_SCHEMA)
        )
    ) == [
        ("done", "T", 0, 0, 0, None),
        ("done", "t", 0, 10, 0, None),
        ("rewound", "t", 0, 3, 2, at(5)),
        ("rewound", "t", 1, 9, 1, at(9)),
    ]


def test_consumer_lag_for_many_groups_over_wide_offset_range(spark):
    rng = random.Random(9)
    offsets = [
        base + delta for base in range(0, 20_000_000, 700_000) for delta in (0, 1, 5000)
    ]
    rows = [message(None, rng.randrange(999), "t", offset=offset) for offset in offsets]
    next_offsets = [offset + rng.choice([0, 1]) for offset in rng.sample(offsets, 20)]
    commits = [
        (f"group {n}", "t", 0, next_offset, at(0))
        for n, next_offset in enumerate(next_offsets)
    ]
    result = compute_consumer_lag(
        frame(spark, rows), frame(spark, commits, COMMIT_SCHEMA)
    ).collect()
    assert len(result) == len(commits)
    for row in result:
        unread_times = [
            time for _, _, offset, time, *_ in rows if offset >= row.next_offset
        ]
        assert (row.unread_count, row.oldest_unread_ts) == (
            len(unread_times),
            min(unread_times, default=None),
        )


def test_only_objects_in_address_array_are_extracted(spark):
    bodies = {
        "mixed": '{"user_id":42,"name":"Ann","addresses":[{"address_id":1.50},null,"{}",[],{}]}',
        "text": '{"addresses":"[{}]"}',
    }
    documents_df = frame(
        spark, [(key, None, body) for key, body in bodies.items()], DOCUMENT_SCHEMA
    )
    columns = ("doc_key", "record_no", "entity_type", "user_id", "name", "address_id")
    assert collect_sorted_rows(extract_document_entities(documents_df), *columns) == [
        ("mixed", 0, "user", "42", "Ann", None),
        ("mixed", 1, "address", "42", None, "1.50"),
        ("mixed", 5, "address", "42", None, None),
        ("text", 0, "user", None, None, None),
    ]
    assert collect_sorted_rows(document_users(documents_df), "address_count") == [
        (0,),
        (5,),
    ]


def test_documents_can_be_enriched_like_messages(spark):
    body = json.dumps(
        {"user_id": "1", "addresses": [{"city": "Oslo"}, {"city": "Rome"}]}
    )
    records_df = document_records(frame(spark, [("doc", None, body)], DOCUMENT_SCHEMA))
    enriched_df = enrich(accepted(route(records_df)), Timing(timeout=None))
    assert collect_sorted_rows(enriched_df, "addresses.city") == [
        ([],),
        (["Oslo"],),
        (["Oslo", "Rome"],),
    ]
