"""Reference SQL that defines the expected results of some corpus queries independently of Spark.

The queries target DuckDB, favour clarity over speed, and read views named after the tables. They
assume that ``doc_id`` is non-null and unique.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]+"


def _phrases_sql(
    table: str, key: str, text_expr: str, word_pattern: str, size: int
) -> str:
    """Build SQL for each ``word``, its 1-based ``place`` and ``phrase`` of up to ``size`` words."""
    return f"""
    SELECT *, string_agg(word || ' ', '') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM (
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT {key}, regexp_extract_all({text_expr}, '{word_pattern}') AS words FROM {table})
    )
    WINDOW ahead AS (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    )"""


CONTAMINATION_SQL = f"""
WITH words AS ({_phrases_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC, 13)}),
item_words AS ({_phrases_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC, 13)}),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(d.place, d.place + i.size)) AS place
    FROM words d JOIN item_words i ON d.word = i.word AND starts_with(d.phrase, i.phrase)
    WHERE i.size = 13 OR i.place = 1
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
),
lengths AS (
    SELECT doc_id, count(word) AS n_words
    FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM lengths JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS ({_phrases_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NOT_SPACE, 5)}),
shingles AS (SELECT DISTINCT doc_id, phrase FROM words WHERE size = 5 OR place = 1),
sizes AS (
    SELECT doc_id, count(phrase) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (phrase) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_WORDS_SQL = f"""
WITH words AS ({_phrases_sql("documents", "doc_id", "text", _NOT_SPACE, 50)}),
starts AS (
    SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_repeat FROM words
),
judged AS (
    SELECT doc_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
