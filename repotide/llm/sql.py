"""Brute-force queries for the reports expressible in plain DuckDB SQL. Input ids must be unique and non-null."""

import string

from repotide.llm.words import WORD_PATTERN

_LOWERED_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _ngrams_sql(text_expr: str, ngram_size: int) -> str:
    """Build a query for each ``word``, its position (``place``) and the n-gram of up to ``ngram_size`` words starting there (``run``)."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{WORD_PATTERN}') AS words FROM documents))"""


# Maps each linked node to the smallest node reachable from it. Requires ``links`` (``a``, ``b``) in both directions.
_COMPONENTS_CTE = """
reached(node, root) AS (
    SELECT b, least(a, b) FROM links
    UNION SELECT b, root FROM reached JOIN links ON a = node WHERE root < b),
components AS (SELECT node, min(root) AS root FROM reached GROUP BY node)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql(_LOWERED_TEXT, 4)}) WHERE place <= greatest(n_words - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other ON one.run = other.run AND one.doc_id != other.doc_id
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
{_COMPONENTS_CTE}
SELECT doc_id, count(run) AS n_shingles, coalesce(root, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN shingles USING (doc_id) LEFT JOIN components ON components.node = doc_id
GROUP BY doc_id, root"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
        AND list_bool_or([value != 0 FOR value IN embedding])),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable AS one JOIN usable AS other
        ON one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9),
{_COMPONENTS_CTE}
SELECT vec_id, count(b) AS n_links, coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN links ON a = vec_id LEFT JOIN components ON components.node = vec_id
GROUP BY vec_id, root"""

REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT doc_id, place, word,
        place + 19 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM ({_ngrams_sql("text", 20)})),
words AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM windows)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
records AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads)
SELECT * EXCLUDE (original), if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM records"""
