"""Brute-force reference implementations of the corpus queries expressible in DuckDB SQL."""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NON_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _build_ngrams_sql(text_expr: str, word_pattern: str, n: int) -> str:
    """Build a subquery of each word, its position and the n-gram (up to ``n`` words) it starts."""
    return f"""(
    SELECT *, count(*) OVER ahead = {n} AS is_full, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{word_pattern}') AS words FROM documents))
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING))"""


EXACT_TOP_K = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM quantised q JOIN quantised c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

SUBSTRING_DEDUP = f"""
WITH repeats AS (
    SELECT doc_id, word, place,
        is_full AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM {_build_ngrams_sql("text", _NON_WHITESPACE_WORD_PATTERN, 20)}
), covered AS (
    SELECT doc_id, word, place,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EXACT_LICENSE_PHRASES = f"""
WITH places AS (
    SELECT doc_id, place, CASE
        WHEN starts_with(passage || ' ', 'cc by ') THEN 'cc-by'
        WHEN passage = 'general public license' THEN 'gpl'
        WHEN passage = 'all rights reserved' THEN 'reserved' END AS label
    FROM {_build_ngrams_sql(_LOWERCASE_TEXT_SQL, _ALPHANUMERIC_WORD_PATTERN, 3)}
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

JACCARD_JOIN = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, passage AS shingle
    FROM {_build_ngrams_sql(_LOWERCASE_TEXT_SQL, _NON_WHITESPACE_WORD_PATTERN, 4)}
    WHERE is_full OR place = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
