"""Naive DuckDB SQL reference implementations, used to validate the results of some corpus queries."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM marked
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)),
reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
