"""Reference DuckDB queries over the same tables, used by tests to check the SQL-expressible results of ``queries``."""

DOCUMENT_SIZES = "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

BASE_LICENSE_PLACES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS three,
           three || ' ' || lead(word, 3) OVER onward AS four
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place, CASE WHEN four = 'under the mit license' THEN 'mit'
                               WHEN four = 'apache license version 2' THEN 'apache-2'
                               WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM ahead WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""
