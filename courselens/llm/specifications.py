"""Plain SQL, in DuckDB's dialect, that states what some corpus queries return. The tests compare the two."""

NEAREST_VECTORS = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM quantised q
    JOIN quantised c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
        concat(
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS fails
    FROM texts
),
stepped AS (
    SELECT *, strpos(filter_order, letter)::INT AS step, contains(fails, letter) AS fails_here,
        translate(fails, left(filter_order, step - 1), '') <> fails AS went_earlier
    FROM judged, orders, letters
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails_here AND NOT went_earlier) AS kept,
    count(*) FILTER (fails_here AND NOT went_earlier) AS removed,
    count(*) FILTER (fails_here AND went_earlier) AS redundant,
    count(*) FILTER (fails = letter) AS unique_fails,
    count(*) FILTER (fails_here AND NOT went_earlier AND is_good) AS good_lost,
    count(*) FILTER (fails_here AND NOT went_earlier AND is_toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM stepped
GROUP BY part, filter_order, step, letter
"""
