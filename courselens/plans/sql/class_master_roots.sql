WITH RECURSIVE links AS (
    SELECT code, min(master_code) AS master_code
    FROM placed
    WHERE is_class AND lower(rtrim(code, ' ')) NOT IN ('', 'null')
    GROUP BY code
),
ancestors AS (
    SELECT code, master_code AS ancestor FROM links
    UNION
    SELECT a.code, l.master_code FROM ancestors a JOIN links l ON l.code = a.ancestor
),
walks AS (
    SELECT code, min(ancestor) FILTER (ancestor NOT IN (SELECT code FROM links)) AS root, count(*)::INT AS steps
    FROM ancestors
    GROUP BY code
)
SELECT code AS class_external_id, root AS root_external_id, CASE WHEN root IS NOT NULL THEN steps END AS depth,
    CASE WHEN root IS NULL THEN 'loop' WHEN root IN (SELECT code FROM placed) THEN 'resolved' ELSE 'lost' END AS status
FROM walks
