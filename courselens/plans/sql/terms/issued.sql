-- Certificates with their parsed date, and whether they name a learner.
SELECT
    *,
    CASE WHEN regexp_matches(issued_at, '^\d{4}-\d{2}-\d{2}') AND issued_at >= '1753'
        THEN try_cast(issued_at[:10] AS DATE) END AS issued_on,
    lower(rtrim(user_id, ' ')) NOT IN ('', 'null') AS has_learner
FROM certificates
