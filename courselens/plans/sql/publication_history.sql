WITH states AS (
    SELECT DISTINCT content_id, changed_at, update_id, lower(rtrim(is_published, ' ')) = 'true' AS published
    FROM content_updates
    WHERE content_id IS NOT NULL AND lower(rtrim(is_published, ' ')) IN ('true', 'false')
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY changed_at, update_id) AS position,
        position - row_number() OVER (PARTITION BY content_id, published ORDER BY changed_at, update_id) AS run
    FROM states
)
SELECT content_id, (row_number() OVER in_order)::INT AS period_number, published, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER in_order AS valid_to, count(*) AS updates
FROM runs
GROUP BY content_id, published, run
WINDOW in_order AS (PARTITION BY content_id ORDER BY min(position))
