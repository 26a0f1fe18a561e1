WITH reuse AS (
    SELECT *, count(DISTINCT channel_id) OVER (PARTITION BY content_id) AS holders FROM content_reuse
)
SELECT channel_id, coalesce(bool_or(reuse_number > 1), false)::INT AS shares_content,
    count(DISTINCT content_id) FILTER (holders > 1) AS shared_items,
    (shared_items > 0)::INT AS shares_content_repaired
FROM team_courses
LEFT JOIN reuse USING (channel_id)
GROUP BY channel_id
