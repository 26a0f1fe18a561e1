WITH kinds AS (
    SELECT channel_id, bool_or(is_course) AS is_course, bool_or(is_trail) AS is_trail, bool_or(is_class) AS is_class
    FROM placed
    GROUP BY channel_id
)
SELECT content_id, count(DISTINCT channel_id) FILTER (is_course) AS courses,
    count(DISTINCT channel_id) FILTER (is_trail) AS trails, count(DISTINCT channel_id) FILTER (is_class) AS classes,
    count(DISTINCT user_id) FILTER (has_learner) AS learners
FROM workspace_items
LEFT JOIN assignments USING (content_id)
LEFT JOIN kinds USING (channel_id)
LEFT JOIN issued USING (channel_id)
WHERE unpublished
GROUP BY content_id
