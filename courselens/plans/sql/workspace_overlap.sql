WITH drawn AS (
    SELECT workspace_id, list(DISTINCT channel_id) AS courses
    FROM workspace_items
    JOIN assignments USING (content_id)
    JOIN all_courses USING (channel_id)
    GROUP BY workspace_id
),
listed AS (
    SELECT channel_id, coalesce(courses, []) AS courses FROM workspaces LEFT JOIN drawn ON workspace_id = channel_id
)
SELECT a.channel_id AS workspace_1, b.channel_id AS workspace_2,
    len(list_intersect(a.courses, b.courses)) AS both_courses,
    len(list_distinct(a.courses || b.courses)) AS either_courses, both_courses / nullif(either_courses, 0) AS overlap
FROM listed a
JOIN listed b ON a.channel_id < b.channel_id
