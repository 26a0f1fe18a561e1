WITH contents AS (
    SELECT channel_id, list(content_id ORDER BY content_id) AS items
    FROM taught
    JOIN all_courses USING (channel_id)
    GROUP BY channel_id
)
SELECT channel_id, min(channel_id) OVER same AS group_id, count(*) OVER same AS group_size, len(items) AS item_count
FROM contents
WINDOW same AS (PARTITION BY items)
QUALIFY group_size > 1
