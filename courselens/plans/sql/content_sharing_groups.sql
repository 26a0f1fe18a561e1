WITH RECURSIVE items AS (
    SELECT * FROM taught JOIN all_courses USING (channel_id)
),
reachable AS (
    SELECT channel_id, channel_id AS other_id FROM all_courses
    UNION
    SELECT r.channel_id, b.channel_id
    FROM reachable r
    JOIN items a ON a.channel_id = r.other_id
    JOIN items b ON b.content_id = a.content_id
)
SELECT channel_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY channel_id
