WITH course_contents AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS course_items FROM taught JOIN all_courses USING (channel_id)
)
SELECT t.channel_id AS trail_id, c.channel_id AS course_id, count(*) AS shared_items, c.course_items,
    shared_items / c.course_items AS coverage
FROM taught t
JOIN all_trails USING (channel_id)
JOIN course_contents c ON c.content_id = t.content_id AND c.channel_id <> t.channel_id
GROUP BY t.channel_id, c.channel_id, c.course_items
