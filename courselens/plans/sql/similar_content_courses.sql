WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS items
    FROM (SELECT DISTINCT channel_id, content_id FROM placed JOIN all_courses USING (channel_id) WHERE has_content)
)
SELECT a.channel_id AS course_1, b.channel_id AS course_2, count(*) AS shared_items,
    a.items + b.items - shared_items AS all_items, shared_items / all_items AS similarity
FROM held a
JOIN held b ON a.content_id = b.content_id AND a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.items, b.items
HAVING 10 * shared_items >= 7 * all_items
