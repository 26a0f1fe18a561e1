WITH items AS (
    SELECT * FROM taught JOIN all_courses USING (channel_id) QUALIFY count(*) OVER (PARTITION BY content_id) >= 5
),
pairs AS (
    SELECT a.channel_id, a.content_id AS item_1, b.content_id AS item_2
    FROM items a
    JOIN items b ON a.channel_id = b.channel_id AND a.content_id < b.content_id
),
bundles AS (
    SELECT item_1, item_2, NULL AS item_3 FROM pairs
    UNION ALL
    SELECT item_1, item_2, content_id FROM pairs JOIN items USING (channel_id) WHERE item_2 < content_id
)
SELECT *, count(*) AS courses FROM bundles GROUP BY ALL HAVING courses >= 5
