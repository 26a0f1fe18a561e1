WITH items AS (
    SELECT content_id, min(name) AS item_name, list(translate(name, '''"', '').trim(' ').lower()) AS own_names
    FROM content_items
    WHERE name IS NOT NULL
    GROUP BY content_id
),
judged AS (
    SELECT *, content_name IS NULL
        OR NOT list_contains(own_names, translate(content_name, '''"', '').trim(' ').lower()) AS is_stale
    FROM assignments
    JOIN items USING (content_id)
)
SELECT content_id, item_name, count(*) FILTER (is_stale) AS stale_rows,
    count(DISTINCT channel_id) FILTER (is_stale) AS stale_channels, count(*) AS placed_rows
FROM judged
GROUP BY ALL
HAVING stale_rows > 0
