WITH pairs AS (
    SELECT DISTINCT class.channel_id AS class_id, master.channel_id AS master_id
    FROM placed class
    JOIN placed master ON master.code = class.master_code AND master.channel_id <> class.channel_id
    WHERE class.is_class
),
contents AS (
    SELECT channel_id, coalesce(list(DISTINCT content_id) FILTER (has_content), []) AS items FROM placed GROUP BY ALL
)
SELECT class_id, master_id, len(list_intersect(class.items, master.items)) AS kept_items,
    len(class.items) - kept_items AS added_items, len(master.items) - kept_items AS dropped_items
FROM pairs
JOIN contents class ON class.channel_id = class_id
JOIN contents master ON master.channel_id = master_id
