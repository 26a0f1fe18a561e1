-- The distinct items of each workspace, with the number of channels that hold each.
SELECT i.origin_channel_id AS workspace_id, i.content_id, bool_or(i.unpublished) AS unpublished,
    count(DISTINCT a.channel_id) AS channel_count
FROM item_rows i
LEFT JOIN assignments a ON a.content_id = i.content_id
WHERE i.in_library AND i.has_id
GROUP BY i.origin_channel_id, i.content_id
