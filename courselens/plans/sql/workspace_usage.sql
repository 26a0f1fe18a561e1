SELECT w.channel_id AS workspace_id, w.workspace_name, count(i.content_id) AS item_count,
    count(*) FILTER (i.unpublished) AS unpublished_items, coalesce(sum(i.channel_count), 0)::BIGINT AS placements,
    count(*) FILTER (i.channel_count = 0) AS unused_items
FROM workspaces w
LEFT JOIN workspace_items i ON i.workspace_id = w.channel_id
GROUP BY w.channel_id, w.workspace_name
