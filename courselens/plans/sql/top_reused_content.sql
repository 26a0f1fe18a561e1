SELECT workspace_id,
    (row_number() OVER (PARTITION BY workspace_id ORDER BY channel_count DESC, content_id))::INT AS reuse_rank,
    content_id, channel_count
FROM workspace_items
WHERE channel_count > 0
QUALIFY reuse_rank <= 10
