-- The library's item rows once each updated id is described by its last update alone.
SELECT content_id, lower(rtrim(is_published, ' ')) = 'false' AS unpublished
FROM last_updates
WHERE origin_channel_id IN (SELECT channel_id FROM workspaces)
UNION ALL
SELECT content_id, unpublished
FROM item_rows
ANTI JOIN last_updates USING (content_id)
WHERE in_library
