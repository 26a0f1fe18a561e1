SELECT * FROM content_items ANTI JOIN last_updates USING (content_id)
UNION ALL BY NAME
SELECT content_id, name, origin_channel_id, is_published, publisher_username, last_version_at FROM last_updates
