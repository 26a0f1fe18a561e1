SELECT content_id, name, origin_channel_id, is_published, publisher_username, last_version_at, update_id
FROM last_updates
UNION ALL
SELECT content_id, name, origin_channel_id, is_published, publisher_username, last_version_at, NULL
FROM item_rows
ANTI JOIN last_updates USING (content_id)
WHERE content_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY content_id
    ORDER BY version_on DESC NULLS LAST, name NULLS FIRST, origin_channel_id NULLS FIRST, is_published NULLS FIRST,
        publisher_username NULLS FIRST, last_version_at NULLS FIRST
)
