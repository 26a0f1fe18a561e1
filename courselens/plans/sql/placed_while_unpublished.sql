WITH decided AS (
    SELECT c.change_id, c.channel_id, c.content_id, c.changed_at, u.update_id, u.is_published
    FROM assignment_changes c
    LEFT JOIN content_updates u ON u.content_id = c.content_id AND u.changed_at <= c.changed_at
    WHERE lower(c.change_type) = 'add' AND c.channel_id IS NOT NULL AND c.content_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.change_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1
)
SELECT * EXCLUDE (is_published)
FROM decided
WHERE CASE WHEN update_id IS NULL THEN content_id IN (SELECT content_id FROM item_rows WHERE unpublished)
    ELSE lower(rtrim(is_published, ' ')) = 'false' END
