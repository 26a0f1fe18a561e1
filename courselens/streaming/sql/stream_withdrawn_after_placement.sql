SELECT DISTINCT c.change_id, u.update_id, c.channel_id, c.content_id, c.changed_at AS placed_at,
    u.changed_at AS withdrawn_at
FROM assignment_changes c
JOIN content_updates u ON u.content_id = c.content_id
WHERE lower(c.change_type) = 'add' AND lower(rtrim(u.is_published, ' ')) = 'false'
    AND u.changed_at > c.changed_at AND u.changed_at <= c.changed_at + INTERVAL 24 HOUR
