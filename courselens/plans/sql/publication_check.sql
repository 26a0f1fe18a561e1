SELECT t.channel_id, count(DISTINCT l.content_id) AS unpublished_items,
    (unpublished_items > 0)::INT AS has_unpublished,
    first(u.full_name ORDER BY l.version_on DESC NULLS LAST, u.full_name)
        FILTER (u.full_name IS NOT NULL) AS last_publisher
FROM team_courses t
LEFT JOIN course_library l ON l.channel_id = t.channel_id AND l.unpublished
LEFT JOIN people u ON u.username = l.publisher_username AND trim(u.username, ' ') <> ''
GROUP BY t.channel_id
