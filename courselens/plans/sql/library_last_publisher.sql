WITH contact AS (
    SELECT u.full_name
    FROM item_rows i
    JOIN people u ON u.username = i.publisher_username
    WHERE i.in_library AND trim(i.publisher_username, ' ') <> ''
    ORDER BY i.version_on DESC NULLS LAST, u.full_name
    LIMIT 1
)
SELECT t.channel_id, (count(l.channel_id) > 0)::INT AS needs_contact,
    CASE WHEN needs_contact = 1 THEN (SELECT full_name FROM contact) END AS contact_name
FROM team_courses t
LEFT JOIN course_library l ON l.channel_id = t.channel_id AND l.unpublished AND trim(l.publisher_username, ' ') <> ''
GROUP BY t.channel_id
