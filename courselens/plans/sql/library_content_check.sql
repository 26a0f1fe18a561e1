SELECT p.channel_id, count(DISTINCT i.content_id) AS library_items,
    count(DISTINCT p.content_id) - library_items AS other_items,
    (library_items = 0)::INT AS no_library_content,
    coalesce(bool_or(trim(i.content_id, ' ') = ''), false)::INT AS blank_content_id
FROM team_courses
JOIN placed p USING (channel_id)
LEFT JOIN item_rows i ON i.content_id = p.content_id AND i.in_library
GROUP BY p.channel_id
