SELECT i.content_id, a.channel_id, a.channel_name, i.is_published, i.publisher_username
FROM item_rows i
LEFT JOIN assignments a ON a.content_id = i.content_id
WHERE i.in_library
