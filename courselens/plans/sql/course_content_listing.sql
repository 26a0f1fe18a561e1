SELECT c.course_name, c.channel_id, l.content_id, l.channel_id AS content_channel_id,
    coalesce(bool_or(trim(l.content_id, ' ') = '') OVER (PARTITION BY c.channel_id), false)::INT AS blank_content_id
FROM course_profiles c
LEFT JOIN course_library l ON l.channel_id = c.channel_id
