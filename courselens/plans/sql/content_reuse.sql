SELECT content_id, channel_id, course_name,
    row_number() OVER (PARTITION BY content_id ORDER BY channel_id DESC) AS reuse_number
FROM course_library
JOIN course_profiles USING (channel_id)
