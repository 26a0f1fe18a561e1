SELECT p.channel_id, p.code AS course_external_id, p.plain_name AS course_name, p.content_id,
    p.title AS content_name, s.creator_id, s.profile_ids
FROM placed p
JOIN scoping_pairs s USING (channel_id)
WHERE p.is_course
