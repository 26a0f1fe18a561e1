SELECT s.created_on, p.channel_id, p.channel_external_id, p.channel_type, p.plain_name AS course_name,
    s.description, s.duration, s.in_catalog, s.segments, s.creator_id, s.notifies_instructor,
    coalesce(u.full_name, ' ') AS creator_name, s.icon_href
FROM placed p
JOIN scoping_pairs s USING (channel_id)
LEFT JOIN people u ON u.external_id = s.creator_id
WHERE p.is_course
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.channel_id
    ORDER BY p.content_id NULLS FIRST, created_on NULLS FIRST, channel_external_id NULLS FIRST,
        channel_type NULLS FIRST, course_name, description NULLS FIRST, duration NULLS FIRST,
        in_catalog NULLS FIRST, segments NULLS FIRST, creator_id, notifies_instructor NULLS FIRST,
        creator_name, icon_href NULLS FIRST
)
