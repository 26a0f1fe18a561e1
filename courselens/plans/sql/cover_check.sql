SELECT channel_id, coalesce(lower(rtrim(icon_href, ' ')) IN ('', 'null'), true)::INT AS no_cover
FROM course_profiles
