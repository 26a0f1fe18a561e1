SELECT channel_id, channel_external_id, course_name,
    min(channel_id) OVER same AS group_id, count(*) OVER same AS group_size
FROM course_profiles
WINDOW same AS (PARTITION BY lower(trim(course_name, ' ')))
QUALIFY group_size > 1
