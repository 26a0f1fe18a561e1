SELECT channel_id,
    coalesce(channel_external_id IN (SELECT external_id_1 FROM same_name_pairs), false)::INT AS duplicate_name,
    count(*) OVER (PARTITION BY lower(trim(course_name, ' '))) AS same_name_courses,
    (same_name_courses > 1)::INT AS duplicate_name_repaired
FROM course_profiles
