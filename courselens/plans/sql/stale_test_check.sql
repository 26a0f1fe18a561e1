SELECT channel_id, (DATE '2024-03-01' - created_on)::INT AS age_days,
    coalesce(contains(lower(course_name), 'teste') AND age_days > 15, false)::INT AS stale_test_course
FROM course_profiles
