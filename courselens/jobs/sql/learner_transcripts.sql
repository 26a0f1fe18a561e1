WITH through_class AS (
    SELECT class.channel_id, min(course.channel_id) AS course_id
    FROM (SELECT DISTINCT channel_id, code FROM placed WHERE is_class) class
    JOIN class_master_roots r ON r.class_external_id = class.code
    JOIN placed course ON course.is_course AND course.code = r.root_external_id
    GROUP BY class.channel_id
),
records AS (
    SELECT user_id, coalesce(own.channel_id, through_class.course_id) AS credited, count(*) AS certificate_count,
        min(issued_on) AS first_issued_on, max(issued_on) AS last_issued_on
    FROM (SELECT DISTINCT * FROM issued WHERE has_learner) c
    LEFT JOIN all_courses own ON own.channel_id = c.channel_id
    LEFT JOIN through_class ON through_class.channel_id = c.channel_id
    WHERE credited IS NOT NULL
    GROUP BY user_id, credited
)
SELECT user_id, credited AS course_id, learner_name, certificate_count, first_issued_on, last_issued_on,
    duration_minutes, coalesce(sum(duration_minutes) OVER (PARTITION BY user_id), 0)::BIGINT AS learner_minutes
FROM records
LEFT JOIN (SELECT external_id, min(full_name) AS learner_name FROM people GROUP BY ALL) ON external_id = user_id
LEFT JOIN (SELECT channel_id, max(minutes) AS duration_minutes FROM channel_rows GROUP BY ALL) ON channel_id = credited
