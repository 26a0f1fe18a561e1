WITH timed AS (
    SELECT channel_id, max(minutes) AS minutes FROM channel_rows GROUP BY channel_id
)
SELECT t.channel_id AS trail_id, declared.minutes AS declared_minutes, count(c.course_id) AS courses,
    courses - count(course.minutes) AS untimed_courses, coalesce(sum(course.minutes), 0)::BIGINT AS course_minutes,
    CASE WHEN courses > 0 AND untimed_courses = 0 THEN declared_minutes - course_minutes END AS gap_minutes
FROM all_trails t
LEFT JOIN timed declared ON declared.channel_id = t.channel_id
LEFT JOIN trail_course_coverage c ON c.trail_id = t.channel_id AND c.shared_items = c.course_items
LEFT JOIN timed course ON course.channel_id = c.course_id
GROUP BY t.channel_id, declared.minutes
