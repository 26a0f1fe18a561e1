WITH audited AS (
    SELECT channel_id AS course_id, count(*) FILTER (is_broken) AS broken FROM repaired_flags GROUP BY channel_id
),
linked AS (
    SELECT * FROM trail_course_coverage JOIN audited USING (course_id)
)
SELECT t.channel_id AS trail_id, count(course_id) AS courses, count(*) FILTER (broken > 0) AS faulty_courses,
    coalesce(sum(broken), 0)::BIGINT AS findings,
    first(course_id ORDER BY broken DESC, course_id) FILTER (broken > 0) AS worst_course_id
FROM team_trails t
LEFT JOIN linked ON linked.trail_id = t.channel_id
GROUP BY t.channel_id
