WITH holders AS (
    SELECT DISTINCT content_id AS assessment_id, channel_id AS course_id
    FROM placed
    JOIN team_courses USING (channel_id)
),
links AS (
    SELECT course_id, trail_id FROM trail_course_coverage JOIN team_trails ON channel_id = trail_id
)
SELECT assessment_id, min(assessment_name) AS assessment_name, count(DISTINCT course_id) AS courses,
    count(DISTINCT trail_id) AS trails,
    CASE WHEN courses = 0 THEN 'unplaced' WHEN trails = 0 THEN 'no_trail' ELSE 'reached' END AS status
FROM assessments
LEFT JOIN holders USING (assessment_id)
LEFT JOIN links USING (course_id)
WHERE assessment_id IS NOT NULL
GROUP BY assessment_id
