WITH required AS (
    SELECT trail_id, course_id, user_id, count(DISTINCT course_id) OVER (PARTITION BY trail_id) AS required_courses
    FROM trail_course_coverage
    JOIN issued ON channel_id = course_id AND has_learner
    WHERE shared_items = course_items
),
progress AS (
    SELECT trail_id, required_courses, user_id, count(DISTINCT course_id) AS taken FROM required GROUP BY ALL
)
SELECT trail_id, required_courses, count(*) AS started, count(*) FILTER (taken = required_courses) AS finished,
    finished / started AS completion_rate
FROM progress
GROUP BY trail_id, required_courses
