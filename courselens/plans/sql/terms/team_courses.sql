-- The ids of the team's courses.
SELECT DISTINCT channel_id FROM scoped_courses
