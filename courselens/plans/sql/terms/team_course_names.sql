-- The distinct external ids and names in the rows of the team's courses.
SELECT DISTINCT name_key, channel_external_id AS external_id, plain_name AS name
FROM placed
JOIN team_courses USING (channel_id)
WHERE is_course AND channel_external_id IS NOT NULL
