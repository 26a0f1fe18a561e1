-- Every pair of a library item and a row that places it in one of the team's courses.
SELECT p.channel_id, i.*
FROM team_courses
JOIN placed p USING (channel_id)
JOIN item_rows i ON i.content_id = p.content_id AND i.in_library
