SELECT channel_id, count(DISTINCT content_id) AS unpublished_items
FROM team_courses
JOIN assignments USING (channel_id)
JOIN updated_library USING (content_id)
WHERE unpublished
GROUP BY channel_id
