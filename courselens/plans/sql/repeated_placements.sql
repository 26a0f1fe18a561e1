SELECT channel_id, content_id, count(*) - 1 AS surplus_rows
FROM placed
JOIN team_courses USING (channel_id)
WHERE content_id IN (SELECT content_id FROM item_rows WHERE in_library)
GROUP BY channel_id, content_id
HAVING surplus_rows > 0
