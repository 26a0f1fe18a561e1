SELECT p.channel_id, p.code AS trail_external_id, p.plain_name AS trail_name, p.content_id,
    p.title AS content_name, c.creator_id
FROM placed p
JOIN channel_rows c USING (channel_id)
WHERE p.is_trail AND (c.by_team OR c.by_nobody)
