SELECT t.channel_id, count(c.channel_id) AS certificate_rows, (certificate_rows > 0)::INT AS has_certificate
FROM team_courses t
LEFT JOIN certificates c ON c.channel_id = t.channel_id
GROUP BY t.channel_id
