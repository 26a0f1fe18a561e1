SELECT t.channel_id, (count(c.channel_id) > 0)::INT AS has_certificate, min(c.issued_on) AS first_issued_on,
    max(c.issued_on) AS last_issued_on
FROM team_courses t
LEFT JOIN issued c ON c.channel_id = t.channel_id
GROUP BY t.channel_id
