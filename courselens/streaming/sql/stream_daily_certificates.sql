SELECT channel_id, issued_on, count(*) AS certificate_count
FROM (SELECT DISTINCT * FROM issued)
WHERE issued_on IS NOT NULL AND lower(rtrim(channel_id, ' ')) NOT IN ('', 'null')
GROUP BY ALL
