SELECT own.code AS external_id, count(DISTINCT channel_id) AS channel_count,
    count(DISTINCT channel_id) FILTER (any_row.is_course) AS courses,
    count(DISTINCT channel_id) FILTER (any_row.is_trail) AS trails,
    count(DISTINCT channel_id) FILTER (any_row.is_class) AS classes
FROM (SELECT DISTINCT channel_id, code FROM placed WHERE code IS NOT NULL) own
JOIN placed any_row USING (channel_id)
GROUP BY own.code
HAVING channel_count > 1
