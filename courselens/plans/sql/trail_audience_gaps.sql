WITH entries AS (
    SELECT DISTINCT channel_id, lower(trim(piece, ' ')) AS segment
    FROM (SELECT channel_id, unnest(profile_ids.replace('''', '').string_split(';')) AS piece FROM visibility)
    WHERE segment NOT IN ('', 'null')
)
SELECT c.trail_id, c.course_id, offered.segment,
    (SELECT count(*) FROM entries own WHERE own.channel_id = c.course_id) AS course_segments
FROM trail_course_coverage c
JOIN team_trails t ON t.channel_id = c.trail_id
JOIN entries offered ON offered.channel_id = c.trail_id
ANTI JOIN entries seen ON seen.channel_id = c.course_id AND seen.segment = offered.segment
WHERE c.shared_items = c.course_items
