WITH RECURSIVE marks AS (
    SELECT DISTINCT channel_id, kind, mark
    FROM placed UNPIVOT (mark FOR kind IN (name_key, code))
    WHERE is_course AND channel_id IS NOT NULL AND lower(rtrim(mark, ' ')) NOT IN ('', 'null')
),
reachable AS (
    SELECT channel_id, channel_id AS other_id FROM all_courses
    UNION
    SELECT r.channel_id, b.channel_id
    FROM reachable r
    JOIN marks a ON a.channel_id = r.other_id
    JOIN marks b ON b.kind = a.kind AND b.mark = a.mark
),
counted AS (
    SELECT a.channel_id, count(c.channel_id) AS certificate_rows
    FROM all_courses a
    LEFT JOIN certificates c ON c.channel_id = a.channel_id
    GROUP BY a.channel_id
)
SELECT own.channel_id, own.certificate_rows,
    first(r.other_id ORDER BY other.certificate_rows DESC, r.other_id) AS keep_id, count(*) AS cluster_size
FROM reachable r
JOIN counted own ON own.channel_id = r.channel_id
JOIN counted other ON other.channel_id = r.other_id
GROUP BY own.channel_id, own.certificate_rows
HAVING cluster_size > 1
