WITH lists AS (
    SELECT channel_id, 'segment' AS kind, profile_ids AS raw FROM visibility
    UNION SELECT channel_id, 'category', channel_categories FROM assignments
),
pieces AS (
    SELECT channel_id, kind,
        unnest(raw.replace('''', '').regexp_replace('CRIAR: ', '', 'gi').string_split(';')) AS piece
    FROM lists
    JOIN all_courses USING (channel_id)
),
entries AS (
    SELECT DISTINCT channel_id, kind, lower(trim(piece, ' ')) AS entry FROM pieces WHERE entry NOT IN ('', 'null')
)
SELECT s.entry AS segment, c.entry AS category, count(DISTINCT s.channel_id) AS courses
FROM entries s
JOIN entries c ON c.channel_id = s.channel_id AND s.kind = 'segment' AND c.kind = 'category'
GROUP BY CUBE (s.entry, c.entry)
HAVING courses > 0
