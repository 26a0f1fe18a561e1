-- DuckDB measures edit distance in bytes, so each pair is first respelled with one byte per character.
WITH names AS (
    SELECT name_key AS name, count(DISTINCT channel_id) AS courses,
        array_to_string(list_distinct(regexp_extract_all(name_key, '[^ -~]')), '') AS wide
    FROM placed
    WHERE is_course AND channel_id IS NOT NULL AND name_key <> ''
    GROUP BY name_key
)
SELECT a.name AS name_1, b.name AS name_2,
    levenshtein(
        translate(a.name, a.wide || b.wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        translate(b.name, a.wide || b.wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    )::INT AS distance,
    a.courses AS courses_1, b.courses AS courses_2
FROM names a
JOIN names b ON length(b.name) BETWEEN length(a.name) - 2 AND length(a.name) + 2 AND a.name < b.name
WHERE distance <= 2
