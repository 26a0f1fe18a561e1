WITH matches AS (
    SELECT channel_id, unnest(regexp_extract_all(cleaned, '</?[A-Za-z][A-Za-z0-9]*|&#?[A-Za-z0-9]+;')) AS found
    FROM described
)
SELECT lower(found) AS markup, count(*) AS occurrences, count(DISTINCT channel_id) AS channel_count
FROM matches
GROUP BY ALL
