WITH spelt AS (
    SELECT channel_id, duration, lower(trim(duration, ' ')) AS plain,
        try_cast(regexp_extract_all(plain, '[0-9]+') AS INT[]) AS numbers
    FROM channels
    WHERE NOT regexp_full_match(rtrim(duration, ' '), '[0-9]{2}:[0-5][0-9]')
),
timed AS (
    SELECT channel_id, duration,
        CASE
            WHEN regexp_full_match(plain, '[0-9]{1,2}[:h][0-5][0-9]') THEN 60 * numbers[1] + numbers[2]
            WHEN regexp_full_match(plain, '[0-9]{1,2}:[0-5][0-9]:00') THEN 60 * numbers[1] + numbers[2]
            WHEN regexp_full_match(plain, '[0-9]{1,4} min') THEN numbers[1]
        END AS total
    FROM spelt
),
fixes AS (
    SELECT channel_id, 'survey_not_cloned' AS rule_name, content_id AS old_value,
        channel_id || '/' || content_id AS new_value
    FROM survey_placements
    SEMI JOIN survey_templates USING (content_id)
    UNION ALL
    SELECT channel_id, 'bad_duration', duration, printf('%02d:%02d', total // 60, total % 60)
    FROM timed
    WHERE total < 6000
)
SELECT *, count(*) AS changed_rows
FROM fixes
SEMI JOIN team_courses USING (channel_id)
GROUP BY ALL
