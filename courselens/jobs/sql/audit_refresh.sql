WITH held AS (
    SELECT 'closed' AS outcome, channel_id, content_id, unpublished FROM course_library
    UNION ALL
    SELECT 'opened', channel_id, content_id, unpublished
    FROM placements_merge
    JOIN team_courses USING (channel_id)
    JOIN updated_library USING (content_id)
),
counted AS (
    SELECT *, count(DISTINCT channel_id) OVER (PARTITION BY outcome, content_id) AS holders FROM held
),
-- A finding in only one of the two states has that state's outcome.
judged AS (
    SELECT outcome, channel_id, bool_or(unpublished) AS has_unpublished, count(content_id) = 0 AS no_library_content,
        bool_or(holders > 1) AS shares_content
    FROM (SELECT channel_id, unnest(['closed', 'opened']) AS outcome FROM team_courses)
    LEFT JOIN counted USING (outcome, channel_id)
    GROUP BY outcome, channel_id
)
SELECT channel_id, rule_name, min(outcome) AS outcome
FROM judged UNPIVOT (is_broken FOR rule_name IN (has_unpublished, no_library_content, shares_content))
WHERE is_broken
GROUP BY channel_id, rule_name
HAVING count(*) = 1
