-- The export holds from minus infinity on. Each row of `held` and `library` is valid from `since` to before `till`.
WITH held AS (
    SELECT channel_id, content_id, since,
        lead(since, 1, 'infinity') OVER (PARTITION BY channel_id, content_id ORDER BY since, id) AS till
    FROM (
        SELECT channel_id, content_id, '-infinity'::TIMESTAMP AS since, 0 AS id, 'add' AS kind FROM assignments
        UNION
        SELECT channel_id, content_id, changed_at, change_id, lower(change_type) FROM assignment_changes
    )
    SEMI JOIN team_courses USING (channel_id)
    WHERE kind IN ('add', 'remove')
    QUALIFY kind = 'add'
),
library AS (
    SELECT content_id, unpublished, since,
        lead(since, 1, 'infinity') OVER (PARTITION BY content_id ORDER BY since, id) AS till
    FROM (
        SELECT content_id, '-infinity'::TIMESTAMP AS since, 0 AS id, in_library, bool_or(unpublished) AS unpublished
        FROM item_rows
        WHERE in_library
        GROUP BY content_id, in_library
        UNION
        SELECT content_id, changed_at, update_id, origin_channel_id IN (SELECT channel_id FROM workspaces),
            lower(rtrim(is_published, ' ')) = 'false'
        FROM content_updates
    )
    QUALIFY in_library
),
spans AS (
    SELECT channel_id, content_id, unpublished, greatest(h.since, l.since) AS since, least(h.till, l.till) AS till
    FROM held h
    JOIN library l USING (content_id)
    WHERE greatest(h.since, l.since) < least(h.till, l.till)
),
-- Every time at which anything happens to an item, with the courses that hold it then.
holders AS (
    SELECT m.content_id, moment, count(s.channel_id) AS courses
    FROM (SELECT DISTINCT content_id, unnest([since, till]) AS moment FROM spans) m
    LEFT JOIN spans s ON s.content_id = m.content_id AND since <= moment AND moment < till
    WHERE moment < 'infinity'
    GROUP BY m.content_id, moment
),
moments AS (
    SELECT channel_id, moment FROM spans JOIN holders USING (content_id)
    UNION
    SELECT channel_id, '-infinity'::TIMESTAMP FROM team_courses
),
audits AS (
    SELECT m.channel_id, m.moment, coalesce(bool_or(unpublished), false) AS has_unpublished,
        count(s.content_id) = 0 AS no_library_content, coalesce(max(courses) > 1, false) AS shares_content
    FROM moments m
    LEFT JOIN spans s ON s.channel_id = m.channel_id AND since <= m.moment AND m.moment < till
    ASOF LEFT JOIN holders h ON h.content_id = s.content_id AND h.moment <= m.moment
    GROUP BY m.channel_id, m.moment
),
flips AS (
    SELECT *
    FROM audits UNPIVOT (is_broken FOR rule_name IN (has_unpublished, no_library_content, shares_content))
    QUALIFY is_broken <> lag(is_broken, 1, false) OVER (PARTITION BY channel_id, rule_name ORDER BY moment)
)
SELECT channel_id, rule_name, ((row_number() OVER finding + 1) // 2)::INT AS period_number,
    nullif(moment, '-infinity') AS opened_at, lead(moment) OVER finding AS closed_at
FROM flips
WINDOW finding AS (PARTITION BY channel_id, rule_name ORDER BY moment)
QUALIFY is_broken
