-- Channels with their parsed date and duration, and who created them.
SELECT
    *,
    CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}') AND created_at >= '1753'
        THEN try_cast(created_at[:10] AS DATE) END AS created_on,
    CASE WHEN regexp_full_match(duration, '\d\d:[0-5]\d *')
        THEN duration[1:2]::INT * 60 + duration[4:5]::INT END AS minutes,
    creator_id IN (SELECT user_id FROM team_members) AS by_team,
    trim(creator_id, ' ') = '' AS by_nobody
FROM channels
