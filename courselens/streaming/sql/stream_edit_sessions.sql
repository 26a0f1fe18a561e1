WITH pauses AS (
    SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY channel_id ORDER BY changed_at) AS pause
    FROM (SELECT DISTINCT change_id, channel_id, lower(change_type) AS kind, changed_at FROM assignment_changes)
    WHERE channel_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY channel_id ORDER BY changed_at) AS number
    FROM pauses
)
SELECT channel_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS changes,
    count(*) FILTER (kind = 'add') AS additions, count(*) FILTER (kind = 'remove') AS removals
FROM numbered
GROUP BY channel_id, number
