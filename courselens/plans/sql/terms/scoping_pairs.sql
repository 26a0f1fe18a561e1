-- The pairs of a channel row and an audience that make a course the team's.
SELECT c.*, v.profile_ids, replace(replace(v.profile_ids, '''', ''), ';', ', ') AS segments
FROM channel_rows c
LEFT JOIN visibility v ON v.channel_id = c.channel_id
WHERE c.by_team OR (c.by_nobody AND regexp_matches(lower(v.profile_ids), '(?s)proprio..atendimento$'))
