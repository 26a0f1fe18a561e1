WITH unreported AS (
    SELECT channel_id FROM placed WHERE channel_id IS NOT NULL
    EXCEPT SELECT channel_id FROM placed WHERE is_class
    EXCEPT SELECT channel_id FROM team_courses
    EXCEPT SELECT channel_id FROM team_trails
)
SELECT channel_id, CASE
    WHEN count(c.channel_id) = 0 THEN 'not_exported'
    WHEN count(s.channel_id) > 0 THEN 'unknown_kind'
    WHEN bool_or(c.by_nobody
        AND v.profile_ids.replace('''', '').lower().regexp_matches('proprio[^;]{2}atendimento *(;|$)'))
        THEN 'audience_not_last'
    WHEN bool_or(lower(rtrim(coalesce(c.creator_id, 'null'), ' ')) = 'null') THEN 'unknown_creator' END AS reason
FROM unreported
LEFT JOIN channel_rows c USING (channel_id)
LEFT JOIN scoping_pairs s USING (channel_id)
LEFT JOIN visibility v USING (channel_id)
GROUP BY channel_id
HAVING reason IS NOT NULL
