WITH unmatched AS (
    SELECT 'assignments.channel_id' AS source_column, channel_id AS broken_value
    FROM assignments ANTI JOIN channels USING (channel_id)
    UNION ALL SELECT 'visibility.channel_id', channel_id
    FROM visibility ANTI JOIN channels USING (channel_id)
    UNION ALL SELECT 'certificates.channel_id', channel_id
    FROM certificates ANTI JOIN channels USING (channel_id)
    UNION ALL SELECT 'content_items.origin_channel_id', origin_channel_id
    FROM content_items ANTI JOIN channels ON origin_channel_id = channel_id
    UNION ALL SELECT 'assignments.content_id', content_id
    FROM assignments ANTI JOIN content_items USING (content_id)
    UNION ALL SELECT 'channels.creator_id', creator_id
    FROM channels ANTI JOIN users ON creator_id = external_id
    UNION ALL SELECT 'content_items.publisher_username', publisher_username
    FROM content_items ANTI JOIN users ON publisher_username = username
)
SELECT source_column, broken_value, count(*) AS row_count
FROM unmatched
WHERE lower(rtrim(broken_value, ' ')) NOT IN ('', 'null')
GROUP BY ALL
