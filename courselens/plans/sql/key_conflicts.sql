WITH counted AS (
    SELECT 'channels.channel_id' AS key_column, channel_id AS key_value, count(*) AS row_count,
        count(DISTINCT t) AS distinct_rows
    FROM channels t GROUP BY ALL
    UNION ALL SELECT 'content_items.content_id', content_id, count(*), count(DISTINCT t)
    FROM content_items t GROUP BY ALL
    UNION ALL SELECT 'visibility.channel_id', channel_id, count(*), count(DISTINCT t)
    FROM visibility t GROUP BY ALL
    UNION ALL SELECT 'users.external_id', external_id, count(*), count(DISTINCT t)
    FROM users t GROUP BY ALL
    UNION ALL SELECT 'users.username', username, count(*), count(DISTINCT t)
    FROM users t GROUP BY ALL
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND row_count > 1
