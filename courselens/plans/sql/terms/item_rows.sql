-- Content items with their parsed date, state and origin.
SELECT
    *,
    CASE WHEN regexp_matches(last_version_at, '^\d{4}-\d{2}-\d{2}') AND last_version_at >= '1753'
        THEN try_cast(last_version_at[:10] AS DATE) END AS version_on,
    lower(rtrim(is_published, ' ')) = 'false' AS unpublished,
    origin_channel_id IN (SELECT channel_id FROM workspaces) AS in_library,
    lower(rtrim(content_id, ' ')) NOT IN ('', 'null') AS has_id
FROM content_items
