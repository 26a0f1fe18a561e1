WITH provided AS (
    SELECT channel_id, 'has_classes' AS reason, code AS needed_id FROM placed
    UNION
    SELECT origin_channel_id, 'content_in_use', content_id FROM content_items
),
needed AS (
    SELECT channel_id AS dependent, 'has_classes' AS reason, master_code AS needed_id
    FROM placed
    WHERE is_class AND channel_id IS NOT NULL
    UNION
    SELECT channel_id, 'content_in_use', content_id FROM assignments
),
blockers AS (
    SELECT channel_id, reason, needed_id, count(*) AS dependents
    FROM provided
    JOIN needed USING (reason, needed_id)
    WHERE dependent IS DISTINCT FROM channel_id
        AND NOT EXISTS (FROM retire_test_courses gone WHERE gone.channel_id = dependent AND status = 'retired')
    GROUP BY ALL
    UNION ALL
    SELECT channel_id, 'certified', NULL, count(*) FROM certificates GROUP BY channel_id
)
SELECT * FROM blockers SEMI JOIN retire_test_courses USING (channel_id)
