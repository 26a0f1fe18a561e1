WITH decided AS (
    SELECT channel_id, content_id, content_name, lower(change_type) = 'add' AS is_there
    FROM assignment_changes
    WHERE lower(change_type) IN ('add', 'remove') AND channel_id IS NOT NULL AND content_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel_id, content_id ORDER BY changed_at DESC, change_id DESC) = 1
),
first_rows AS (
    SELECT * EXCLUDE (content_id, content_name)
    FROM assignments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY channel_id
        ORDER BY content_id NULLS FIRST, channel_external_id NULLS FIRST, channel_name NULLS FIRST,
            channel_type NULLS FIRST, channel_categories NULLS FIRST, master_external_id NULLS FIRST
    )
)
SELECT * FROM assignments ANTI JOIN (FROM decided WHERE NOT is_there) USING (channel_id, content_id)
UNION ALL BY NAME
SELECT * EXCLUDE (is_there)
FROM (FROM decided ANTI JOIN assignments USING (channel_id, content_id) WHERE is_there)
LEFT JOIN first_rows USING (channel_id)
