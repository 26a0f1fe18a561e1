WITH exported AS (
    SELECT DISTINCT channel_id, content_id, true AS was_there FROM assignments
),
decided AS (
    SELECT channel_id, content_id, change_id, lower(change_type) = 'add' AS is_there
    FROM assignment_changes
    WHERE lower(change_type) IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY channel_id, content_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT channel_id, content_id, change_id, coalesce(was_there, false) AS in_export
FROM exported
FULL JOIN decided USING (channel_id, content_id)
WHERE channel_id IS NOT NULL AND content_id IS NOT NULL AND coalesce(is_there, was_there)
