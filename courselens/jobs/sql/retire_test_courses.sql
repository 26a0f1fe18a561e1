WITH RECURSIVE stale AS (
    SELECT channel_id FROM stale_test_check WHERE stale_test_course = 1
),
dependencies AS (
    SELECT channel_id, NULL AS dependent, 1 AS precedence, 'certified' AS reason FROM certificates
    UNION
    SELECT master_id, class_id, 2, 'has_classes' FROM class_content_drift
    UNION
    SELECT origin_channel_id, channel_id, 3, 'content_in_use' FROM content_items JOIN assignments USING (content_id)
),
blocked AS (
    SELECT channel_id, precedence, reason
    FROM stale
    JOIN dependencies USING (channel_id)
    WHERE NOT EXISTS (FROM stale other WHERE other.channel_id = dependent)
    UNION
    SELECT d.channel_id, d.precedence, d.reason
    FROM blocked
    JOIN dependencies d ON d.dependent = blocked.channel_id
    JOIN stale ON stale.channel_id = d.channel_id
),
statuses AS (
    SELECT channel_id, coalesce(arg_min(reason, precedence), 'retired') AS status,
        CASE WHEN count(reason) = 0 THEN channel_id END AS retired_id
    FROM stale
    LEFT JOIN blocked USING (channel_id)
    GROUP BY channel_id
)
SELECT channel_id, status,
    (SELECT count(*) FROM assignments t WHERE t.channel_id = retired_id) AS assignment_rows,
    (SELECT count(*) FROM channels t WHERE t.channel_id = retired_id) AS channel_rows,
    (SELECT count(*) FROM visibility t WHERE t.channel_id = retired_id) AS visibility_rows,
    (SELECT count(*) FROM content_items t WHERE t.origin_channel_id = retired_id) AS item_rows
FROM statuses
