-- The update that decides each content id.
SELECT *
FROM content_updates
WHERE content_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY changed_at DESC, update_id DESC) = 1
