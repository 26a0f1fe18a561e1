WITH named AS (
    SELECT publisher_username, count(*) AS item_rows,
        (SELECT min(full_name) FROM people WHERE external_id = publisher_username) AS name_by_id,
        (SELECT min(full_name) FROM people WHERE username = publisher_username) AS name_by_username
    FROM content_items
    WHERE lower(rtrim(publisher_username, ' ')) NOT IN ('', 'null')
    GROUP BY publisher_username
)
SELECT *, CASE
    WHEN name_by_id = name_by_username THEN 'agree'
    WHEN name_by_id <> name_by_username THEN 'conflict'
    WHEN name_by_id IS NOT NULL THEN 'id_only'
    WHEN name_by_username IS NOT NULL THEN 'username_only'
    ELSE 'unknown' END AS status
FROM named
