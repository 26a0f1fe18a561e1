WITH numbers AS (
    SELECT raw, CASE
        WHEN trim(raw, ' ') = '' THEN 0
        WHEN regexp_full_match(raw, ' *[+-]?\d+ *') THEN try_cast(raw AS INT) END AS number
    FROM (
        SELECT channel_number AS raw FROM channels
        UNION SELECT creator_id FROM channels
        UNION SELECT publisher_username FROM content_items
    )
),
candidates AS (
    SELECT p.content_id, p.channel_id, trail_no.number AS trail_number, c.created_on,
        i.version_on AS last_edited_on,
        p.channel_categories.regexp_replace('CRIAR: ', '', 'gi').replace(';', '; ') AS categories,
        c.channel_name AS trail_name, c.cleaned AS description, c.duration,
        creator_no.number AS creator_id, coalesce(creator.full_name, ' ') AS creator_name,
        editor_no.number AS editor_id, coalesce(editor.full_name, ' ') AS editor_name
    FROM placed p
    JOIN described c ON c.channel_id = p.channel_id AND (c.by_team OR c.by_nobody)
    LEFT JOIN item_rows i ON i.origin_channel_id = p.channel_id
    LEFT JOIN people creator ON creator.external_id = c.creator_id
    LEFT JOIN people editor ON editor.external_id = i.publisher_username
    LEFT JOIN numbers trail_no ON trail_no.raw = c.channel_number
    LEFT JOIN numbers creator_no ON creator_no.raw = c.creator_id
    LEFT JOIN numbers editor_no ON editor_no.raw = i.publisher_username
    WHERE p.is_trail
)
SELECT * EXCLUDE (content_id)
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY channel_id
    ORDER BY content_id NULLS FIRST, last_edited_on DESC NULLS LAST, trail_number NULLS FIRST,
        created_on NULLS FIRST, categories NULLS FIRST, trail_name NULLS FIRST, description NULLS FIRST,
        duration NULLS FIRST, creator_id NULLS FIRST, creator_name, editor_id NULLS FIRST, editor_name
)
ORDER BY created_on DESC NULLS LAST, channel_id
