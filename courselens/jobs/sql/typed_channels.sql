WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(channel_number, ' *[+-]?\d+ *') THEN try_cast(channel_number AS INT) END AS number,
        CASE lower(rtrim(notifies_instructor, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS notifies,
        CASE lower(rtrim(in_catalog, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS listed,
        concat_ws(
            ',',
            CASE WHEN lower(rtrim(coalesce(channel_id, ''), ' ')) IN ('', 'null') THEN 'channel_id' END,
            CASE WHEN number IS NULL AND lower(rtrim(channel_number, ' ')) NOT IN ('', 'null')
                THEN 'channel_number' END,
            CASE WHEN created_on IS NULL AND lower(rtrim(created_at, ' ')) NOT IN ('', 'null') THEN 'created_at' END,
            CASE WHEN minutes IS NULL AND lower(rtrim(duration, ' ')) NOT IN ('', 'null') THEN 'duration' END,
            CASE WHEN listed IS NULL AND lower(rtrim(in_catalog, ' ')) NOT IN ('', 'null') THEN 'in_catalog' END,
            CASE WHEN notifies IS NULL AND lower(rtrim(notifies_instructor, ' ')) NOT IN ('', 'null')
                THEN 'notifies_instructor' END
        ) AS problems
    FROM channel_rows
)
SELECT channel_id, number AS channel_number, created_on, minutes AS duration_minutes,
    notifies AS notifies_instructor, listed AS in_catalog, problems, problems = '' AS accepted
FROM typed
