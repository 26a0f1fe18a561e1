-- Of what else the collation ignores, the tables only have no-break spaces.
SELECT channel_id, course_name, min(channel_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
    count(DISTINCT lower(trim(course_name, ' '))) OVER alike AS spellings
FROM course_profiles
WINDOW alike AS (PARTITION BY replace(strip_accents(lower(trim(course_name, ' '))), chr(160), ' '))
QUALIFY spellings > 1
