WITH judged AS (
    SELECT *, [
        half <> '' AND regexp_full_match(half, '[+-]?[$]?[0-9,]*[.]?[0-9]*')
        FOR half IN [trim(duration[1:2], ' '), trim(duration[4:5], ' ')]
    ] AS numeric_halves
    FROM course_profiles
)
SELECT channel_id, duration,
    CASE WHEN regexp_full_match(rtrim(duration, ' '), '(?s)..:..') AND numeric_halves = [true, true]
        THEN 0 ELSE 1 END AS bad_duration,
    CASE WHEN regexp_full_match(duration, '\d\d:[0-5]\d *')
        THEN duration[1:2]::INT * 60 + duration[4:5]::INT END AS duration_minutes,
    (duration_minutes IS NULL)::INT AS bad_duration_repaired
FROM judged
