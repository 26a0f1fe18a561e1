SELECT channel_id, (len(string_split(description, '|')) - 1)::INT AS pipe_count,
    coalesce(description.rtrim(' ').length() - description.replace('|', '').rtrim(' ').length() <> 3, false)::INT
        AS bad_description,
    (pipe_count IS DISTINCT FROM 3)::INT AS bad_description_repaired
FROM course_profiles
