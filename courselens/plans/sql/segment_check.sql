WITH listed AS (
    SELECT channel_id, segments,
        coalesce([lower(trim(piece, ' ')) FOR piece IN string_split(segments, ',')], []) AS entries,
        len([
            required
            FOR required IN ['proprio__atendimento', 'proprio__gr_capacitação', 'aliado__gp', 'aliado__atendimento']
            IF list_contains(entries, required)
        ]) AS present
    FROM course_profiles
)
SELECT channel_id, (segments IS NOT NULL)::INT AS bad_segments, (4 - present)::INT AS absent_segments,
    (len(entries) - present)::INT AS extra_entries,
    (absent_segments > 0 OR extra_entries > 0)::INT AS bad_segments_repaired
FROM listed
