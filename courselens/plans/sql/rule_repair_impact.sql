WITH written AS (
    SELECT channel_id, course_name, rule_name, as_written
    FROM course_audit
    UNPIVOT (as_written FOR rule_name IN (shares_content, bad_description, bad_duration, bad_segments, duplicate_name))
)
SELECT written.*, flag AS repaired
FROM written
JOIN repaired_flags USING (channel_id, rule_name)
WHERE as_written <> flag
