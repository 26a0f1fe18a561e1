SELECT channel_id, rule_name, course_name, creator_id,
    (count(*) OVER (PARTITION BY channel_id))::INT AS course_findings
FROM repaired_flags
WHERE is_broken
