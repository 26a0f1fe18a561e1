WITH top_rules AS (
    SELECT creator_id, rule_name AS top_rule
    FROM audit_findings
    GROUP BY creator_id, rule_name
    QUALIFY row_number() OVER (PARTITION BY creator_id ORDER BY count(*) DESC, rule_name) = 1
)
SELECT creator_id, min(creator_name) AS creator_name, count(DISTINCT channel_id) AS courses,
    courses - count(DISTINCT channel_id) FILTER (is_broken) AS clean_courses,
    count(*) FILTER (is_broken) AS findings, findings / courses AS findings_per_course, top_rule
FROM repaired_flags
LEFT JOIN top_rules USING (creator_id)
GROUP BY creator_id, top_rule
