WITH months AS (
    SELECT date_trunc('month', created_on)::DATE AS created_month, rule_name, count(*) AS courses,
        count(*) FILTER (is_broken) AS failing
    FROM repaired_flags
    WHERE created_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, failing / courses AS failing_share, sum(failing) OVER so_far / sum(courses) OVER so_far AS cumulative_share
FROM months
WINDOW so_far AS (PARTITION BY rule_name ORDER BY created_month)
