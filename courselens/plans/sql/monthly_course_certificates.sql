WITH credits AS (
    SELECT channel_id, channel_id AS course_id, true AS is_direct FROM all_courses
    UNION
    SELECT class.channel_id, course.channel_id, false
    FROM placed class
    JOIN placed course ON course.code = class.master_code AND course.channel_id <> class.channel_id
    WHERE class.is_class AND course.is_course
),
months AS (
    SELECT course_id, date_trunc('month', issued_on)::DATE AS issued_month,
        count(*) FILTER (is_direct) AS direct_certificates, count(*) FILTER (NOT is_direct) AS class_certificates
    FROM (SELECT DISTINCT * FROM issued WHERE issued_on IS NOT NULL)
    JOIN credits USING (channel_id)
    GROUP BY ALL
)
SELECT *,
    (sum(direct_certificates + class_certificates) OVER (PARTITION BY course_id ORDER BY issued_month))::BIGINT
        AS running_total
FROM months
