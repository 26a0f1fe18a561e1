WITH measured AS (
    SELECT 'trail_catalog' AS report, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
        [UNPACK(count(COLUMNS(*)))] AS filled
    FROM trail_catalog t
    UNION ALL SELECT 'trail_assessments', count(*), count(DISTINCT t), [UNPACK(count(COLUMNS(*)))]
    FROM trail_assessments t
    UNION ALL SELECT 'course_content_listing', count(*), count(DISTINCT t), [UNPACK(count(COLUMNS(*)))]
    FROM course_content_listing t
    UNION ALL SELECT 'course_audit', count(*), count(DISTINCT t), [UNPACK(count(COLUMNS(*)))]
    FROM course_audit t
)
SELECT report, row_count, distinct_rows, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM measured
