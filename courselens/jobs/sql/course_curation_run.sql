SELECT 'course_content_listing' AS result_name, count(*) AS row_count, count(DISTINCT channel_id) AS course_count,
    count(*) FILTER (content_id IS NULL) AS courses_without_library
FROM course_content_listing
UNION ALL
SELECT 'course_audit', count(*), count(DISTINCT channel_id), count(*) FILTER (no_library_content = 1)
FROM course_audit
