WITH assignments AS (FROM replayed_assignments),
content_items AS (FROM replayed_items)
SELECT * FROM {course_audit}
