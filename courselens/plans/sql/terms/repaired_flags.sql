-- The repaired audit with one row per course and rule.
SELECT *, flag = (rule_name NOT IN ('has_certificate', 'has_survey'))::INT AS is_broken
FROM course_audit_repaired
UNPIVOT (flag FOR rule_name IN (
    has_certificate, has_survey, survey_not_cloned, has_unpublished, shares_content, no_library_content,
    bad_description, bad_duration, bad_segments, no_cover, duplicate_name, stale_test_course
))
