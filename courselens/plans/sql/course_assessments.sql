SELECT a.assessment_id, c.course_external_id
FROM assessments a
LEFT JOIN scoped_courses c ON c.content_id = a.assessment_id
