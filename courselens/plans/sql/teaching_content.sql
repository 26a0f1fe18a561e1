SELECT content_id, course_name, content_name, course_external_id
FROM scoped_courses
SEMI JOIN course_assessments USING (course_external_id)
WHERE NOT regexp_matches(lower(content_name), 'avalia|treinômetro')
