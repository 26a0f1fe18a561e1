SELECT trail.trail_external_id, trail.trail_name, trail.content_name AS trail_content_name,
    lesson.content_name AS course_content_name, lesson.course_name, named.assessment_id, named.assessment_name
FROM scoped_trails trail
JOIN scoped_courses lesson ON lesson.content_id = trail.content_id
JOIN scoped_courses exam ON exam.course_external_id = lesson.course_external_id
JOIN assessments held ON held.assessment_id = exam.content_id
JOIN assessments named ON named.assessment_id = exam.content_id
WHERE NOT regexp_matches(lower(lesson.content_name), 'avalia|treinômetro')
