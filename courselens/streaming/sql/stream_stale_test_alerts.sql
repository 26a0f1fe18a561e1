SELECT channel_id, course_name, created_on, created_on + 16 AS due_on
FROM course_profiles
WHERE contains(lower(course_name), 'teste')
    AND (due_on <= DATE '2024-03-01' OR due_on <= (SELECT max(changed_at)::DATE FROM assignment_changes))
