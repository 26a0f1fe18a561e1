SELECT change_id, channel_id, template_name, min(full_name) AS editor_name, changed_at
FROM assignment_changes
JOIN team_courses USING (channel_id)
JOIN survey_templates USING (content_id)
LEFT JOIN people ON external_id = editor_id
WHERE lower(change_type) = 'add'
GROUP BY ALL
