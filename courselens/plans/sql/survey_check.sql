SELECT t.channel_id, count(s.channel_id) AS survey_rows, (survey_rows > 0)::INT AS has_survey,
    (count(template.content_id) > 0)::INT AS survey_not_cloned
FROM team_courses t
LEFT JOIN survey_placements s ON s.channel_id = t.channel_id
LEFT JOIN survey_templates template ON template.content_id = s.content_id
GROUP BY t.channel_id
