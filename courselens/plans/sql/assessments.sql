SELECT i.content_id AS assessment_id, replace(i.name, '"', '') AS assessment_name
FROM content_items i
JOIN workspaces w ON w.channel_id = i.origin_channel_id AND w.holds_assessments
WHERE contains(lower(assessment_name), 'avalia')
