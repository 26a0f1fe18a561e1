-- Dates are made numbers first, since JSON would have them as text.
WITH undated_trails AS (
    SELECT * REPLACE (year(created_on) AS created_on, year(last_edited_on) AS last_edited_on) FROM trail_catalog
),
undated_audit AS (
    SELECT * REPLACE (year(created_on) AS created_on) FROM course_audit
),
relations AS (
    SELECT 'assignments' AS relation_name, 'source' AS kind, list(to_json(t)) AS records FROM assignments t
    UNION ALL SELECT 'channels', 'source', list(to_json(t)) FROM channels t
    UNION ALL SELECT 'content_items', 'source', list(to_json(t)) FROM content_items t
    UNION ALL SELECT 'visibility', 'source', list(to_json(t)) FROM visibility t
    UNION ALL SELECT 'users', 'source', list(to_json(t)) FROM users t
    UNION ALL SELECT 'certificates', 'source', list(to_json(t)) FROM certificates t
    UNION ALL SELECT 'team_members', 'source', list(to_json(t)) FROM team_members t
    UNION ALL SELECT 'workspaces', 'source', list(to_json(t)) FROM workspaces t
    UNION ALL SELECT 'survey_templates', 'source', list(to_json(t)) FROM survey_templates t
    UNION ALL SELECT 'trail_catalog', 'report', list(to_json(t)) FROM undated_trails t
    UNION ALL SELECT 'trail_assessments', 'report', list(to_json(t)) FROM trail_assessments t
    UNION ALL SELECT 'course_content_listing', 'report', list(to_json(t)) FROM course_content_listing t
    UNION ALL SELECT 'course_audit', 'report', list(to_json(t)) FROM undated_audit t
),
records AS (
    SELECT relation_name, json_extract(unnest(records), '$.*') AS cells FROM relations
)
SELECT relation_name, kind, count(cells) AS row_count,
    coalesce(sum(len([c FOR c IN cells IF coalesce(json_type(c), 'NULL') = 'NULL'])), 0)::BIGINT AS null_cells,
    coalesce(sum(list_sum([length(c ->> '$') FOR c IN cells IF json_type(c) = 'VARCHAR'])), 0)::BIGINT AS text_length
FROM relations
LEFT JOIN records USING (relation_name)
GROUP BY relation_name, kind
