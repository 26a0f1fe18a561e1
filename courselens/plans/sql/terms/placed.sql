-- Assignments with their unquoted texts and the kind of each row.
SELECT
    *,
    replace(channel_name, '''', '') AS plain_name,
    replace(channel_external_id, '''', '') AS code,
    replace(master_external_id, '''', '') AS master_code,
    replace(content_name, '''', '') AS title,
    lower(trim(plain_name, ' ')) AS name_key,
    lower(rtrim(master_external_id, ' ')) NOT IN ('', 'null') AS is_class,
    lower(rtrim(master_external_id, ' ')) = 'null' AND starts_with(lower(plain_name), 'tr ') AS is_trail,
    lower(rtrim(master_external_id, ' ')) = 'null' AND NOT starts_with(lower(plain_name), 'tr ') AS is_course,
    NOT contains(lower(title), 'avalia') AND NOT contains(lower(title), 'treinômetro') AS is_teaching,
    lower(rtrim(content_id, ' ')) NOT IN ('', 'null') AS has_content
FROM assignments
