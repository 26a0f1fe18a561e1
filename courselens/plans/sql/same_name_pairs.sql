SELECT a.external_id AS external_id_1, b.external_id AS external_id_2, a.name AS name_1, b.name AS name_2
FROM team_course_names a
JOIN team_course_names b ON a.name_key = b.name_key AND a.external_id < b.external_id
