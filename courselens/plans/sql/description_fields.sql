SELECT channel_id,
    trim(split_part(cleaned, '|', 1), ' ') AS field_1, trim(split_part(cleaned, '|', 2), ' ') AS field_2,
    trim(split_part(cleaned, '|', 3), ' ') AS field_3, trim(split_part(cleaned, '|', 4), ' ') AS field_4
FROM described
WHERE len(string_split(description, '|')) = 4
