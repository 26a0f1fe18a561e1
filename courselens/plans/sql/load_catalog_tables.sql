WITH cells AS (
    SELECT 'assignments' AS table_name, * FROM assignments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'channels', * FROM channels UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'content_items', * FROM content_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'visibility', * FROM visibility UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'users', * FROM users UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'certificates', * FROM certificates UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(cell) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(*) FILTER (lower(rtrim(cell, ' ')) = 'null') AS null_text_rows, max(length(cell))::INT AS max_length
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('assignments', 'channels', 'content_items', 'visibility', 'users', 'certificates')
GROUP BY table_name, column_name
