-- Channel rows with their description cleaned, one replacement after the other.
SELECT
    *,
    description
        .regexp_replace('<p>', '', 'gi')
        .regexp_replace('</p>', '', 'gi')
        .regexp_replace('&gt;', '>', 'gi')
        .regexp_replace('&nbsp;', ' ', 'gi')
        .regexp_replace('<div>', '', 'gi')
        .regexp_replace('</div>', '', 'gi')
        .regexp_replace('<br>', '', 'gi') AS cleaned
FROM channel_rows
