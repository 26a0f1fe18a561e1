-- DuckDB measures edit distance in bytes, so both sides are first respelled with one byte per character.
WITH entries AS (
    SELECT DISTINCT channel_id, lower(trim(piece, ' ')) AS segment
    FROM (SELECT channel_id, unnest(profile_ids.replace('''', '').string_split(';')) AS piece FROM visibility)
    WHERE channel_id IS NOT NULL
),
required AS (
    SELECT unnest(['proprio__atendimento', 'proprio__gr_capacitação', 'aliado__gp', 'aliado__atendimento'])
        AS required_segment
)
SELECT *, levenshtein(
    segment.translate('çã', 'CA').regexp_replace('[^ -~]', '?', 'g'), required_segment.translate('çã', 'CA')
)::INT AS distance
FROM entries, required
WHERE distance BETWEEN 1 AND 2
    AND NOT EXISTS (FROM entries own WHERE own.channel_id = entries.channel_id AND own.segment = required_segment)
