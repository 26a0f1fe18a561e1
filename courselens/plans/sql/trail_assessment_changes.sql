WITH earlier AS (
    SELECT trail_external_id, assessment_id FROM trail_assessments
),
later AS (
    WITH assignments AS (FROM replayed_assignments),
    content_items AS (FROM replayed_items)
    SELECT trail_external_id, assessment_id FROM {trail_assessments}
),
outcomes AS (
    SELECT *, 'gained' AS outcome FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'lost' FROM (FROM earlier EXCEPT FROM later)
)
SELECT * FROM outcomes WHERE trail_external_id IS NOT NULL AND assessment_id IS NOT NULL
