SELECT DISTINCT * FROM trail_assessments
