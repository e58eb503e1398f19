WITH used AS (
  SELECT condition_concept_id AS concept_id, count(*) AS row_count FROM condition_occurrence
  WHERE condition_concept_id IS NOT NULL GROUP BY 1
)
SELECT concept_id, row_count FROM used
UNION ALL
SELECT r.range AS concept_id, 0 AS row_count FROM range(7100000, 7104000) r
WHERE r.range NOT IN (SELECT concept_id FROM used)
